"""Conversations as training texts of bounded length.

Prefix sums of turn tokens cut a conversation into windows at turn borders.
Every window opens with the conversation's system turn and repeats a limited
stretch of the turns before it; only assistant texts that appear for the
first time count for the loss.

A window is decided from the prefix sum alone, and prefix sums are taken
first over parts of a conversation and then inside each part, so a
conversation of any length is spread over tasks.

Defined results: turns are ordered by turn number (null first), role and
text; a null role or text counts as empty; repeated rows are turns of their
own; a single turn longer than the budget fills a window of its own and may
exceed it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentary.llm.staging import staged
from segmentary.llm.tokenizer import ByteBpe, tokenizer_json

BUDGET = 2048
HISTORY = 256
TURNS_A_PART = 512

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat templates use as control marks, including the three above; a backslash after their first character disarms them.
_CONTROL = r"\||/?s>|/?INST\]|<SYS>>|</SYS>>"
_ARMED = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_DISARMED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")


def escape(text: str) -> str:
    """``text`` without any control mark; :func:`unescape` gives it back."""
    return _ARMED.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _DISARMED.sub(r"\1\2", text)


def render_turn(role: str, text: str) -> str:
    return f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted window."""
    turns = [t.partition(TEXT) for t in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(rest[: -len(END) - 1])) for role, _, rest in turns]


def _count_tokens(turns: DataFrame, tokenizer: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteBpe(tokenizer, special=False)
        for batch in batches:
            tokens = [len(encode(render_turn(r, t))) for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], ["conv", "turn", "role", "text", "tokens"])

    return turns.mapInArrow(count, "conv long, turn long, role string, text string, tokens long")


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Adds ``place`` (from 0) and ``before``, the tokens of earlier turns; a leading system turn counts for every window, not here."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / TURNS_A_PART), F.lit(-(2**62))))
    inner = Window.partitionBy("conv", "part").orderBy(*order)
    turns = turns.withColumn("nth", F.row_number().over(inner) - 1).withColumn("sum", F.sum("tokens").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    parts = turns.groupBy("conv", "part").agg(F.count("*").alias("turns"), F.sum("tokens").alias("all"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv", "part", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("turns"), F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("all"))
    placed = turns.join(parts, ["conv", "part"]).withColumn("place", F.col("turns") + F.col("nth"))
    systems = placed.where((F.col("place") == 0) & (F.col("role") == "system")).select("conv", F.col("text").alias("system"), F.col("tokens").alias("system_tokens"))
    placed = placed.join(systems, "conv", "left").withColumn("system_tokens", F.coalesce("system_tokens", F.lit(0)))
    is_system = F.col("system").isNotNull() & (F.col("place") == 0)
    before = F.when(is_system, 0).otherwise(F.col("all") + F.col("sum") - F.col("tokens") - F.col("system_tokens"))
    return placed.select("conv", "place", "role", "text", "system", is_system.alias("is_system"), F.when(is_system, 0).otherwise(F.col("tokens")).alias("tokens"), before.alias("before"), "system_tokens")


def conversation_windows(turns: DataFrame, tokenizer: str | None = None, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """(conv_id, window, text, repeated, loss_spans, tokens), windows numbered in order but not gapless.

    ``repeated`` counts the leading turns that an earlier window already has;
    ``loss_spans`` are [start, end) in code points of ``text``.
    """
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63))).alias("conv"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = _with_prefix_sums(staged(_count_tokens(rows, tokenizer or tokenizer_json("byte_bpe_50k.json")), "turn-tokens"))
    room = F.greatest(F.lit(budget) - F.col("system_tokens"), F.lit(budget // 4))
    placed = placed.withColumn("history", F.least(F.lit(history), F.floor(room / 4))).withColumn("room", room - F.col("history")).withColumn("stride", F.floor(F.col("room") * 3 / 4))
    block = F.floor(F.col("before") / F.col("stride"))
    # The last turn of a block stays in its window if it fits there, else it gets the next one.
    over = (F.col("before") - block * F.col("stride") + F.col("tokens") > F.col("room")).cast("long")
    placed = placed.withColumn("window", 2 * block + over)
    starts = placed.where(~F.col("is_system")).groupBy("conv", "window").agg(F.min("before").alias("start"))
    reach = F.sequence(F.col("window"), 2 * F.floor((F.col("before") + F.col("history")) / F.col("stride")) + 1)
    again = placed.where(~F.col("is_system") & (F.col("history") > 0)).withColumn("own", F.col("window")).withColumn("window", F.explode(F.when(F.size(reach) > 0, reach)))
    again = again.join(starts, ["conv", "window"]).where("window > own and start > before and start <= before + history")
    shown = placed.select("conv", "window", "place", F.lit(False).alias("repeated"), "role", "text").union(again.select("conv", "window", "place", F.lit(True), "role", "text"))
    windows = shown.groupBy("conv", "window").agg(F.array_sort(F.collect_list(F.struct("place", "repeated", "role", "text"))).alias("turns"))
    systems = placed.where("is_system").select("conv", "system")
    return windows.join(systems, "conv", "left").select("conv", "window", "turns", "system").mapInArrow(_render, "conv_id long, window long, text string, repeated int, loss_spans array<struct<start:long,end:long>>")


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "window", "text", "repeated", "loss_spans"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
    for batch in batches:
        rows: list[list] = [[] for _ in names]
        for conv, window, turns, system in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if system is not None and turns[0]["place"] > 0:
                turns.insert(0, {"repeated": True, "role": "system", "text": system})
            parts, spans, at = [], [], 0
            for turn in turns:
                part = render_turn(turn["role"], turn["text"])
                if turn["role"] == "assistant" and not turn["repeated"]:
                    spans.append({"start": at + part.index(TEXT) + len(TEXT), "end": at + len(part) - len(END) - 1})
                parts.append(part)
                at += len(part)
            values = [None if conv == -(2**63) else conv, window, "".join(parts), sum(t["repeated"] for t in turns), spans]
            for column, value in zip(rows, values, strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds, strict=True)], names)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation say when they are read back: its turns, and all text under the loss mask.

    Windows of a conversation pass one task in order and only hashes are
    kept, so memory does not grow with the conversation.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current: list | None = None
        for batch in batches:
            for conv, _, text, repeated, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current[0] != conv:
                    if current:
                        done.append(_digest(current))
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = parse_turns(text)[repeated:]
                current[1] += len(turns)
                for role, said in turns:
                    current[2].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learned = unescape(text[span["start"] : span["end"]])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(text)
            yield _digest_batch(done)
            done = []
        if current:
            yield _digest_batch([_digest(current)])

    ordered = windows.select("conv_id", "window", "text", "repeated", "loss_spans").repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(c: list) -> tuple:
    return c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
