"""Packing of tokenized documents into training sequences of fixed length.

Only lengths decide where a piece goes, and there are no more lengths than a
sequence has places. So the lengths are counted on Spark, the few counts are
packed, and the plan is a short table of runs: pieces number r to r + n of
length l go to sequences s to s + n at offset o. Each piece then looks up its
place by its number among the pieces of its length. The packing is that of
all documents together, and what leaves the executors has a fixed bound.

Large-item matching: at most two pieces above a third of the capacity fit in
one sequence, so each takes the largest such partner that still fits. The
smaller pieces follow in descending order, each into the tightest gap.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.llm.staging import staged
from segmentary.llm.tokenizer import ByteBpe, tokenizer_json
from segmentary.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 0
PIECES_A_CHUNK = 200_000


class _Gaps:
    """Runs of sequences by their remaining room."""

    def __init__(self) -> None:
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.order: list[int] = []

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            if room not in self.runs:
                insort(self.order, room)
            self.runs.setdefault(room, []).append((first, count))

    def tightest(self, size: int) -> tuple[int, int, int] | None:
        """Take the run with the least room of at least ``size``."""
        at = bisect_left(self.order, size)
        if at == len(self.order):
            return None
        room = self.order[at]
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            del self.runs[room], self.order[at]
        return room, first, count


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Runs (length, first number, count, first sequence, offset) that place every piece once, sorted."""
    left, used, runs, gaps, sequences = dict(counts), dict.fromkeys(counts, 0), [], _Gaps(), 0

    def place(size: int, count: int, first: int, offset: int) -> None:
        runs.append((size, used[size], count, first, offset))
        used[size] += count
        left[size] -= count

    large = sorted(s for s in counts if 3 * s > capacity)
    while large:
        size = large[-1]
        if not left[size]:
            large.pop()
            continue
        at = bisect_left(large, capacity - size + 1) - 1
        while at >= 0 and left[large[at]] < 1 + (large[at] == size):
            at -= 1
        mate = large[at] if at >= 0 else None
        count = left[size] if mate is None else left[size] // 2 if mate == size else min(left[size], left[mate])
        place(size, count, sequences, 0)
        if mate is not None:
            place(mate, count, sequences, size)
        gaps.add(capacity - size - (mate or 0), sequences, count)
        sequences += count
    for size in sorted((s for s in counts if 3 * s <= capacity), reverse=True):
        while left[size]:
            run = gaps.tightest(size)
            if run is None:
                count = -(-left[size] // (capacity // size))
                run = (capacity, sequences, count)
                sequences += count
            room, first, count = run
            now = min(count, left[size])
            place(size, now, first, capacity - room)
            gaps.add(room, first + now, count - now)
            gaps.add(room - size, first, now)
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def piece_starts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Where the pieces of a document begin; only the first may be shorter than the capacity."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32), and the ids if asked for, of every whole text followed by an end mark."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteBpe(tokenizer)
        for batch in batches:
            rows: list[list] = [[] for _ in names]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), END_OF_TEXT).astype("<u4")
                starts = piece_starts(len(ids), capacity)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    values = [doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), *[ids[a:b].astype(np.int32)] * keep_ids]
                    for column, value in zip(rows, values, strict=True):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * keep_ids]
            yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset, best-fit packed by their column ``length`` (1 to the capacity).

    ``pieces`` is read several times, so pass a stored table. Rows may repeat;
    each is placed on its own.
    """
    total = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(total, capacity)
    chunks = max(1, sum(total.values()) // PIECES_A_CHUNK)
    chunked = pieces.withColumn("__chunk", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(chunks)))
    in_chunk = chunked.groupBy("__chunk", "length").agg(F.count("*").alias("__count"))
    before = F.sum("__count").over(Window.partitionBy("length").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1))
    before = in_chunk.select("__chunk", "length", F.coalesce(before, F.lit(0)).alias("__before"))
    number = F.row_number().over(Window.partitionBy("__chunk", "length").orderBy("doc_id", "piece", "start"))
    numbered = chunked.withColumn("__number", number).join(before, ["__chunk", "length"]).withColumn("__number", F.col("__before") + F.col("__number") - 1)
    numbered = numbered.select(*pieces.columns, "__number")
    keys = plan[:, 0] << 44 | plan[:, 1]
    names = pieces.columns
    length_at, number_at = names.index("length"), len(names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(number_at).to_numpy()
            run = plan[np.searchsorted(keys, (batch.column(length_at).to_numpy() << 44) | number, side="right") - 1]
            sequence = run[:, 3] + number - run[:, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:number_at], pa.array(sequence), pa.array(run[:, 4])], [*names, "sequence_id", "offset"])

    return numbered.mapInArrow(place, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and offset; null texts count as empty, repeated rows are packed each."""
    tokenizer = tokenizer or tokenizer_json("byte_bpe_50k.json")
    return pack_pieces(staged(token_pieces(docs, tokenizer), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packing of all documents of the folder."""
    return pack_documents(read_table(spark, folder, "documents"))
