"""Exact duplicates by naming blocks: equal texts get the same integer, different ones never do.

A text, lower-cased in A-Z, is cut into blocks of fixed size. The distinct
blocks of all texts are sorted and numbered; then adjacent numbers are paired
and the distinct pairs are sorted and numbered in turn, until one number is
left of each text. No step relies on a hash being free of collisions: a hash
only deals the blocks to the ranges in which they are sorted.

Texts travel in chunks. A chunk lists each of its distinct blocks once, so a
block that a third of all texts share is sorted once per chunk and not once
per text, and only numbers return to the chunks.

Defined results: a null text counts as empty, and empty texts are equal;
among rows with the largest doc_id of a group one stays, a row without an id
only if no row has one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.llm.hot_keys import join_groups
from segmentary.llm.staging import staged
from segmentary.sources.tables import read_table

BLOCK_BYTES = 1024
CHUNK_BYTES = 32 << 20
# Blocks are sorted in this many ranges; a name is the range and the place in it.
RANGES, RANGE_BITS = 1 << 18, 40

_BLOCKS = "chunk long, local int, block binary, members array<int>, sequences array<array<int>>"
_TEXTS = _BLOCKS + ", doc_ids array<long>, digests array<string>"


class _Chunk:
    """Distinct blocks of some sequences, in order of appearance, and the sequences as places among them."""

    def __init__(self) -> None:
        self.places: dict[bytes, int] = {}
        self.sequences: list[list[int]] = []
        self.size = 0

    def add(self, blocks: list[bytes]) -> None:
        known = len(self.places)
        self.sequences.append([self.places.setdefault(block, len(self.places)) for block in blocks])
        self.size += 16 * len(blocks) + (len(self.places) - known) * len(blocks[0])

    def rows(self, chunk: int, members: list[int], **arrays: list) -> Iterator[pa.RecordBatch]:
        """One row for all sequences, then one for each distinct block."""
        n = len(self.places)
        columns = {
            "chunk": pa.array([chunk] * (n + 1), pa.int64()),
            "local": pa.array([None, *range(n)], pa.int32()),
            "block": pa.array([None, *self.places], pa.binary()),
            "members": pa.array([members] + [None] * n, pa.list_(pa.int32())),
            "sequences": pa.array([self.sequences] + [None] * n, pa.list_(pa.list_(pa.int32()))),
        }
        for name, values in arrays.items():
            columns[name] = pa.array([values] + [None] * n, pa.list_(pa.int64() if name == "doc_ids" else pa.string()))
        yield pa.RecordBatch.from_pydict(columns)


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, number = TaskContext.get().partitionId() << 32, 0
    chunk, ids, digests = _Chunk(), [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            data = (text.as_py() or "").encode().lower()  # bytes.lower() changes A-Z only
            chunk.add([data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)] or [b""])
            ids.append(doc_id.as_py())
            digests.append(hashlib.sha256(data).hexdigest())
            if chunk.size + 100 * len(ids) > CHUNK_BYTES:
                yield from chunk.rows(first + number, list(range(len(ids))), doc_ids=ids, digests=digests)
                chunk, ids, digests, number = _Chunk(), [], [], number + 1
    if ids:
        yield from chunk.rows(first + number, list(range(len(ids))), doc_ids=ids, digests=digests)


def _pair_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adjacent names as blocks of two; a last name without a partner is a block of its own."""
    for batch in batches:
        for row in batch.to_pylist():
            chunk = _Chunk()
            for names in row["sequences"]:
                codes = [name.to_bytes(8, "big") for name in names]
                chunk.add([b"".join(codes[i : i + 2]) for i in range(0, len(codes), 2)])
            yield from chunk.rows(row["chunk"], row["members"])


def _named(pieces: DataFrame) -> DataFrame:
    """(chunk, members, sequences) with each block replaced by its name: its place among all distinct blocks in order."""
    blocks = pieces.where("block is not null").select("chunk", "local", "block", F.pmod(F.xxhash64("block"), F.lit(RANGES)).alias("range"))
    place = F.dense_rank().over(Window.partitionBy("range").orderBy("block"))
    names = blocks.select("chunk", "local", (F.shiftleft(F.col("range"), RANGE_BITS) + place).alias("name"))
    names = names.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("local", "name")))["name"].alias("names"))
    sequences = F.transform("sequences", lambda sequence: F.transform(sequence, lambda local: F.get("names", local)))
    return pieces.where("sequences is not null").select("chunk", "members", "sequences").join(names, "chunk").select("chunk", "members", sequences.alias("sequences"))


def text_identities(pieces: DataFrame) -> DataFrame:
    """(chunk, member, depth, name) per text of the cut texts; depth and name together are its identity."""
    done, depth = [], 0
    while True:
        named = staged(_named(pieces), f"block-names-{depth}")
        pairs = named.select("chunk", F.explode(F.arrays_zip("members", "sequences")).alias("text"))
        single = pairs.where(F.size("text.sequences") == 1)
        done.append(single.select("chunk", F.col("text.members").alias("member"), F.lit(depth).alias("depth"), F.col("text.sequences")[0].alias("name")))
        longer = F.filter(F.arrays_zip("members", "sequences"), lambda text: F.size(text["sequences"]) > 1)
        rest = named.select("chunk", longer.alias("texts")).where(F.size("texts") > 0)
        if rest.isEmpty():
            break
        rest = rest.select("chunk", F.col("texts.members").alias("members"), F.col("texts.sequences").alias("sequences"))
        pieces, depth = staged(rest.mapInArrow(_pair_names, _BLOCKS), f"name-pairs-{depth}"), depth + 1
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs``; rows with equal texts form a group."""
    pieces = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut_texts, _TEXTS), "text-blocks")
    texts = pieces.where("sequences is not null").select("chunk", F.posexplode(F.arrays_zip("doc_ids", "digests")).alias("member", "text"))
    texts = texts.select("chunk", "member", F.col("text.doc_ids").alias("doc_id"), F.col("text.digests").alias("text_sha256"))
    texts = staged(texts.join(text_identities(pieces), ["chunk", "member"]), "text-identities")
    groups = texts.groupBy("depth", "name").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "chunk", "member")).alias("keep"))
    found = join_groups(texts, staged(groups, "equal-texts"), ["depth", "name"], "group_size")
    kept = (F.col("keep.chunk") == F.col("chunk")) & (F.col("keep.member") == F.col("member"))
    return found.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among the documents of the folder."""
    return exact_duplicates(read_table(spark, folder, "documents"))
