"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts are indivisible. Sorted by size, each enters the shard
with the least room that still holds it, found in a balanced tree of
remaining capacities; the capacity is the smallest at which the wanted number
of shards suffices.

Only sizes decide where a group goes, so the groups are counted by size on
Spark and all groups of one size are placed together. Different sizes add up
to at most all bytes, so there are at most sqrt(2 x bytes) of them: 14 million
in 100 TB if every size occurred, far fewer in real corpora. Each group then
looks up its shard by its number among the groups of its size.

Defined results: a null text has no bytes and is grouped with empty texts; a
group larger than a fair share gets a shard of its own, and the others share
the rest evenly; repeated rows each take a slot.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.llm.hot_keys import join_groups
from segmentary.llm.staging import staged
from segmentary.sources.tables import read_table

SHARDS = 16
ROWS_A_CHUNK = 200_000
# (size, bin, how many items of that size the bin takes)
Placement = tuple[int, int, int]


class RoomTree:
    """Bins ordered by (room, bin) in a treap: a search tree that random priorities keep balanced."""

    def __init__(self, seed: int = 11) -> None:
        self._root: list | None = None
        self._random = random.Random(seed)

    def _split(self, node: list | None, key: tuple) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[0] < key:
            node[2], rest = self._split(node[2], key)
            return node, rest
        rest, node[1] = self._split(node[1], key)
        return rest, node

    def _join(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[3] > high[3]:
            low[2] = self._join(low[2], high)
            return low
        high[1] = self._join(low, high[1])
        return high

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self._root, (room, number))
        self._root = self._join(self._join(low, [(room, number), None, None, self._random.random()]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        best, node = None, self._root
        while node is not None:
            if node[0][0] >= size:
                best, node = node[0], node[1]
            else:
                node = node[2]
        if best is not None:
            low, high = self._split(self._root, best)
            _, high = self._split(high, (best[0], best[1] + 1))
            self._root = self._join(low, high)
        return best


def pack_into_bins(counts: dict[int, int], capacity: int, most: int | None = None) -> list[Placement] | None:
    """Best-fit-decreasing for ``counts`` items of each size, none above the capacity; None if ``most`` bins do not suffice."""
    tree, placed, opened = RoomTree(), [], 0
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            found = tree.take_tightest(size)
            if found is None:
                if opened == most:
                    return None
                found, opened = (capacity, opened), opened + 1
            room, number = found
            # The bin stays the tightest until it cannot hold another item of this size.
            taken = min(left, room // size)
            placed.append((size, number, taken))
            tree.add(room - taken * size, number)
            left -= taken
    return placed


def even_bins(counts: dict[int, int], bins: int) -> list[Placement]:
    """Place all items into bins 0 to ``bins`` - 1 under the smallest capacity found that needs no more."""
    left, rest, alone = dict(counts), sum(s * n for s, n in counts.items()), []
    for size in sorted(counts, reverse=True):
        while left[size] and len(alone) < bins - 1 and size * (bins - len(alone)) > rest:
            alone.append((size, len(alone), 1))
            left[size] -= 1
            rest -= size
        if left[size]:
            break
    left = {s: n for s, n in left.items() if n}
    if not left:
        return alone
    open_bins = bins - len(alone)
    low = max(-(-rest // open_bins), *left)
    fine = step = max(1, low // 5000)
    too_small, capacity = low - 1, low
    while (best := pack_into_bins(left, capacity, open_bins)) is None:
        too_small, capacity, step = capacity, capacity + step, 2 * step
    while capacity - too_small > fine:
        middle = (capacity + too_small) // 2
        trial = pack_into_bins(left, middle, open_bins)
        if trial is None:
            too_small = middle
        else:
            best, capacity = trial, middle
    return alone + [(size, len(alone) + b, n) for size, b, n in _levelled(best, open_bins)]


def _levelled(placed: list[Placement], bins: int) -> list[Placement]:
    """Move items from the fullest to the emptiest bin as long as that brings the two closer; the last bins opened are seldom full."""
    held: list[dict[int, int]] = [{} for _ in range(bins)]
    for size, b, n in placed:
        held[b][size] = held[b].get(size, 0) + n
    sizes = [sorted(h) for h in held]
    weights = [sum(s * n for s, n in h.items()) for h in held]
    while True:
        full, empty = weights.index(max(weights)), weights.index(min(weights))
        gap = weights[full] - weights[empty]
        at = max(bisect_left(sizes[full], gap // 2 + 1) - 1, 0)
        if not sizes[full] or sizes[full][at] >= gap:
            return [(size, b, n) for b, h in enumerate(held) for size, n in h.items()]
        size = sizes[full][at]
        moved = min(held[full][size], max(1, gap // 2 // size))
        held[full][size] -= moved
        if not held[full][size]:
            del held[full][size], sizes[full][at]
        if size not in held[empty]:
            insort(sizes[empty], size)
        held[empty][size] = held[empty].get(size, 0) + moved
        weights[full] -= moved * size
        weights[empty] += moved * size


def _place_groups(groups: DataFrame, placed: list[Placement]) -> DataFrame:
    """``groups`` (same, bytes, copies) with the shard that the plan has for groups of their size."""
    plan = np.array(sorted(placed), dtype=np.int64).reshape(-1, 3)
    sizes, first, kind = np.unique(plan[:, 0], return_index=True, return_inverse=True)
    before = np.cumsum(plan[:, 2]) - plan[:, 2]
    keys, shards = kind << 40 | before - before[first][kind], plan[:, 1].astype(np.int32)
    chunks = max(1, int(plan[:, 2].sum()) // ROWS_A_CHUNK)
    chunked = groups.withColumn("chunk", F.pmod(F.xxhash64("same"), F.lit(chunks)))
    so_far = F.sum("n").over(Window.partitionBy("bytes").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    in_chunk = chunked.groupBy("chunk", "bytes").agg(F.count("*").alias("n")).select("chunk", "bytes", F.coalesce(so_far, F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("chunk", "bytes").orderBy("same"))
    numbered = chunked.withColumn("inside", inside).join(in_chunk, ["chunk", "bytes"]).select("same", "copies", "bytes", (F.col("before") + F.col("inside") - 1).alias("number"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.searchsorted(sizes, batch.column(2).to_numpy()) << 40 | batch.column(3).to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shards[np.searchsorted(keys, key, side="right") - 1])], ["same", "copies", "shard"])

    return numbered.mapInArrow(look_up, "same string, copies long, shard int")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) per row; ``size`` is the UTF-8 length of the text plus 1."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("same"))
    rows = staged(rows, "text-sizes")
    groups = staged(rows.groupBy("same").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies")), "text-groups")
    counts = {r["bytes"]: r["count"] for r in groups.groupBy("bytes").count().collect()}
    groups = staged(_place_groups(groups, even_bins(counts, shards)), "placed-groups")
    placed = join_groups(rows, groups, ["same"], "copies").select("doc_id", "size", "text_crc32", "shard")
    return _with_slots(placed, rows.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _with_slots(placed: DataFrame, rows: int) -> DataFrame:
    """Number the rows of each shard from 0: first the chunks of a shard, then the rows inside each chunk."""
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(max(1, rows // ROWS_A_CHUNK))))
    counts = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("shard", "chunk", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("inside", inside).join(counts, ["shard", "chunk"]).withColumn("slot", F.col("before") + F.col("inside") - 1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document of the folder."""
    return assign_shards(read_table(spark, folder, "documents"))
