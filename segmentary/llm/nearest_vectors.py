"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the vectors again and again by the median of their
projection on the difference of two of them. A query searches all trees
through one priority queue, always opening the branch whose border lies
nearest, until the leaves it has reached hold enough vectors. Leaves meet
their queries on Spark, and what they hold is ranked by exact cosine in
double precision.

Equal vectors fall into the same leaf however deep a tree is, so they are
joined first: a vector that a third of all rows share is one entry with its
smallest ids, which are all that a ranking can show.

Vectors that are null, zero, of unusual length, or hold null or non-finite
components take no part. Rows without an id take none either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.llm.sampling import may_be_among
from segmentary.llm.staging import staged
from segmentary.sources.tables import read_table

TREES = 4
# Vectors the trees are fitted on, at most.
MAX_SAMPLE = 50_000
# A query opens leaves until they hold, over all trees, this share of the number of vectors, or so many if that is more.
# Vectors without any grouping need a large share; those of real texts can do with a small one.
REACHED_SHARE = 0.8
LEAST_REACHED = 8_000
NEIGHBOURS = 5
QUERY_EVERY = 50
QUERIES_A_BLOCK = 20_000
# Cosines that agree in this many decimal places are equal but for rounding.
PLACES, ROUNDING = 12, 1e-11


@dataclass(frozen=True)
class Tree:
    """Node i has children ``children[i]``; a child below 0 is leaf ``-1 - child``."""

    planes: np.ndarray
    borders: np.ndarray
    children: np.ndarray
    sizes: np.ndarray


def leaf_size(total: int) -> int:
    return min(max(128, total // 64), 4096)


def plant(sample: np.ndarray, total: int, rng: np.random.Generator) -> Tree:
    """A tree over unit vectors; leaf sizes are scaled from the sample to ``total`` vectors."""
    leaf = leaf_size(total)
    planes, borders, children, sizes = [], [], [], []
    scale = total / max(len(sample), 1)

    def grow(rows: np.ndarray) -> int:
        if len(rows) * scale > leaf and len(rows) > 3:
            for _ in range(4):
                a, b = sample[rng.choice(rows, 2, replace=False)]
                plane = (a - b) / max(np.linalg.norm(a - b), 1e-12)
                along = sample[rows] @ plane
                border = float(np.median(along))
                right = along > border
                if 0 < right.sum() < len(rows):
                    node = len(planes)
                    planes.append(plane)
                    borders.append(border)
                    children.append((0, 0))
                    children[node] = (grow(rows[~right]), grow(rows[right]))
                    return node
        sizes.append(len(rows) * scale)
        return -len(sizes)

    grow(np.arange(len(sample)))
    width = sample.shape[1] if sample.ndim == 2 else 0
    return Tree(np.array(planes, np.float32).reshape(-1, width), np.array(borders), np.array(children, np.int64).reshape(-1, 2), np.array(sizes))


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    at = np.zeros(len(vectors), np.int64) if len(tree.planes) else np.full(len(vectors), -1)
    while len(open_rows := np.flatnonzero(at >= 0)):
        node = at[open_rows]
        along = np.einsum("ij,ij->i", vectors[open_rows], tree.planes[node])
        at[open_rows] = tree.children[node, (along > tree.borders[node]).astype(int)]
    return -1 - at


def search(forest: list[Tree], query: np.ndarray, reached: float) -> list[tuple[int, int]]:
    """(tree, leaf) in the order in which the shared queue reaches them: by squared distance to the borders crossed."""
    margins = [tree.planes @ query - tree.borders for tree in forest]
    queue = [(0.0, t, 0 if len(tree.planes) else -1) for t, tree in enumerate(forest)]
    found, held = [], 0.0
    while queue and held < reached:
        away, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = float(margins[t][node])
            near = int(margin > 0)
            heapq.heappush(queue, (away + margin * margin, t, int(forest[t].children[node, 1 - near])))
            node = int(forest[t].children[node, near])
        found.append((t, -1 - node))
        held += forest[t].sizes[-1 - node]
    return found


def _unit(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 1))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that take part, as doubles."""
    vectors = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null and embedding is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.where(F.coalesce(finite, F.lit(False)))
    usual = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (usual["n"] if usual else 0))


def nearest_vectors(rows: DataFrame, every: int = QUERY_EVERY, neighbours: int = NEIGHBOURS, share: float = REACHED_SHARE, trees: int = TREES, seed: int = 3) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row whose id ``every`` divides, its nearest other rows by cosine, ties to the smaller id."""
    vectors = staged(usable_vectors(rows), "vectors")
    first_ids = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = vectors.distinct().withColumn("nth", first_ids).where(F.col("nth") <= neighbours + 1)
    entries = staged(entries.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    total = entries.count()
    sample = entries.where(may_be_among(F.xxhash64("embedding"), MAX_SAMPLE, total)).orderBy(F.xxhash64("embedding"), "embedding").limit(MAX_SAMPLE).select("embedding").toArrow()
    rng = np.random.default_rng(seed)
    units = _unit(sample.column(0).combine_chunks()) if total else np.zeros((0, 1), np.float32)
    forest = [plant(units, total, rng) for _ in range(trees)]
    reached = max(share * total, LEAST_REACHED)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _unit(batch.column(0))
            for t, tree in enumerate(forest if len(own) else []):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), t, np.int32)), pa.array(leaves_of(tree, own)), *batch.columns], ["tree", "leaf", "embedding", "ids"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, unit in enumerate(_unit(batch.column(1))):
                found = np.array(search(forest, unit, reached))
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].astype(np.int32)), pa.array(found[:, 1]), *(c.take(pa.array(np.full(len(found), i))) for c in batch.columns)], ["tree", "leaf", "query_id", "embedding"])

    queries = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    # Queries of a leaf come in blocks of bounded size; each block meets a copy of the leaf.
    blocks = max(1, -(-(total // every) // QUERIES_A_BLOCK))
    leaves = entries.mapInArrow(index, "tree int, leaf long, embedding array<double>, ids array<long>").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    visits = queries.mapInArrow(visit, "tree int, leaf long, query_id long, embedding array<double>").withColumn("block", F.pmod(F.hash("query_id"), F.lit(blocks)))

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        """The nearest entries of one leaf for each query that reached it."""
        out: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            held, asked = (np.stack(t.column("embedding").to_numpy()).astype(np.float64) for t in (left, right))
            ids, query_ids = left.column("ids").to_pylist(), right.column("query_id").to_pylist()
            held_norm, asked_norm = np.linalg.norm(held, axis=1), np.linalg.norm(asked, axis=1)
            for a in range(0, len(asked), 1024):
                near = (asked[a : a + 1024] @ held.T) / held_norm
                last = max(near.shape[1] - neighbours - 1, 0)
                # Whatever ties with the last place comes along; ids decide between ties.
                least = np.partition(near, last, axis=1)[:, last] - ROUNDING * asked_norm[a : a + 1024]
                for q, vector, norm, row, bound in zip(query_ids[a : a + 1024], asked[a : a + 1024], asked_norm[a : a + 1024], near, least, strict=True):
                    best = np.flatnonzero(row >= bound)
                    scores = (held[best] * vector).sum(axis=1) / (held_norm[best] * norm)
                    found = sorted((-round(s, PLACES), i, s) for e, s in zip(best, scores.tolist(), strict=True) for i in ids[e] if i != q)
                    out += [(q, i, s) for _, i, s in found[:neighbours]]
        columns = [pa.array([r[i] for r in out], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.float64()))]
        return pa.Table.from_arrays(columns, ["query_id", "vec_id", "score"])

    key = ["tree", "leaf", "block"]
    found = leaves.groupBy(*key).cogroup(visits.groupBy(*key)).applyInArrow(rank, "query_id long, vec_id long, score double").distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", PLACES)), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every fiftieth embedding of the folder."""
    return nearest_vectors(read_table(spark, folder, "embeddings"))
