"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf. Within a group (a source) leaves are in order; every run
of three nodes becomes the digest of their concatenation, level by level,
until the group has one node, its subroot. The subroots, ordered by group,
are joined in the same way to the root.

Nodes are handled in aligned blocks of 729: a block keeps a level of the tree
as one string of hex digests. Substrings of three digests are hashed to the
next level, and the substrings beside a node are its siblings. The blocks'
own roots are the nodes of the next stage, so each stage has 729 times fewer
rows and no task ever holds a whole group.

Defined results: a null field is written as ``-``; rows without a group come
first, as do rows without a key in their group; equal keys are ordered by
their digest; an empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.llm.staging import staged
from segmentary.operators.encoders import running

RUN, LEVELS = 3, 6
BLOCK = RUN**LEVELS
HEX = 64


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: str | Column) -> Column:
    """The leaf of a row: the digest of its fields, each preceded by its length in bytes."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _cut(level: Column, first: Column, count: Column | int) -> Column:
    """``count`` digests of a level from place ``first``; levels are binary, so no substring is searched for."""
    return F.substring(level, first * HEX + 1, (count if isinstance(count, Column) else F.lit(count)) * HEX)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (HEX * RUN)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(_cut(level, i * RUN, RUN), 256)), "").cast("binary")


def _siblings(levels: Column, place: Column) -> Column:
    """The digests beside a node and beside each of its parents within the block, from the bottom up."""
    def beside(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(float(RUN)), height)).cast("int")
        first = at - at % RUN
        return F.struct(_cut(level, first, at - first).cast("string").alias("left"), _cut(level, at + 1, first + RUN - 1 - at).cast("string").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _blocks(nodes: DataFrame, label: str) -> DataFrame:
    """(group, block, levels, members) of nodes (group, at, digest, ...), staged.

    Only the one block of a small group stops below the full height: where
    it has a single node left.
    """
    rest = [c for c in nodes.columns if c not in ("group", "at", "digest")]
    members = F.array_sort(F.collect_list(F.struct("at", "digest", *rest)))
    blocks = nodes.groupBy("group", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("members"))
    size = F.size("members")
    needed = sum((F.when(size > RUN**i, 1).otherwise(0) for i in range(LEVELS)), F.lit(0))
    height = F.when(F.col("block") > 0, LEVELS).otherwise(needed)
    bottom = F.array(F.array_join(F.col("members.digest"), "").cast("binary"))
    steps = F.slice(F.sequence(F.lit(0), F.lit(LEVELS)), F.lit(1), height)
    levels = F.aggregate(steps, bottom, lambda below, _: F.concat(below, F.array(_parents(F.element_at(below, -1)))))
    return staged(blocks.select("group", "block", levels.alias("levels"), "members"), label)


def _climb(nodes: DataFrame, label: str) -> tuple[DataFrame, list[DataFrame]]:
    """The last node of each group (group, digest), and the blocks of every stage."""
    stages = []
    while True:
        blocks = _blocks(nodes, f"{label}-{len(stages)}")
        stages.append(blocks)
        nodes = blocks.select("group", F.col("block").alias("at"), F.element_at("levels", -1).cast("string").alias("digest"))
        if not blocks.agg(F.max("block")).first()[0]:
            return nodes.select("group", "digest"), stages


def _descend(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first stage with the columns of ``above``, whose ``path`` grows by the siblings passed."""
    shared = [c for c in above.columns if c not in ("group", "at", "path")]
    for blocks in reversed(stages):
        found = blocks.join(above.withColumnRenamed("at", "block"), ["group", "block"])
        members = F.transform("members", lambda node: F.struct(node.alias("node"), F.concat(_siblings(F.col("levels"), (node["at"] % BLOCK).cast("int")), "path").alias("path")))
        above = found.select("group", *shared, F.explode(members).alias("_")).select("group", "_.node.*", "_.path", *shared)
        if blocks is not stages[0]:
            above = above.drop("digest")
    return above


def with_proofs(rows: DataFrame, group: str, key: str, leaf: Column, carry: dict[str, Column]) -> DataFrame:
    """(``carry`` ..., leaf, subroot, root, path) per row; ``path`` lists the siblings from the leaf to the root as (left, right)."""
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("group"), F.col(key).alias("key"), leaf.alias("digest"), F.struct(*[c.alias(n) for n, c in carry.items()]).alias("carried"), F.lit(1).alias("one"))
    placed = running(leaves, "group", ["key", "digest"], "one", F.sum, lambda before, here: F.coalesce(before, F.lit(0)) + here)
    subroots, lower = _climb(placed.select("group", (F.col("running") - 1).alias("at"), "digest", "carried"), "merkle-leaves")

    tops = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest", F.lit(1).alias("one"))
    placed = running(tops, "group", ["name"], "one", F.sum, lambda before, here: F.coalesce(before, F.lit(0)) + here)
    root, upper = _climb(placed.select("group", (F.col("running") - 1).alias("at"), "digest", "name"), "merkle-groups")

    no_path = F.array().cast("array<struct<left:string,right:string>>")
    found = _descend(upper, root.select("group", F.lit(0).cast("long").alias("at"), F.col("digest").alias("root"), no_path.alias("path")))
    found = staged(found.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "root", "path"), "merkle-subroots")
    return _descend(lower, found).select("carried.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path; it equals the true root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))
