"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.llm.staging import staged


def _toward_least(pairs: DataFrame) -> DataFrame:
    """Link each node's partners to the least node among them, itself included."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return pairs.join(least, "a")


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the least node that links reach.

    Large-star and small-star steps alternate until no link changes, which
    takes about log(nodes) rounds whatever the longest chain of links.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before = links.agg(mark).first()[0]
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.where("a <> b").distinct()
        small = _toward_least(down)
        small = small.select("b", "least").union(small.select("a", "least")).toDF("a", "b").where("a <> b").distinct()
        links = staged(small, "links")
        after = links.agg(mark).first()[0]
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
        before = after
