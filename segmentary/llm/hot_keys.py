"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of all rows, so there are fewer than 1 / HOT of them.
HOT = 1 / 500


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per key and the number of its rows in ``size``.

    The few hot groups are broadcast, which leaves their rows where they are;
    all others meet by key. Keys must not be null.
    """
    least = (groups.agg(F.sum(size)).first()[0] or 0) * HOT
    hot = F.broadcast(groups.where(F.col(size) > least))
    return rows.join(hot, keys).unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(groups.where(F.col(size) <= least), keys))
