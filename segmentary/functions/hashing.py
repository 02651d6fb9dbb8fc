"""Seeded, engine-independent draws built on MD5.

Sampling and random initialization order rows by the lowercase hex MD5 of a
text key such as ``"42:1234"`` (seed, then id). The same key gives the same
order in any SQL engine with an ``md5`` function, and no state is kept
between runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(*parts) -> Column:
    """md5 of the parts joined with ':'; numbers are written in decimal."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))


def unit_uniform(key: Column) -> Column:
    """A draw in [0, 1) from the first eight hex digits of an MD5 key."""
    return F.conv(F.substring(key, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def unit_uniform_py(text: str) -> float:
    import hashlib

    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / float(2**32)
