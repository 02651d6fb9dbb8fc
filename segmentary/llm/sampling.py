"""Samples of fixed size whose candidates are few, however large the table."""

from __future__ import annotations

from pyspark.sql import Column


def may_be_among(draw: Column, limit: int, total: Column | int) -> Column:
    """Whether a row may be one of the ``limit`` rows with the smallest 64-bit hash ``draw`` out of ``total``.

    About twice ``limit`` rows pass; with limits of a thousand or more, that the
    sample lacks one of its rows has a probability far below 1e-100.
    """
    return (draw.cast("double") / 2.0**64 + 0.5) * total <= 2.0 * limit
