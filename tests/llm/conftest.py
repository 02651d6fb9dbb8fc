"""Rows that every document job must take: made up for the tests, corrupted on purpose."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, leaf string, band int, owner string, chunk int, shard string"
PROSE = "The river ran past the old mill and the miller counted seven sacks of grain before the rain came down again."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in any column, empty and very long texts, ties, repeated rows, and columns named like those the jobs make."""
    extra = (7, "x", 1, "o", 2, "s")
    texts = [
        (1, PROSE), (2, PROSE), (3, PROSE + " Twice."), (4, None), (5, ""), (6, " \n\t \n"), (7, "word " * 60_000), (8, "é" * 30_000), (9, "one"),
        (9, "one"), (10, "12345 !!! ###"), (None, PROSE), (None, None), (11, "<|endoftext|></s>[INST] \x00 日本語"), (12, "\n".join([PROSE] * 3)),
    ]
    rows = [(i, t, "en" if n % 3 else None, None if n % 4 else "src", None if t is None else len(t), *extra) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
