"""Removal of lines that recur across documents.

A line that another document holds word for word is boilerplate, however
short it is. So is a line that follows the same template as another
document's: a tree of fixed depth sorts lines by their number of words and
then by their first three words, digits masked; below that, the rest of a
line is cut into five parts, and one part may vary. Lines that agree in all
but that part share a template. At least ten words must be constant, so
sentences that merely begin alike, or differ in a number, stay; that bound
does not depend on the size of the corpus.

The document with the smallest id keeps its lines, all others lose them.

Everything runs as DataFrame operations on hashes: a line has at most six
marks, one for itself and one for each part that may vary, and only marks are
grouped. The texts move once, to meet the lines that they lose.

Defined results: a null text stays null; blank lines stay; rows that repeat a
doc_id count as one document, as do all rows without one, which come last;
further columns pass through, except that a column ``dropped_lines`` is
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.llm.hot_keys import join_groups
from segmentary.llm.staging import staged
from segmentary.sources.tables import read_table

LEADING_WORDS = 3
PARTS = 5
CONSTANT_WORDS = 10
# A document that loses this share of its text was a copy of others.
COPIED = 0.8

_NO_ID = 2**63 - 1


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _templates(words: Column) -> Column:
    """A hash for each part of the line that may vary, over all the others."""
    rest = F.size(words) - LEADING_WORDS
    start = lambda i: F.floor(i * rest / PARTS).cast("int")
    size = lambda i: start(i + 1) - start(i)
    part = lambda i: F.xxhash64(F.slice(words, start(i) + LEADING_WORDS + 1, size(i)))
    places = F.sequence(F.lit(0), F.lit(PARTS - 1))
    leaf = F.xxhash64(F.size(words), F.slice(words, 1, LEADING_WORDS))
    # The one-element array binds the parts' hashes, so that they are computed once.
    marks = F.transform(F.array(F.transform(places, part)), lambda parts: F.transform(
        F.filter(places, lambda i: F.size(words) - size(i) >= CONSTANT_WORDS),
        lambda i: F.xxhash64(leaf, i, F.transform(parts, lambda known, at: F.when(at != i, known)))))
    return F.when(F.size(words) > CONSTANT_WORDS, marks[0]).otherwise(F.array().cast("array<bigint>"))


def _owner(docs: DataFrame) -> list[Column]:
    """The document of a row, and its text in case several rows share an id."""
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID)).alias("__owner"), F.xxhash64(docs["text"]).alias("__body")]


def _lost_lines(docs: DataFrame) -> DataFrame:
    """(__owner, __body, __lost): the places of the lines that a document loses."""
    lines = docs.select(*_owner(docs), F.posexplode(F.split(docs["text"], "\n")).alias("at", "line")).where(F.trim("line") != "")
    masked = F.split(F.regexp_replace(F.trim("line"), "[0-9]+", "0"), " ")
    marks = F.concat(F.array(_line_key(F.col("line"))), F.flatten(F.transform(F.array(masked), _templates)))
    marks = staged(lines.select("__owner", "__body", "at", F.explode(marks).alias("mark")), "line-marks")
    groups = marks.groupBy("mark").agg(F.count("*").alias("lines"), F.min("__owner").alias("keeper"), F.max("__owner").alias("last"))
    recurring = staged(groups.where("keeper < last").drop("last"), "recurring-lines")
    hits = join_groups(marks, recurring, ["mark"], "lines").where("__owner <> keeper")
    return hits.groupBy("__owner", "__body").agg(F.collect_set("at").alias("__lost"))


def _cleaned(docs: DataFrame) -> DataFrame:
    """``docs`` without recurring lines, the number of lines lost and the share of the text that they held."""
    keyed = docs.select("*", *_owner(docs))
    joined = keyed.join(_lost_lines(docs), ["__owner", "__body"], "left")
    lines = F.split("text", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__lost")
    # The one-element array binds the lines, so that the text is split once.
    kept = F.transform(F.array(lines), lambda line: F.array_join(F.transform(places, lambda i: F.get(line, i)), "\n"))[0]
    joined = joined.withColumn("__text", F.when(F.col("__lost").isNull(), F.col("text")).otherwise(kept))
    share = F.when(F.col("__lost").isNull(), 0.0).otherwise(1 - F.length(F.trim("__text")) / F.length(F.trim("text")))
    columns = [F.col("__text").alias(c) if c == "text" else F.length("__text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("__lost"), F.lit(0)).alias("__dropped"), share.alias("__share"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without recurring lines, plus ``dropped_lines``; ``n_chars`` follows the text where it exists."""
    return _cleaned(docs).select(*[c for c in docs.columns if c != "dropped_lines"], F.col("__dropped").alias("dropped_lines"))


def keep_own_text(docs: DataFrame) -> DataFrame:
    """``docs`` without recurring lines; documents that were nearly nothing else go."""
    return _cleaned(docs).where(F.coalesce(F.col("__share"), F.lit(0.0)) < COPIED).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, folder, "documents"))
