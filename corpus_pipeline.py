"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the stage
before it kept; its result is written as Parquet and read back as the next
one's documents. The folder holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentary.llm.language import keep_known, learn_languages
from segmentary.llm.line_templates import keep_own_text
from segmentary.llm.ngram_join import keep_one_of_each
from segmentary.llm.packing import pack_documents
from segmentary.llm.quality import fit_quality, keep_good
from segmentary.llm.staging import staged
from segmentary.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_good(docs, fit_quality(docs, read_table(spark, folder, "labels")))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_known(docs, learn_languages(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across documents; one that has hardly anything else goes."""
    return keep_own_text(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
