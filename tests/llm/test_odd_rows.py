"""Every job on documents takes odd rows and empty tables, and returns a row where it promises one."""

import pytest
from pyspark.sql import functions as F

from segmentary.llm.language import keep_known, learn_languages, predict_languages
from segmentary.llm.line_templates import drop_recurring_lines
from segmentary.llm.ngram_join import keep_one_of_each, similar_documents
from segmentary.llm.packing import pack_documents
from segmentary.llm.piecewise_hash import with_fingerprints
from segmentary.llm.quality import fit_quality, keep_good, score_quality
from segmentary.llm.sharding import assign_shards
from segmentary.llm.word_bpe import encoded_documents


def _labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))


ROW_FOR_ROW = {
    "quality": lambda d: score_quality(d, fit_quality(d, _labels(d))),
    "language": lambda d: predict_languages(d, learn_languages(d)),
    "lines": drop_recurring_lines,
    "near duplicates": similar_documents,
    "fingerprints": lambda d: with_fingerprints(d, {"fingerprint": "text"}),
    "shards": assign_shards,
    "word tokens": encoded_documents,
}
FILTERS = {"good": lambda d: keep_good(d, fit_quality(d, _labels(d))), "known": lambda d: keep_known(d, learn_languages(d)), "one of each": keep_one_of_each}


@pytest.mark.parametrize("name", ROW_FOR_ROW)
def test_one_row_for_each_row(name, odd_docs, no_docs):
    assert ROW_FOR_ROW[name](odd_docs).count() == odd_docs.count()
    assert ROW_FOR_ROW[name](no_docs).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_rows_as_they_are(name, odd_docs, no_docs):
    kept = FILTERS[name](odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.exceptAll(odd_docs).count() == 0
    assert FILTERS[name](no_docs).count() == 0


def test_packing_places_every_piece(odd_docs, no_docs):
    packed = pack_documents(odd_docs).collect()
    assert sum(r["piece"] == 0 for r in packed) == odd_docs.count()
    assert pack_documents(no_docs).count() == 0
