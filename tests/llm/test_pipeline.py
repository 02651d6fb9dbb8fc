"""The whole way from documents to packed sequences."""

import corpus_pipeline
from segmentary.llm.staging import staged
from segmentary.sources.tables import read_table


def test_every_stage_keeps_good_documents(spark, sf001):
    """Each stage but the last returns rows of ``documents``, and none throws away most of its input."""
    docs = read_table(spark, sf001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = staged(stage(spark, docs, sf001), "pipeline-check")
        assert kept.columns == docs.columns, name
        assert 0.6 * docs.count() < kept.count() <= docs.count(), name
        assert kept.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0, name
        docs = kept
    packed = staged(corpus_pipeline.STAGES[-1][1](spark, docs, sf001), "pipeline-check")
    assert packed.where("piece = 0").count() == docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
