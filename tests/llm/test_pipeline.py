"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_narrow_the_documents_down(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    places = corpus_pipeline.run(spark, sf_small)
    kept = places.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert len({name for name, _ in corpus_pipeline.STAGES}) == 5
