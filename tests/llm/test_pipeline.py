"""The whole corpus pipeline over small tables."""

from __future__ import annotations

import corpus_pipeline
from dockflow.llm.texts import read_text_table


def test_pipeline_ends_with_clean_distinct_documents(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    before = read_text_table(spark, sf0001, "documents").count()
    assert 0 < out.count() == out.select("doc_id").distinct().count() < before
    assert out.where("text is null or octet_length(token_ids) = 0").count() == 0
