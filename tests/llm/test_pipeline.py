"""The stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    river, stone = "the river runs past the old paper market", "a stone garden lies behind the island window"
    rows = [(2, river, "a"), (2, river, "b"), (None, river, "c"), (3, river, "d"), (None, stone, "e"), (None, stone, "f"), (5, "one more text", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, stone), (2, river), (5, "one more text")]
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs.limit(0), "").count() == 0
