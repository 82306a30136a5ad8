"""The corpus pipeline over the small test tables."""

from __future__ import annotations

import corpus_pipeline
from otzyv.llm import jobs


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = jobs.documents(spark, small_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.schema.simpleString() == jobs.documents(spark, small_dir).schema.simpleString()


def test_run_encodes_what_is_kept(spark, small_dir):
    encoded = corpus_pipeline.run(spark, small_dir)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    kept = {r.doc_id for r in jobs.judge_documents(spark, small_dir).where("kept").collect()}
    found = {r.doc_id for r in encoded.collect()}
    assert found and found <= kept
