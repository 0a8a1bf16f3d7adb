"""The whole pipeline over small documents: what each stage keeps."""

from __future__ import annotations

import corpus_pipeline as pipeline


def test_stages_follow_one_another(spark, documents):
    docs, counts = documents, {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.write_once(stage(spark, docs, ""), "test")
        counts[name] = docs.count()
        if name != "packing":
            assert docs.columns == documents.columns
        if name == "exact copies":
            assert docs.select("text").distinct().count() == counts[name]
        if name == "near copies":
            left = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 9 in left and not left & {35, 36}  # the near copies of document 9 go
    assert set(range(12, 30)) <= left  # documents of their own stay
    assert docs.columns[:3] == ["doc_id", "start", "length"] and counts["packing"] > 0


def test_stages_take_an_empty_table(spark, nothing):
    docs = nothing
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
