"""The corpus pipeline from documents to packed sequences."""

import random

import corpus_pipeline
from tests.llm.texts import prose


def test_decontamination_keeps_columns_of_any_name(spark, scratch_dir):
    passage, other = (" ".join(prose(random.Random(k), 40)) for k in (1, 2))
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, f"some words {passage}", 7), (2, other, 8), (3, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leak int")
    assert sorted(map(tuple, corpus_pipeline.decontaminate(spark, docs, scratch_dir).collect())) == rows[1:]


def test_stages_keep_columns_and_pack_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, left, small_dir), name)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= left.count()
        assert kept.join(left, "doc_id", "left_anti").isEmpty()
        left = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, left, small_dir).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in left.collect()}
    held = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert held.get(r.sequence_id, 0) == r.offset
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= 2048
