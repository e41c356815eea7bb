"""The corpus pipeline: each stage's decisions take effect and clean documents stay. All documents are made up."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from pitchside.llm.components import store

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files in TOKENIZER_DIR")

PASSAGE = "a known passage of the benchmark that has more than ten words in it"


def test_stages_on_planted_documents(spark, scratch):
    plain = "the weather was fine and nobody thought of rain before the evening came number"
    rows = [(k, f"{plain} {k} {k * 7} {k * 13} and {k * 17} then {k * 19} more of {k * 23} it", "en", None, 1) for k in range(20)]
    rows += [
        (100, rows[3][1], "en", "s", 1), (101, f"So {PASSAGE} indeed", "en", "s", 1), (102, None, "en", "s", 1),
        (103, "1234 !!", "en", "s", 1), (104, "Ask jane@example.com about the cat and the dog", "en", "s", 1), (104, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, scratch), name)
        assert docs.columns == columns
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(20), 104}
    assert left[104].text == "Ask <EMAIL> about the cat and the dog" and left[104].n_chars == len(left[104].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    assert {r.doc_id for r in packed} == set(left) and sum(len(r.ids) for r in packed) == sum(r.length for r in packed)


def test_empty_corpus(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, tiny_dir), name)
        assert docs.count() == 0


def test_documents_without_language_labels_stay(spark, scratch):
    rows = [(1, "plain words", None), (2, "Привет", None), (3, "12 ?!", None), (4, None, None), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and [r.text for r in kept.collect()] == ["plain words", "Привет", "x"]
