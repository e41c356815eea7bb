"""Language and toxicity models: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pitchside.llm.language import corpus_profiles, document_languages, identify_language, sample_limit
from pitchside.llm.toxicity import document_toxicity, exceedance, fit_ordinal, grade_toxicity, learn_toxicity, stem_features


def test_language_of_held_out_documents(spark, small_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held = [r for r in document_languages(spark, small_dir).collect() if r.held_out and truth[r.doc_id]]
    assert len(held) > 200 and all(0 <= r.score <= 1 for r in held)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)


def test_language_of_odd_texts(spark):
    rows = [(k, f"{'the cat and the dog' if k % 2 else 'der Hund und die Katze'} {k}", ("en", "de")[k % 2 == 0]) for k in range(40)]
    docs = spark.createDataFrame(rows + [(90, None, "en"), (91, "text", None)], "doc_id long, text string, lang string")
    asked = [(1, "The dog, the CAT!", 7), (2, None, 7), (3, "12 ?!", 7), (None, "", 7), (1, "die Katze", 7)]
    odd = spark.createDataFrame(asked, "doc_id long, text string, score int")
    assert [r.lang_pred for r in identify_language(odd, corpus_profiles(docs)).collect()] == ["en", "und", "und", "und", "de"]
    assert {r.lang_pred for r in identify_language(odd, corpus_profiles(docs.where("false"))).collect()} == {"und"}


def test_every_language_is_sampled_at_any_size():
    assert sample_limit(5, 2_000) == sample_limit(2_000, 2_000) == 1 << 62
    assert sample_limit(10_000_000_000, 2_000) * 10_000_000_000 >> 62 in (1_999, 2_000)


def test_whole_words_and_scripts_without_spaces_count():
    # Made-up texts that differ only late in a word.
    pairs = [("今天天气很好我们", "今天天气很好他们"), ("internationalisation", "internationalisations"), ("ประเทศไทย", "ประเทศไทร")]
    for texts in pairs:
        found = stem_features(pa.array([*texts, None, ""]))
        own = [set(found.features[found.rows == k].tolist()) for k in range(4)]
        assert own[0] != own[1] and own[0] & own[1] and not own[2] | own[3]


def test_toxic_documents_are_graded_apart(spark, small_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    found = document_toxicity(spark, small_dir).collect()
    known = [(labels[r.doc_id], r.toxic) for r in found if labels.get(r.doc_id) is not None]
    assert sum(t and f for t, f in known) >= 0.9 * sum(t for t, _ in known)
    assert sum(f and not t for t, f in known) <= 0.02 * len(known)
    assert all(0 <= r.severity <= 2 and r.grade in (0, 1, 2) for r in found)


def test_ordinal_thresholds_share_weights():
    # Made-up texts: the more often a mark stands among neutral words, the higher the grade.
    draw = np.random.default_rng(1)
    grades = draw.integers(0, 3, 600)
    texts = [" ".join([*(f"mark{k}" for k in range(3 * g)), *draw.choice(["calm", "plain", "word"], 5)]) for g in grades]
    features = stem_features(pa.array(texts))
    model = fit_ordinal(features, grades, 3)
    assert model.thresholds[0] < model.thresholds[1]
    assert ((exceedance(features.score(model.weights), model.thresholds) > 0.5).sum(1) == grades).mean() > 0.95


def test_toxicity_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 1), (2, "?!", 1)], "doc_id long, text string, grade int")
    model = learn_toxicity(docs.where("false"), 3)
    assert [(r.severity, r.grade) for r in grade_toxicity(docs, model).collect()] == [(0.0, 0)] * 3
    assert grade_toxicity(docs.where("false"), model).collect() == []
