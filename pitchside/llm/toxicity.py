"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

The model gives the log odds that a text's grade exceeds ``k`` as its score
minus the k-th threshold. The score is a weighted sum over the distinct word
stems of the text and is shared by all thresholds, which are ordered. A text's
severity is its expected grade.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.components import store
from pitchside.llm.words import PUNCTUATION, bound_batches, mix, text_bytes, text_chunks, word_hashes
from pitchside.sources.tables import table_path

# A word's features are its first 6, 7 and 8 bytes, so that its inflections
# share most of them, and the whole word. Scripts written without spaces have
# pairs of neighbouring characters besides. Features are hashed, and only those
# most related to the grades get a weight.
STEMS = (6, 7, 8, None)
FEATURE_BITS = 18
FEATURES_USED = 1000

# The model is fitted in one task on a random sample of about this many graded
# documents; weights of words that matter settle long before.
FIT_ROWS = 10_000
ROUNDS = 300
PENALTY = 1e-4


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


class Features(NamedTuple):
    """The distinct features of some texts: ``features[k]`` belongs to text ``rows[k]``, out of ``n``."""

    rows: np.ndarray
    features: np.ndarray
    n: int

    def score(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each text's features."""
        return np.bincount(self.rows, weights[self.features], self.n)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """For each feature, the sum of ``values`` over the texts that have it."""
        return np.bincount(self.features, values[self.rows], 1 << FEATURE_BITS)

    def most_related(self, grades: np.ndarray) -> Features:
        """Only the features whose texts' mean grade differs most surely from the others'."""
        count = np.bincount(self.features, minlength=1 << FEATURE_BITS)
        excess = self.spread(grades - grades.mean())
        surety = np.abs(excess) / np.sqrt(np.maximum(count * (1 - count / self.n), 1e-9))
        kept = np.zeros(len(count), bool)
        kept[np.argsort(-surety, kind="stable")[:FEATURES_USED]] = True
        own = kept[self.features]
        return Features(self.rows[own], self.features[own], self.n)


def character_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every two neighbouring characters of three or more UTF-8 bytes.

    Those are the scripts of East and South Asia, of which several have no spaces.
    """
    data, at = text_bytes(texts)
    first = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.zeros(len(first), np.uint64)
    for k in range(4):
        byte = data[np.minimum(first + k, len(data) - 1)]
        code = code << np.uint64(8) | np.where((k == 0) | ((byte & 0xC0) == 0x80), byte, 0).astype(np.uint64)
    row = np.searchsorted(at, first, side="right") - 1
    wide = data[first] >= 0xE0
    both = np.flatnonzero(wide[1:] & wide[:-1] & (row[1:] == row[:-1]))
    return row[both], mix(mix(code[both]) + code[both + 1])


def stem_features(texts: pa.Array) -> Features:
    row, pair = character_pairs(texts)
    pairs = [row << FEATURE_BITS | (pair & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)]
    for size in STEMS:
        words, at = word_hashes(texts, PUNCTUATION, size)
        feature = mix(words + np.uint64(size or 0)) & np.uint64((1 << FEATURE_BITS) - 1)
        pairs.append(np.repeat(np.arange(len(texts)), np.diff(at)) << FEATURE_BITS | feature.astype(np.int64))
    found = np.unique(np.concatenate(pairs))
    return Features((found >> FEATURE_BITS).astype(np.int32), (found & ((1 << FEATURE_BITS) - 1)).astype(np.int32), len(texts))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def exceedance(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The probability that the grade exceeds each threshold, one column per threshold."""
    return sigmoid(score[:, None] - thresholds)


def fit_ordinal(texts: Features, grades: np.ndarray, levels: int) -> Model:
    """Weights and ordered thresholds of greatest penalised likelihood, by gradient steps with momentum.

    ``levels`` is the number of grades, 0 to ``levels - 1``. The first
    threshold and the logarithms of the gaps between thresholds are free, so
    thresholds stay ordered. Each grade counts as the square root of its number
    of texts, so that rare ones are learned too.
    """
    texts = texts.most_related(grades)
    weights = np.zeros(1 << FEATURE_BITS)
    cuts = np.zeros(levels - 1)
    counts = np.bincount(grades, minlength=levels)
    share = 1 / np.sqrt(counts[grades])
    share /= share.sum()
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, cuts)]
    for step in range(1, ROUNDS + 1):
        thresholds = cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))])
        above = np.hstack([np.ones((texts.n, 1)), exceedance(texts.score(weights), thresholds), np.zeros((texts.n, 1))])
        row = np.arange(texts.n)
        high, low = above[row, grades], above[row, grades + 1]
        chance = np.maximum(high - low, 1e-12)
        # Derivatives of -log(high - low) by the score and by each threshold.
        to_high, to_low = share * high * (1 - high) / chance, share * low * (1 - low) / chance
        by_threshold = np.bincount(grades, to_high, levels)[1:] - np.bincount(grades, to_low, levels)[:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradients = (
            texts.spread(to_low - to_high) + PENALTY * weights,
            np.concatenate([later[:1], later[1:] * np.exp(cuts[1:])]),
        )
        for values, gradient, (mean, square) in zip((weights, cuts), gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(weights, cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))]))


def _fit(levels: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, features, grades, n = [], [], [], 0
        for batch in batches:
            for start, end in text_chunks(batch["text"]):
                found = stem_features(batch["text"].slice(start, end - start))
                rows.append(found.rows + n)
                features.append(found.features)
                n += found.n
            grades.append(batch["grade"].to_numpy())
        if n:
            texts = Features(np.concatenate(rows), np.concatenate(features), n)
            model = fit_ordinal(texts, np.concatenate(grades).astype(np.int64), levels)
            packed = [pa.array([x.tobytes()], pa.binary()) for x in model]
            yield pa.RecordBatch.from_arrays(packed, ["weights", "thresholds"])

    return run


def learn_toxicity(graded: DataFrame, levels: int) -> Model:
    """The model of ``graded(text, grade)``, with grades from 0 to ``levels - 1``.

    The rows are read by one task, so the caller bounds their number. Rows with
    a null text or grade teach nothing. Without any row left, every text has
    severity 0.
    """
    bound_batches(graded.sparkSession)
    rows = graded.where(f"text IS NOT NULL AND grade BETWEEN 0 AND {levels - 1}").select("text", "grade")
    found = rows.repartition(1).mapInArrow(_fit(levels), "weights binary, thresholds binary").first()
    if found is None:
        return Model(np.zeros(1 << FEATURE_BITS), np.full(levels - 1, np.inf))
    return Model(*(np.frombuffer(x) for x in found))


def _grade(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = model.value
        for batch in batches:
            for start, end in text_chunks(batch["text"]):
                part = batch.slice(start, end - start)
                texts = stem_features(part["text"])
                above = exceedance(texts.score(weights), thresholds)
                above[np.bincount(texts.rows, minlength=texts.n) == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(above.sum(1)), pa.array((above > 0.5).sum(1))], ["id", "severity", "grade"]
                )

    return run


def grade_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The toxicity of each whole text: ``id_col``, ``severity`` and ``grade``.

    ``severity`` is the expected grade, from 0 to the highest one, and
    ``grade`` the median one. A text without words, null or empty, has both at
    0. Each row is graded by itself, so repeated rows and null ids need no
    care. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id", F.lit(0.0).alias("severity"), F.lit(0).cast("long").alias("grade")).schema
    return rows.mapInArrow(_grade(shared), schema).withColumnRenamed("id", id_col)


def grade_labelled(labelled: DataFrame) -> DataFrame:
    """Three grades for ``labelled(text, toxic)``: 0 clean, 1 toxic, 2 strongly toxic.

    The labels only tell toxic texts from others. A first model scores the
    toxic ones, and those at or above their median are the strongly toxic.
    """
    rows = labelled.select(F.struct("text", "toxic").alias("row"), "text")
    scored = grade_toxicity(rows, learn_toxicity(labelled.select("text", F.col("toxic").alias("grade")), 2), "row")
    toxic = F.col("row.toxic") == 1
    median = scored.where(toxic).agg(F.percentile_approx("severity", 0.5)).first()[0]
    strong = F.col("severity") >= F.lit(median)
    return scored.select("row.text", F.when(~toxic, 0).when(strong, 2).otherwise(1).alias("grade"))


def document_toxicity(spark: SparkSession, data_dir: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Severity and grade of every document, learned from about ``fit_rows`` random labelled ones."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    share = min(1.0, fit_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = docs.select("doc_id", "text").join(chosen.select("doc_id", "toxic"), "doc_id").where("text IS NOT NULL")
    model = learn_toxicity(grade_labelled(store(labelled.where("toxic IS NOT NULL"), "labelled")), 3)
    return grade_toxicity(docs, model).withColumn("toxic", F.col("grade") > 0)
