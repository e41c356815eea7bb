"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams. A text
is ranked the same way, and its language is the one whose profile has the
least out-of-place distance: for each of the text's n-grams, how far its rank
is from its rank in the profile, or the profile's length if it has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchside.llm.words import bound_batches, text_chunks
from pitchside.sources.tables import table_path

PROFILE_GRAMS = 400
UNDETERMINED = "und"

# Profiles settle after a few hundred texts, so they are learned from a random
# sample of about this many labelled documents of each language.
FIT_ROWS = 2_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            table[point] = ord(char.lower()[0])
    return table


def letter_grams(text: str) -> np.ndarray:
    """Every run of one to three characters within a padded word, as a number.

    Words are runs of letters, padded with a blank on both sides; a run of
    blanks only doesn't count.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = np.concatenate([[0], _letters()[points], [0]])
    blank = letters == 0
    letters = letters[~(blank & np.append(False, blank[:-1]))]
    two = letters[:-1] << 21 | letters[1:]
    three = letters[:-2] << 42 | two[1:]
    return np.concatenate([letters[letters > 0], -two, three[letters[1:-1] > 0]])


def ranked(grams: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` most frequent n-grams, most frequent first; ties by n-gram."""
    found, count = np.unique(grams, return_counts=True)
    return found[np.argsort(-count, kind="stable")[:most]]


def out_of_place(grams: np.ndarray, profile: tuple[np.ndarray, np.ndarray]) -> int:
    """Distance of ranked n-grams from a profile, given as its sorted n-grams and their ranks."""
    known, ranks = profile
    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    far = np.abs(ranks[place] - np.arange(len(grams)))
    return int(np.where(known[place] == grams, np.minimum(far, PROFILE_GRAMS), PROFILE_GRAMS).sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's n-grams, summed per chunk of texts."""
    for batch in batches:
        for start, end in text_chunks(batch["text"]):
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"][start:end].to_pylist(), batch["text"][start:end].to_pylist()):
                texts.setdefault(lang, []).append(letter_grams(text))
            for lang, grams in texts.items():
                found, count = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(count)],
                    ["lang", "gram", "n"],
                )


def sample_limit(rows: int, wanted: int) -> int:
    """The bound below which a 62-bit hash keeps about ``wanted`` of ``rows`` rows, or all if there are fewer."""
    return min(1 << 62, (wanted << 62) // rows)


def learn_profiles(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> dict[str, list[int]]:
    """The profile of every language in ``labelled(lang, text)``.

    Rows without a language or text teach nothing. About ``fit_rows`` random
    texts of each language are read, all of them if it has fewer; which ones
    depends on the texts alone. Only the profiles and the number of texts of
    each language reach the driver.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    limits = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, sample_limit(n, fit_rows))))
    chosen = rows.where(F.shiftrightunsigned(F.xxhash64("text"), 2) < F.element_at(limits, F.col("lang")))
    counts = chosen.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= PROFILE_GRAMS)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _predict(profiles) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = []
        for lang, grams in sorted(profiles.value.items()):
            order = np.argsort(grams)
            known.append((lang, (np.array(grams)[order], order)))
        for batch in batches:
            langs, scores = [], []
            for text in batch["text"]:
                grams = ranked(letter_grams(text.as_py() or ""), PROFILE_GRAMS)
                far = [out_of_place(grams, profile) for _, profile in known] if len(grams) else []
                best = int(np.argmin(far)) if far else None
                langs.append(UNDETERMINED if best is None else known[best][0])
                scores.append(0.0 if best is None else 1 - far[best] / (PROFILE_GRAMS * len(grams)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"]
            )

    return run


def identify_language(
    docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of each whole text: ``id_col``, ``lang_pred`` and ``score``.

    ``score`` is 1 for a text ranked exactly like its language's profile and 0
    for one that shares no n-gram with it. A text that is null or has no
    letter, or any text if there are no profiles, is ``und`` with score 0.
    Equal distances go to the first language in alphabetical order. Each row is
    judged by itself, so repeated rows and null ids need no care; the id may
    have any type, also a struct of the row. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(_predict(shared), schema).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training, by a checksum of its id: one in four."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def corpus_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Language profiles learned from the labelled documents that aren't held out."""
    return learn_profiles(docs.where(~held_out()).select("lang", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles of the documents that aren't held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify_language(docs, corpus_profiles(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
