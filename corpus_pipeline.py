"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of stored tables. All but the last return documents with the columns
they got; the last returns token pieces placed in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.components import store
from pitchside.llm.decontamination import find_contamination
from pitchside.llm.language import UNDETERMINED, corpus_profiles, identify_language
from pitchside.llm.near_duplicates import drop_near_duplicates
from pitchside.llm.packing import pack_documents
from pitchside.llm.personal_data import redact_personal_data
from pitchside.sources.tables import table_path


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, to pass through an operator whole."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of no language: without text or without a letter.

    Where no document teaches a language, none can be told, and all texts with a letter stay.
    """
    profiles = corpus_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(_rows(docs), profiles, "row")
    return found.where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 0.8 of its five-word shingles."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the stored benchmark."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_contamination(_rows(docs), benchmark, "row").where("n_hit = 0").select("row.*")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; ``n_chars`` follows the new text."""
    clean = redact_personal_data(docs)
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", length).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack their ids into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written before the next begins."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
