"""Scans of the stored tables, each with its declared schema.

A table named ``name`` lives at ``<data_dir>/<name>.parquet``. Doubles are
read with NaN turned into SQL NULL, so that every later operator has one
notion of a missing value.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path for a file stream over table ``name``.

    A file-stream source lists a folder or a glob. A stored table may be a
    single file, so it is named by a one-choice glob (``{name}``) that
    matches exactly that file, or every file of a folder of that name.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(
                F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(
                    field.name
                )
            )
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict | None = None,
    keep_nan: bool = False,
) -> DataFrame:
    """Read a stored table with a declared schema.

    Parquet by default; any other format Spark reads can be named, with its
    options. Filters and projections applied later reach the scan.
    """
    reader = spark.read.format(fmt).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path)
    return df if keep_nan else nan_to_null(df)


def read_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, table_path(data_dir, "match_log"), schemas.MATCH_LOG)


def read_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, table_path(data_dir, "leagues"), schemas.LEAGUES)


def read_league_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, table_path(data_dir, "league_aliases"), schemas.LEAGUE_ALIASES)


def read_fixture_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(
        spark, table_path(data_dir, "fixture_payloads"), schemas.FIXTURE_PAYLOADS
    )


def read_schedule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, table_path(data_dir, "schedule_pages"), schemas.SCHEDULE_PAGES)


def read_knockout_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, table_path(data_dir, "knockout_ties"), schemas.KNOCKOUT_TIES)


def read_odds_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, table_path(data_dir, "odds_documents"), schemas.ODDS_DOCUMENTS)


def read_matches_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Match records from JSON with the match-log schema; NaN expected goals become null.

    JSON Lines (one record per line) is the default, since a file can then be
    split across tasks. ``multi_line`` reads files that each hold one JSON
    array of records; such a file is read whole by one task.
    Timestamps are ISO-8601 text without a zone.
    """
    reader = (
        spark.read.schema(schemas.MATCH_LOG)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("multiLine", "true" if multi_line else "false")
    )
    return nan_to_null(reader.json(path).select(*schemas.MATCH_COLUMNS))


def read_match_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Match records from files that each hold one JSON array of them.

    Where every record stands on a line of its own, or several do, a file is
    split across tasks by its lines. Only files laid out otherwise, such as with
    a line per field, are each read whole by one task.
    """
    value = F.btrim("value", F.lit(" \t\r[],"))
    array = F.concat(F.lit("["), value, F.lit("]"))
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    lines = spark.read.text(path).select(F.from_json(array, T.ArrayType(schemas.MATCH_LOG), options).alias("records"))
    if not lines.filter(F.col("records").isNull()).isEmpty():
        return read_matches_json(spark, path, multi_line=True)
    return nan_to_null(lines.select(F.inline("records")).select(*schemas.MATCH_COLUMNS))


def read_log_or_files(spark: SparkSession, table: str, files: str) -> DataFrame:
    """The match log from its stored table or, if that can't be read, from files of JSON arrays.

    Each file holds one array of matches. ``loaded_from`` is ``table`` or
    ``files``; the rows are the same either way. Fails if neither can be read.
    """
    try:
        spark.read.parquet(table)
    except PySparkException:
        return read_match_arrays(spark, files).withColumn("loaded_from", F.lit("files"))
    return scan(spark, table, schemas.MATCH_LOG).withColumn("loaded_from", F.lit("table"))


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned by ``key`` over the cluster's cores if it has fewer partitions.

    A landed table stored as a few large files reads as a few partitions;
    heavy per-row work on it (parsing pages or bodies) would then run on a
    few cores. A table already split wider is left as it is, so nothing is
    shuffled for nothing; so is a stream, whose source decides its batches.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)
