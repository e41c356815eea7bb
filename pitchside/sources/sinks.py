"""Writers and read-back helpers: JSON lines, CSV, snapshots, global positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.session import checkpoint_root
from pitchside.sources.tables import nan_to_null

# ISO-8601 local date-time to the microsecond, with no zone.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# CSV dialect: a header line, fields quoted with '"', and a quote inside a
# field written twice, as most other tools expect. White space around a
# value is kept: team names can end in a space.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": ISO_TIMESTAMP,
    "encoding": "UTF-8",
}


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write JSON lines with ISO-8601 timestamps."""
    writer = df.write.mode("overwrite").option("timestampNTZFormat", ISO_TIMESTAMP)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines back with a declared schema, in the schema's column order.

    NaN in a double column comes back as null, as from every other scan.
    """
    return nan_to_null(
        spark.read.schema(schema)
        .option("timestampNTZFormat", ISO_TIMESTAMP)
        .json(path)
        .select(*schema.fieldNames())
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header and no index column."""
    writer = df.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table snapshot as Parquet; ``path`` is replaced.

    Rows of a partitioned table are first gathered by partition into tasks of
    even size, so that a partition gets few files and a large one several.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet snapshot and return it read back with the same schema.

    The schema is declared on the read, so an empty snapshot reads back as an
    empty table rather than failing schema inference.
    """
    write_snapshot(df, path, partition_by)
    return read_snapshot(df.sparkSession, path, df.schema)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet snapshot back with its declared schema and column order.

    Partition columns take their type from ``schema``, not from inference.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in a global order.

    A window without a partition would pull every row into one task.
    Instead the rows are range-partitioned and sorted by ``order``, each row
    takes its index within its partition, and the sorted result is
    checkpointed so that both passes below see the same partitions. Row
    counts per partition (one row per partition) give each partition's
    offset; that small table is broadcast back.
    """
    checkpoint_root(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_pid", "_local", "_offset")
    )
