"""Connected components of an edge table, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import run_folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs a task and not the steps before it. The folder is
    the cluster's to clear once the results are stored.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Every vertex of ``edges(a, b)`` with ``root``, the smallest vertex it can reach.

    Alternates two contractions until nothing changes: each vertex hands its
    larger neighbours, then its smaller ones, to the smallest neighbour it
    knows. Every row of every round is one edge, so a hub's edges are spread
    by the join on it and never gathered. Self-loops are ignored; a table
    without edges gives no rows.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct()
    links, before = store(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("v").alias("vertex"), F.col("m").alias("root")).union(
                links.select("m", "m").distinct()
            )
        before = state
        both = links.union(links.select("m", "v")).toDF("u", "w")
        least = both.groupBy("u").agg(F.least("u", F.min("w")).alias("m"))
        larger = both.where("w > u").join(least, "u").select(F.col("w").alias("v"), "m").distinct()
        least = larger.groupBy("v").agg(F.min("m").alias("low"))
        joined = larger.join(least, "v")
        links = store(
            joined.select("v", F.col("low").alias("m"))
            .union(joined.where("m > low").select("m", "low"))
            .distinct(),
            "links",
        )
