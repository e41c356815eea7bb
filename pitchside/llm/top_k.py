"""Exact top-k search: exhaustive term-at-a-time scoring of sparse rows.

Queries and candidates are dealt into a grid of blocks, and each cell of the
grid is scored by itself. A cell turns its candidates into postings, a list of
(row, weight) for each term. Each term of a query adds its weighted postings
to a dense array of scores, from which the best are selected. The cells' best
are then merged per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchside.sources.tables import table_path

# Rows of a cell. They bound a task's memory; larger cells repeat rows less often.
CELL_CANDIDATES = 8_192
CELL_QUERIES = 4_096


def postings(vectors: pa.Array) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, the rows with a weight for it and those weights; a slice if that's every row."""
    vectors = vectors.cast(pa.large_list(pa.int64()))
    sizes = np.diff(vectors.offsets.to_numpy())
    weights = vectors.flatten().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keep = weights != 0
    order = np.argsort(terms[keep], kind="stable")
    rows, terms, weights = rows[keep][order], terms[keep][order], weights[keep][order]
    found, first = np.unique(terms, return_index=True)
    ends = np.append(first[1:], len(terms))
    return {
        term: (slice(None) if end - start == len(sizes) else rows[start:end], weights[start:end])
        for term, start, end in zip(found.tolist(), first.tolist(), ends.tolist())
    }


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _score(k: int) -> Callable:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return schema.empty_table()
        ids = candidates["id"].to_numpy()
        lists = postings(candidates["weights"].combine_chunks())
        found = []
        for query, weights in zip(queries["id"].to_pylist(), queries["weights"]):
            scores = np.zeros(len(ids), np.int64)
            for term, weight in enumerate(weights.values.to_numpy().tolist()):
                if weight and term in lists:
                    rows, values = lists[term]
                    scores[rows] += weight * values
            others = np.flatnonzero(ids != query)
            top = others[best(scores[others], ids[others], k)]
            found.append((np.full(len(top), query), ids[top], scores[top]))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], schema=schema)

    return run


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    weights_col: str = "weights",
    cell_queries: int = CELL_QUERIES,
    cell_candidates: int = CELL_CANDIDATES,
) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query.

    Both tables have an integer id and an array of integer weights, one per
    term; terms that an array doesn't reach weigh 0. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. A
    query isn't its own candidate, nor is any row with its id. Rows with a null
    id, array or weight take no part. Repeated candidates each take a rank;
    repeated queries are answered once, by one of their arrays. A query without
    other candidates has no rows. Scores are 64-bit integers.
    """
    usable = F.col("id").isNotNull() & F.col("weights").isNotNull() & ~F.exists("weights", F.isnull)

    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(weights_col).alias("weights")).where(usable)

    asked, known = rows(queries).groupBy("id").agg(F.max("weights").alias("weights")), rows(candidates)
    n_asked = max(1, -(-queries.count() // cell_queries))
    n_known = max(1, -(-candidates.count() // cell_candidates))

    def cell(own: int, other: int, names: tuple[str, str]) -> list[F.Column]:
        """A row's own block, and every block of the other table."""
        return [
            F.pmod(F.xxhash64("id", "weights"), F.lit(own)).alias(names[0]),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(names[1]),
        ]

    left = asked.select("*", *cell(n_asked, n_known, ("q", "c"))).groupBy("q", "c")
    right = known.select("*", *cell(n_known, n_asked, ("c", "q"))).groupBy("q", "c")
    scored = left.cogroup(right).applyInArrow(_score(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by inner product in steps of 1/256.

    Vectors that are null or have null or non-finite components take no part.
    """
    x = F.col("embedding")
    finite = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = (
        spark.read.parquet(table_path(data_dir, "embeddings"))
        .where(finite)
        .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("weights"))
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
