"""A Merkle manifest of a dataset, with a proof of membership for every row.

Rows are appended in order to the tree of their part of the dataset, and the
parts' tops to the tree of the whole. A node joins up to eight nodes below it.
While a run of siblings is open, each of its subtrees carries the partial
witnesses of its rows; when the run is complete, every witness gains the
siblings to its left and right, and the run's digest is appended one level up.

On a cluster each task appends one aligned block of 4,096 rows. The blocks'
tops are appended likewise, block by block, until one top is left; the
witnesses of the upper levels then travel down to the blocks. So no task
holds more than a block, however large a part is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.cells import whole_cells
from pitchside.llm.components import store
from pitchside.sources.sinks import with_position

FANOUT = 8
BLOCK_LEVELS = 4

PROOF = "array<struct<before: string, after: string>>"
_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text; a null value is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def append_all(digests: list[str], levels: int, fanout: int = FANOUT) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of the tree of ``levels`` levels over ``digests``, and each one's siblings level by level."""
    witnesses: list[list[tuple[str, str]]] = [[] for _ in digests]
    runs: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def append(level: int, node: tuple[str, int, int]) -> None:
        runs[level].append(node)
        if level < levels and len(runs[level]) == fanout:
            complete(level)

    def complete(level: int) -> None:
        run, runs[level] = runs[level], []
        joined = "".join(digest for digest, _, _ in run)
        for k, (digest, start, end) in enumerate(run):
            siblings = (joined[: k * len(digest)], joined[(k + 1) * len(digest) :])
            for witness in witnesses[start:end]:
                witness.append(siblings)
        append(level + 1, (sha256(joined.encode()).hexdigest(), run[0][1], run[-1][2]))

    for k, digest in enumerate(digests):
        append(0, (digest, k, k + 1))
    for level in range(levels):
        if runs[level]:
            complete(level)
    return runs[levels][0][0], witnesses


def _height(size: int, most: int) -> int:
    """Levels of the tree over ``size`` nodes that lie within a block of ``most`` levels."""
    levels = 0
    while levels < most and FANOUT**levels < size:
        levels += 1
    return levels


def _tops(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top of each block."""
    for table, at in whole_cells(batches, "tree", "block"):
        digests = table["digest"].to_pylist()
        first = table.take(pa.array(at[:-1]))
        sizes = first["size"].to_pylist()
        tops = [append_all(digests[a:b], _height(n, levels))[0] for a, b, n in zip(at[:-1], at[1:], sizes)]
        yield pa.RecordBatch.from_arrays(
            [*(first[c].combine_chunks() for c in ("tree", "size", "block")), pa.array(tops, pa.string())],
            ["tree", "size", "pos", "digest"],
        )


def _witnesses(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node with its whole proof; the first row of a block holds the proof of its top."""
    for table, at in whole_cells(batches, "tree", "block"):
        for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
            top, nodes = table.slice(start, 1).to_pylist()[0], table.slice(start + 1, end - start - 1)
            upper = [(step["before"], step["after"]) for step in top["proof"]]
            _, lower = append_all(nodes["digest"].to_pylist(), _height(nodes["size"][0].as_py(), levels))
            nodes = nodes.select(["kept", "digest"])
            for name in ("subroot", "root"):
                nodes = nodes.append_column(name, pa.array([top[name]] * len(nodes), pa.string()))
            yield from nodes.append_column("proof", pa.array([w + upper for w in lower], _PROOF)).to_batches()


def _prove(nodes: DataFrame, largest: int, levels: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes(tree, size, pos, digest, kept)`` with their proofs.

    ``crown`` gives the subroot, root and proof of every tree's top.
    """
    block = FANOUT**levels
    nodes = nodes.withColumn("block", F.floor(F.col("pos") / block))
    dealt = nodes.drop("kept").repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")
    tops = store(dealt.mapInArrow(partial(_tops, levels), "tree long, size long, pos long, digest string"), "tops")
    if largest > block:
        above = tops.withColumn("size", F.ceil(F.col("size") / block)).withColumn("kept", F.struct("tree", "pos"))
        upper = _prove(above, -(-largest // block), levels, crown).select("kept.*", "subroot", "root", "proof")
    else:
        upper = crown(tops)
    upper = upper.withColumnRenamed("pos", "block").withColumn("pos", F.lit(-1).cast("long"))
    together = nodes.unionByName(upper, allowMissingColumns=True).repartition("tree", "block")
    kept = nodes.schema["kept"].dataType.simpleString()
    return together.sortWithinPartitions("tree", "block", "pos").mapInArrow(
        partial(_witnesses, levels), f"kept {kept}, digest string, subroot string, root string, proof {PROOF}"
    )


def _whole(levels: int, tops: DataFrame) -> DataFrame:
    """The tops of all parts, proved in the tree of the whole dataset."""

    def last(top: DataFrame) -> DataFrame:
        return top.select(
            "tree", "pos", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.expr(f"cast(array() AS {PROOF})").alias("proof")
        )

    parts = tops.count()
    nodes = with_position(tops.select(F.struct("tree", "pos").alias("kept"), "digest"), [F.col("kept")]).select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(parts).cast("long").alias("size"),
        (F.col("position") - 1).alias("pos"),
        "digest",
        "kept",
    )
    return _prove(nodes, parts, levels, last).select("kept.*", F.col("digest").alias("subroot"), "root", "proof")


def merkle_manifest(
    rows: DataFrame, part: Column, order: Column, digest: Column, kept: Column, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Prove every row's membership in its part of a dataset and in the whole.

    In each ``part`` the rows' ``digest`` values are leaves in ascending
    ``order``; the parts' roots, ordered by ``part``, are the leaves of the
    whole. Nulls come first and strings compare by their bytes. While several
    nodes remain, every eight consecutive ones (the last run may have fewer)
    are replaced by the SHA-256 of their joined digests. Returns

    - ``kept``: whatever the caller wants to carry along
    - ``digest``, ``subroot`` (of the part) and ``root`` (of the whole)
    - ``proof``: per level the siblings' digests ``before`` and ``after``;
      :func:`fold` leads from a digest and its proof to the root

    Rows of equal order are placed by their digests, so repeated rows are
    leaves of their own. A part of one row is its digest. An empty table gives
    no rows.
    """
    leaves = store(rows.select(part.alias("part"), order.alias("order"), digest.alias("digest"), kept.alias("kept")), "leaves")
    placed = with_position(
        leaves, [F.col("part").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest")]
    )
    sizes = placed.groupBy("part").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    sizes = store(sizes, "parts").withColumnRenamed("part", "own")
    nodes = placed.join(sizes, F.col("part").eqNullSafe(F.col("own"))).select(
        "tree", "size", (F.col("position") - F.col("tree")).alias("pos"), "digest", "kept"
    )
    return _prove(nodes, sizes.agg(F.max("size")).first()[0] or 0, block_levels, partial(_whole, block_levels))
