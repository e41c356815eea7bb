"""The Merkle manifest against a tree built level by level in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pitchside.llm import manifest


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root over ``leaves`` and each leaf's siblings, level by level."""
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    proofs = [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            above.append((_digest(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_equals_a_tree_in_memory(spark, levels):
    parts = {None: 1, "": 9, "B": 64, "a": 65, "é": 130, "z": 8, **{f"p{k:02}": 1 + k for k in range(12)}}
    rows = [(part, k // 2, _digest(str(part), str(k))) for part, n in parts.items() for k in range(n)]
    table = spark.createDataFrame(rows, "part string, at long, own string").repartition(5)
    got = manifest.merkle_manifest(table, F.col("part"), F.col("at"), F.col("own"), F.struct("part", "at"), levels)
    expected, tops = {}, []
    for part in sorted(parts, key=lambda p: (p is not None, (p or "").encode())):
        leaves = [own for _, own in sorted((at, own) for p, at, own in rows if p == part)]
        root, proofs = _tree(leaves)
        tops.append(root)
        expected |= {leaf: (part, root, proof) for leaf, proof in zip(leaves, proofs)}
    root, crown = _tree(tops)
    found = got.withColumn("folded", manifest.fold(F.col("digest"), F.col("proof"))).collect()
    assert len(found) == len(rows)
    for row in found:
        part, subroot, proof = expected[row["digest"]]
        assert (row["kept"]["part"], row["subroot"], row["root"], row["folded"]) == (part, subroot, root, root)
        assert [tuple(step) for step in row["proof"]] == proof + crown[tops.index(subroot)]


def test_row_digest_and_small_tables(spark):
    rows = [(1, "é", None), (None, "", 3)]
    table = spark.createDataFrame(rows, "a long, b string, c int")
    got = [row[0] for row in table.select(manifest.row_digest("a", "b", "c")).collect()]
    assert got == [_digest("1:1", "2:é", "-"), _digest("-", "0:", "1:3")]
    one = manifest.merkle_manifest(table.limit(1), F.col("b"), F.col("a"), F.lit("d"), F.col("a")).collect()
    assert [(row["subroot"], row["root"], row["proof"]) for row in one] == [("d", "d", [])]
    twice = table.unionAll(table).select(F.lit(1).alias("a"), manifest.row_digest("a", "b").alias("d"))
    found = manifest.merkle_manifest(twice, F.lit(None).cast("string"), F.col("a"), F.col("d"), F.col("a"))
    assert found.where(manifest.fold(F.col("digest"), F.col("proof")) == F.col("root")).count() == 4
    none = manifest.merkle_manifest(table.where("false"), F.col("b"), F.col("a"), F.lit("d"), F.col("a"))
    assert none.collect() == []
