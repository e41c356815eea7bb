"""Exact top-k search against sorting all scores."""

from __future__ import annotations

import random

from pitchside.llm.top_k import top_k

COLUMNS = "vec_id long, weights array<long>, score long"


def test_ranks_equal_a_full_sort(spark):
    draw = random.Random(1)
    rows = [(k, [draw.choice((0, 0, 1, -2, 3)) for _ in range(draw.randint(0, 8))], 0) for k in range(90)]
    rows += [(200 + k, [1, 1, 1], 0) for k in range(30)]
    odd = [(300, None, 0), (301, [1, None], 0), (None, [9, 9, 9], 0)]
    vectors = spark.createDataFrame(rows + odd, COLUMNS)
    asked = vectors.where("vec_id % 7 = 0 OR vec_id IS NULL")
    expected = []
    for query, weights, _ in rows:
        if query % 7 == 0:
            scores = sorted((-sum(a * b for a, b in zip(weights, w)), k) for k, w, _ in rows if k != query)
            expected += [(query, rank + 1, k, -s) for rank, (s, k) in enumerate(scores[:5])]
    for cells in ({}, {"cell_queries": 4, "cell_candidates": 16}):
        assert sorted(map(tuple, top_k(asked, vectors, **cells).collect())) == sorted(expected)


def test_few_or_no_candidates(spark):
    two = spark.createDataFrame([(1, [1], 0), (1, [1], 0), (2, [3], 0), (2, [3], 0)], COLUMNS)
    got = sorted(map(tuple, top_k(two, two).collect()))
    assert got == [(1, 1, 2, 3), (1, 2, 2, 3), (2, 1, 1, 3), (2, 2, 1, 3)]
    assert top_k(two.where("vec_id = 1"), two.where("vec_id = 1")).collect() == []
    assert top_k(two, two.where("false")).collect() == []
