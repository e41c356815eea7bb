"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from pitchside.llm.components import connected_components
from pitchside.llm.near_duplicates import drop_near_duplicates, near_duplicates

COLUMNS = "doc_id long, text string"


def _sets(texts: list, size: int) -> list[set]:
    words = [re.findall(r"[^ \t\n\v\f\r]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) for t in texts]
    return [{tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()) for w in words]


def _components(rows: list[tuple], size: int) -> dict[int, int]:
    """The smallest id linked to each document, by comparing every pair."""
    sets = _sets([t for _, t in rows], size)
    label = {k: k for k in range(len(rows))}
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = {k: new if v == old else v for k, v in label.items()}
    return {rows[k][0]: min(rows[j][0] for j in label if label[j] == label[k]) for k in label}


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.randint(5, 120))
        for _ in range(draw.randint(1, 12)):
            words = list(base)
            for _ in range(draw.randint(0, 1 + len(words) // 30)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    draw.shuffle(rows)
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "Two words"), (1004, "two\tWORDS"), (1005, "É x"), (1006, "é x")]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, COLUMNS), shingle_words=4).collect()}
    assert got == _components(rows, 4)
    assert len(set(got.values())) > 12


def test_set_sizes_and_other_columns(spark):
    rows = [(1, "a b c d e f", 9, 9), (2, "a b", 9, 9), (3, None, 9, 9), (4, "a a a a a a a a", 9, 9)]
    docs = spark.createDataFrame(rows, COLUMNS + ", n_shingles int, high int")
    got = {r.doc_id: r.n_shingles for r in near_duplicates(docs).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 1}


def test_one_of_each_group_stays_with_all_columns(spark):
    text = "one two three four five six seven"
    rows = [(5, text, 1), (5, text, 1), (5, "another text under the same id", 1), (6, text.upper(), 2), (None, None, 3), (7, "", 4)]
    docs = spark.createDataFrame(rows, COLUMNS + ", stays int")
    kept = sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_empty_table_and_low_threshold(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert near_duplicates(docs).collect() == []
    with pytest.raises(ValueError):
        near_duplicates(docs, percent=50)


def test_components_of_paths_stars_and_rings(spark):
    draw = random.Random(2)
    path = [(k, k + 1) for k in range(40)]
    star = [(100, 100 + k) for k in range(1, 30)]
    ring = [(200 + k, 200 + (k + 1) % 9) for k in range(9)]
    edges = [e if draw.random() < 0.5 else e[::-1] for e in path + star + ring] + [(300, 300)]
    draw.shuffle(edges)
    roots = {r.vertex: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {k: 0 for k in range(41)} | {100 + k: 100 for k in range(30)} | {200 + k: 200 for k in range(9)}
