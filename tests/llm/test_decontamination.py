"""Benchmark passages against a search for every window."""

from __future__ import annotations

import random
import re

from pitchside.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        size = min(10, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_full_search(spark):
    draw = random.Random(4)
    items = [(k, " ".join(draw.choices("abcdefgh", k=draw.randint(1, 30)))) for k in range(2, 14)]
    items += [(1, "only-three,words"), (50, None), (51, "?!"), (2, items[0][1])]
    rows = [(0, None), (1, ""), (2, "Only three words and ONLY THREE"), (2, "été only three words")]
    for k in range(3, 60):
        item = _words(draw.choice(items[:12])[1])
        cut = draw.randint(0, len(item))
        rows.append((k, " ".join(draw.choices("abcdefghijkl", k=draw.randint(0, 20)) + item[cut:] + item[:cut])))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((k, *_expected(text, items)) for k, text in rows)
    for block in (1 << 20, 100):
        found = find_contamination(docs, benchmark, block_bytes=block).collect()
        got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found)
        assert got == expected
        assert all(sum(x["end"] - x["first"] for x in r["hits"]) == r["n_hit"] for r in found)


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "a b")], docs)
    assert find_contamination(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).collect() == []
    assert find_contamination(some, spark.createDataFrame([], items)).first()["n_hit"] == 0
