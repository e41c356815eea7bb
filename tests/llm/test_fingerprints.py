"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from pitchside.llm import fingerprints


def _plain(text, size=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(gram, 42) for gram in grams]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def _components(prints, bits):
    root = list(range(len(prints)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, x in enumerate(prints):
        for j in range(i):
            if ((x ^ prints[j]) & (1 << 64) - 1).bit_count() <= bits:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(k) for k in range(len(prints))]


@pytest.mark.parametrize("step", [1, 7, 1 << 20])
def test_fingerprint_of_any_text(step):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "A b\x0bC", "a b c d", "A B C D", "é ü à ö É", "x" * 100]
    texts += [" ".join(draw.choices("a b cc ddd E".split(), k=n)) + " " for n in (3, 5, 40, 200)]
    assert [fingerprints.fingerprint(t and t.encode(), 4, step) for t in texts] == [_plain(t) for t in texts]


@pytest.mark.parametrize("block", [20_000, 7])
def test_links_join_all_pairs_within_four_bits(spark, block):
    draw = random.Random(5)
    prints = {0, -1, 1 << 62}
    for _ in range(30):
        center = draw.getrandbits(64)
        for _ in range(12):
            near = center
            for bit in draw.sample(range(64), draw.randint(0, 5)):
                near ^= 1 << bit
            prints.add(near - (1 << 64) if near >> 63 else near)
    prints = sorted(prints)
    table = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    links = fingerprints.similar_fingerprints(table, block=block).collect()
    assert all((((a ^ b) & (1 << 64) - 1).bit_count()) <= 4 for a, b in links)
    linked = _components_of_links(prints, links)
    assert linked == _components(prints, 4)


def _components_of_links(items, links):
    place, root = {x: k for k, x in enumerate(items)}, list(range(len(items)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in links:
        low, high = sorted((find(place[a]), find(place[b])))
        root[high] = low
    return [find(k) for k in range(len(items))]


def test_documents(spark):
    base = " ".join(f"w{k}" for k in range(400))
    rows = [
        (5, base, 1), (3, base.replace("w200 ", "other "), 1), (9, base.upper(), 1), (9, base, 1),
        (4, None, 1), (2, "", 1), (7, "short text", 1), (8, "quite another text of seven words here", 1), (None, base, 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(map(tuple, fingerprints.similar_documents(docs).collect()), key=str)
    prints = [_plain(text) for _, text, _ in rows]
    roots = _components(prints, 4)
    least = {r: min(k for (k, _, _), own in zip(rows, roots) if own == r and k is not None) for r in roots}
    assert got == sorted([(k, p, least[r]) for (k, _, _), p, r in zip(rows, prints, roots)], key=str)
    assert fingerprints.similar_documents(docs.where("false")).collect() == []
    with pytest.raises(ValueError):
        fingerprints.similar_documents(docs, bits=5)
