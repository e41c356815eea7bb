"""Packing: every token id once, in sequences that fit, with little room wasted."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchside.llm.packing import encoder, first_fit_decreasing, load_tokenizer, pack_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(max_examples=200, deadline=None)
def test_first_fit_is_the_plain_rule(lengths):
    bins, offsets = first_fit_decreasing(np.array(lengths, int), 20)
    free = [20] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        place = next(b for b, room in enumerate(free) if room >= lengths[k])
        assert (bins[k], offsets[k]) == (place, 20 - free[place])
        free[place] -= lengths[k]


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files in TOKENIZER_DIR")
def test_pieces_restore_every_document(spark):
    texts = ["Plain words, and 123 numbers.", "", None, "naïve 日本語 \n\t  x", "a" * 500, "it's <|endoftext|> said"] * 3
    rows = [(k // 2, text, "x") for k, text in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = pack_documents(docs, FILE, tokens=8, group_pieces=10, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(FILE)
    expected = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t, _ in rows)

    sequences, cut = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        cut[p.doc_id, p.doc_tokens].append((p.start, p.ids))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 8
    assert sum(p.length for p in pieces) == sum(map(len, expected))
    whole = [sum((ids for _, ids in sorted(parts)), []) for (_, n), parts in cut.items() if len(parts) == -(-n // 8)]
    assert whole and all(ids in expected for ids in whole)


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files in TOKENIZER_DIR")
def test_very_long_white_space():
    text = "a" + " \n" * 600_000 + "b <|endoftext|>"
    with open(FILE, encoding="utf-8") as file:
        encode = encoder(load_tokenizer(FILE), file.read())
    assert encode(text).tolist() == Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files in TOKENIZER_DIR")
def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
