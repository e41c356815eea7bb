"""Tokenizer alignment against whole texts encoded at once and compared byte by byte."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchside.llm import alignment
from pitchside.llm.packing import byte_of_character

# Made up for the test: odd white space, bytes without a piece, strings of special tokens.
ODD = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b", "a\n \nb", "a\r\n b  c", "two  spaces   here ",
    "héllo 漢字 𓀀𓀁 end", "</s><s> <|endoftext|> x", "x▁y z", "tab\there", "a\x1c b \x1c c", "nul\x00 byte",
    "it's we'll 12 345,67!", "word " * 300, "word word word", "漢" * 50, "é 👩‍👩‍👧 flag 🇩🇪", "   lead", "　wide　space",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _plain(texts, files):
    """Groups, links and counts of each text by encoding it whole."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=files[1])
    byte = byte_of_character()

    def piece(token):
        return bytes([int(token[3:5], 16)]) if len(token) == 6 and token.startswith("<0x") else token.replace("▁", " ").encode()

    rows = []
    for text in texts:
        tokens = [], []
        if text:
            found = a.encode(" " + text, add_special_tokens=False)
            tokens = (
                [(k, bytes(byte[c] for c in t)) for k, t in zip(found.ids, found.tokens)],
                [(k, piece(b.id_to_piece(k))) for k in b.encode(text)],
            )
            if any(b"".join(x for _, x in side) != (" " + text).encode() for side in tokens):
                tokens = [], []
        spans = []
        for side in tokens:
            at, own = 0, []
            for k, x in side:
                own.append((k, at, at + len(x)))
                at += len(x)
            spans.append(own)
        links = [(k, m) for k, s, e in spans[0] for m, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            own = [",".join(str(k) for k, s, e in side if start <= s and e <= cut) for side in spans]
            groups.append("|".join(own))
            start = cut
        rows.append((len(spans[0]), len(spans[1]), groups, links))
    counts = Counter(link for row in rows for link in row[3])
    highest = {}
    for (_, m), n in counts.items():
        highest[m] = max(n, highest.get(m, 0))
    result = []
    for n_a, n_b, groups, links in rows:
        text = ";".join(groups)
        best = sum(counts[x] == highest[x[1]] for x in links)
        digest = sha256(text.encode()).hexdigest() if text else ""
        result.append((n_a, n_b, len(groups), len(links), best, sum(counts[x] for x in links), digest))
    return result


@pytest.mark.parametrize("shared", [1_000_000, 20, 0])
def test_equals_whole_texts(spark, files, shared):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").repartition(3)
    got = alignment.align_tokenizers(docs, *files, shared_pairs=shared)
    assert [tuple(row)[1:] for row in sorted(got.collect())] == _plain(ODD, files)


def test_real_documents(spark, files, tiny_dir, monkeypatch):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(40)
    rows = sorted(docs.select("doc_id", "text").collect())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(alignment.align_tokenizers(docs, *files).collect())
    assert [tuple(row)[1:] for row in got] == _plain([row["text"] for row in rows], files)


def test_a_lexicon_forgets_rare_words(files):
    texts = [text for text in ODD if text]
    aligner = alignment.Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    lexicon = alignment.Lexicon(aligner)

    def describe(words):
        sizes = [at[1:] - at[:-1] for at in (words.a_at, words.b_at, words.link_at)]
        sums = [sum(words.links[i:j].tolist()) for i, j in zip(words.link_at, words.link_at[1:])]
        return np.stack([words.exact, *sizes, sums], 1).astype(np.int64)

    lexicon.start(describe)
    before = lexicon.totals(lexicon.read(texts))
    words = len(lexicon.uses)
    lexicon.forget()
    assert 0 < len(lexicon.uses) < words
    lexicon.start(describe)
    assert (lexicon.totals(lexicon.read(texts)) == before).all()


def test_groups_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "héllo"), (2, None), (1, "héllo")], "doc_id long, text string")
    got = sorted(map(tuple, alignment.token_groups(docs, *files).collect()))
    assert got[0] == got[1] and got[0][1].count("|") == got[0][1].count(";") + 1 and got[2] == (2, "")
    assert alignment.align_tokenizers(docs.where("false"), *files).collect() == []
