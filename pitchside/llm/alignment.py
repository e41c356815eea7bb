"""Alignment of two tokenizers over the same texts: a byte-level BPE (A) and a sentencepiece BPE (B).

Both cut a text, with a space put before it, into tokens. Where a token of A
and one of B end at the same byte, the text has a common cut; the tokens
between two such cuts are a group. A's character offsets and B's spans give
most ends directly. Tokens that hold a part of a character share its offsets,
so their ends are counted from the bytes that they stand for.

No token of either tokenizer reaches over a space that follows a visible
character. A text's alignment is therefore that of its words one after
another, and each worker process remembers the words it has aligned.

How well a pair of tokens goes together shows in how often it overlaps in the
whole corpus. A first pass counts the pairs, a second one reads the counts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchside.llm.components import store
from pitchside.llm.packing import byte_of_character
from pitchside.llm.words import bound_batches, text_chunks
from pitchside.sources.tables import table_path

# Distinct words that a worker process remembers; then it forgets the rare ones.
KNOWN_WORDS = 800_000
# Words handed to the byte-level tokenizer as one string.
WORDS_AT_ONCE = 64
# The most frequent pairs of tokens are sent to every task (17 bytes each), the others are joined.
SHARED_PAIRS = 1_000_000

# A word with the white space before it; white space within stays unless it is a space after a visible character.
_WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*\Z)?|\s+\Z")
_chain = chain.from_iterable
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


@dataclass
class Aligned:
    """The aligned tokens of several words, one word after another.

    ``exact`` tells per word whether both tokenizers give back its bytes.
    ``a_group`` and ``b_group`` number each token's group, ``a_at`` and
    ``b_at`` say where each word's tokens begin. A link is a pair of
    overlapping tokens; ``link_at`` says where each word's links begin.
    """

    exact: np.ndarray
    a: np.ndarray
    b: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    links: np.ndarray
    link_at: np.ndarray

    def only(self, kept: np.ndarray) -> Aligned:
        """The same without the words that aren't ``kept``."""
        n_a, n_b, n_links = (np.diff(at) for at in (self.a_at, self.b_at, self.link_at))
        in_a, in_b, in_links = (np.repeat(kept, n) for n in (n_a, n_b, n_links))
        return Aligned(
            self.exact[kept],
            self.a[in_a],
            self.b[in_b],
            _offsets(n_a[kept]),
            _offsets(n_b[kept]),
            self.a_group[in_a],
            self.b_group[in_b],
            self.links[in_links],
            _offsets(n_links[kept]),
        )

    def texts(self, marked: list[str]) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3;``; ``marked`` has every id followed by each mark."""
        order = np.argsort(np.concatenate([2 * self.a_group, 2 * self.b_group + 1]), kind="stable")
        group = np.concatenate([self.a_group, self.b_group])[order]
        in_b = order >= len(self.a)
        last = np.append(group[1:] != group[:-1], True)
        before_b = np.append(in_b[1:] & ~in_b[:-1], False)
        marks = np.where(last, 2, np.where(before_b, 1, 0))
        ids = np.concatenate([self.a, self.b])[order]
        parts = list(map(marked.__getitem__, (3 * ids + marks).tolist()))
        at = (self.a_at + self.b_at).tolist()
        return ["".join(parts[start:end]) for start, end in zip(at, at[1:])]


def _offsets(sizes: list[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists one after another, and where each list begins."""
    at = _offsets(list(map(len, lists)))
    return np.fromiter(_chain(lists), np.int64, at[-1]), at


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the alignment of words."""

    def __init__(self, spec_a: str, model_b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer_a = Tokenizer.from_str(spec_a)
        self.tokenizer_a.encode_special_tokens = True
        self.tokenizer_b = SentencePieceProcessor(model_proto=model_b)
        byte = byte_of_character()
        vocab = self.tokenizer_a.get_vocab()
        self.bytes_a = [b""] * (max(vocab.values()) + 1)
        for token, number in vocab.items():
            self.bytes_a[number] = bytes(byte[c] for c in token if c in byte)
        self.bytes_b, parts = [], []
        for number in range(len(self.tokenizer_b)):
            piece = self.tokenizer_b.id_to_piece(number)
            part = _BYTE_PIECE.fullmatch(piece) if self.tokenizer_b.is_byte(number) else None
            self.bytes_b.append(bytes([int(part[1], 16)]) if part else piece.replace("▁", " ").encode())
            parts.append(part is not None)
        self.size_a = np.array([len(x) for x in self.bytes_a])
        self.size_b = np.array([len(x) for x in self.bytes_b])
        self.is_part = np.array(parts)
        self.marked = [f"{k}{mark}" for k in range(max(len(self.size_a), len(self.size_b))) for mark in ",|;"]
        self.space = self.tokenizer_b.piece_to_id("▁")

    def _encode_a(self, words: list[str], byte_at: np.ndarray, char_at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids, their borders by word, and the byte at which each token ends."""
        # Words read together cost less than single ones. White space at a word's end would run into the next word.
        ends = [k for k, word in enumerate(words, 1) if not k % WORDS_AT_ONCE or word[-1].isspace()]
        borders = [0, *ends, len(words)]
        found = self.tokenizer_a.encode_batch(
            ["".join(words[i:j]) for i, j in zip(borders, borders[1:])], add_special_tokens=False
        )
        flat, own = _flat([x.ids for x in found])
        spans = np.fromiter(_chain(_chain(x.offsets for x in found)), np.int64, 2 * own[-1]).reshape(-1, 2)
        spans += np.repeat(char_at[borders[:-1]], np.diff(own))[:, None]
        at = np.searchsorted(spans[:, 1], char_at, side="right")
        ends = byte_at[spans[:, 1]]
        # A character shared with the next token: this one ends inside it.
        partial = np.append(spans[1:, 0] < spans[:-1, 1], False)
        return flat, at, _refine(ends, partial, self.size_a[flat])

    def _encode_b(self, words: list[str], start: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same for B, which puts the space before a word itself; its spans are in bytes."""
        found = self.tokenizer_b.encode(
            [word[1:] for word in words], return_type="offset_mapping", return_bytes=True, num_threads=1
        )
        # A space alone is no text to B.
        for k in (k for k, word in enumerate(words) if word == " "):
            found[k] = {"ids": [self.space], "offsets": [(0, 0)]}
        flat, at = _flat([x["ids"] for x in found])
        ends = np.fromiter(_chain(_chain(x["offsets"] for x in found)), np.int64, 2 * at[-1])[1::2]
        ends = ends + np.repeat(start[:-1] + 1, np.diff(at))
        return flat, at, _refine(ends, self.is_part[flat], self.size_b[flat])

    def align(self, words: list[str]) -> Aligned:
        """Align words that each begin with a space."""
        raw = [word.encode() for word in words]
        start = _offsets([len(x) for x in raw])
        text = np.frombuffer(b"".join(raw), np.uint8)
        byte_at = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
        char_at = _offsets([len(word) for word in words])
        a, a_at, a_end = self._encode_a(words, byte_at, char_at)
        b, b_at, b_end = self._encode_b(words, start)
        exact = _joined(self.bytes_a, a, a_at, raw) & _joined(self.bytes_b, b, b_at, raw)
        if not exact.all():
            kept_a, kept_b = np.repeat(exact, np.diff(a_at)), np.repeat(exact, np.diff(b_at))
            a_at, b_at = _offsets(np.diff(a_at) * exact), _offsets(np.diff(b_at) * exact)
            a, a_end, b, b_end = a[kept_a], a_end[kept_a], b[kept_b], b_end[kept_b]
        return Aligned(exact, a, b, a_at, b_at, *self._groups(a, a_end, b, b_end, start))

    @staticmethod
    def _groups(a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray, start: np.ndarray) -> tuple:
        ends_a, ends_b = np.zeros(start[-1] + 1, bool), np.zeros(start[-1] + 1, bool)
        ends_a[a_end], ends_b[b_end] = True, True
        cuts = np.cumsum(ends_a & ends_b)
        # Between two neighbouring ends of either tokenizer lies one overlap.
        ends = np.flatnonzero(ends_a | ends_b)
        first, second = np.cumsum(ends_a[ends]) - ends_a[ends], np.cumsum(ends_b[ends]) - ends_b[ends]
        links = (a[first] << 32) | b[second] if len(ends) else np.zeros(0, np.int64)
        return cuts[a_end - 1], cuts[b_end - 1], links, np.searchsorted(ends, start, side="right")


def _joined(parts: list[bytes], ids: np.ndarray, at: np.ndarray, raw: list[bytes]) -> np.ndarray:
    """For each word whether its tokens' bytes make up the word."""
    pieces = list(map(parts.__getitem__, ids.tolist()))
    sizes = np.diff(_offsets(list(map(len, pieces)))[at])
    if (sizes == list(map(len, raw))).all() and b"".join(pieces) == b"".join(raw):
        return np.ones(len(raw), bool)
    at = at.tolist()
    return np.fromiter((b"".join(pieces[i:j]) == x for x, i, j in zip(raw, at, at[1:])), bool, len(raw))


def _refine(ends: np.ndarray, partial: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ends of tokens, those of ``partial`` ones counted in bytes from the last sure end before them."""
    total = np.cumsum(sizes)
    sure = np.where(partial, -1, np.arange(len(ends)))
    last = np.maximum.accumulate(sure) if len(sure) else sure
    base = np.where(last >= 0, ends[last] - total[last], 0)
    return np.where(partial, base + total, ends)


@lru_cache(maxsize=1)
def _aligner(spec_a: str, model_b: bytes) -> Aligner:
    return Aligner(spec_a, model_b)


@lru_cache(maxsize=1)
def _lexicon(spec_a: str, model_b: bytes) -> Lexicon:
    """The words that this worker process has aligned, in this task or one before it."""
    return Lexicon(_aligner(spec_a, model_b))


class Lexicon(dict):
    """Numbers of the distinct words met so far, their alignment, and ``columns`` of figures for each of them.

    Keys are words without the space before them, as ``str.split`` gives them,
    or whole words that begin with it.
    """

    def __init__(self, aligner: Aligner):
        super().__init__()
        self.aligner = aligner
        self.parts: list[Aligned] = []
        self.new: list[str] = []
        self.uses = np.zeros(0, np.int64)

    def __missing__(self, key: str) -> int:
        if key.strip() and not key[0].isspace() or key[:1] == " ":
            number = len(self.uses) + len(self.new)
            self.new.append(key if key[0] == " " else " " + key)
        else:
            number = -1  # more than one white-space character in a row
        self[key] = number
        return number

    def start(self, describe: Callable[[Aligned], np.ndarray]) -> None:
        """Begin a task, whose ``describe`` makes the columns of words."""
        self.describe = describe
        self.columns = np.concatenate([describe(part) for part in self.parts]) if self.parts else None

    def read(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's words."""
        found = []
        for text in texts:
            own = list(map(self.__getitem__, text.split(" ")))
            found.append(list(map(self.__getitem__, _WORD.findall(" " + text))) if -1 in own else own)
        if self.new:
            self.parts.append(self.aligner.align(self.new))
            rows = self.describe(self.parts[-1])
            self.columns = rows if self.columns is None else np.concatenate([self.columns, rows])
            self.uses = np.concatenate([self.uses, np.zeros(len(rows), np.int64)])
            self.new = []
        return found

    def totals(self, found: list[list[int]]) -> np.ndarray:
        """The sums of the words' columns for each text."""
        flat, at = _flat(found)
        self.uses += np.bincount(flat, minlength=len(self.uses))
        return np.add.reduceat(self.columns[flat], at[:-1], axis=0)

    def forget(self) -> None:
        """Keep only words used more than once since the last time, or none if those are too many."""
        kept = self.uses > 1
        if kept.sum() > KNOWN_WORDS // 2:
            kept[:] = False
        at = _offsets([len(part.exact) for part in self.parts])
        parts = [part.only(kept[i:j]) for part, i, j in zip(self.parts, at, at[1:])]
        self.parts = [part for part in parts if len(part.exact)]
        number = np.where(kept, np.cumsum(kept) - 1, -1).tolist()
        known = {key: number[k] for key, k in self.items() if k >= 0 and number[k] >= 0}
        self.clear()
        self.update(known)
        self.uses = np.ones(kept.sum(), np.int64)


def _readable(texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Places and values of the texts that aren't null or empty."""
    values = texts.to_pylist()
    at = np.array([k for k, text in enumerate(values) if text], np.int64)
    return at, [values[k] for k in at]


def _count_links(shared) -> Callable:
    """How often each pair of tokens is linked in a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _lexicon(*shared.value)

        def describe(words: Aligned) -> np.ndarray:
            return np.stack([~words.exact, np.diff(words.link_at)], 1).astype(np.int64)

        def summed() -> pa.RecordBatch:
            times = np.repeat(uses, known.columns[: len(uses), 1])
            links = np.concatenate([part.links for part in known.parts])[: len(times)]
            pairs, place = np.unique(links[times > 0], return_inverse=True)
            counts = np.bincount(place, times[times > 0], len(pairs)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "links"])

        known.start(describe)
        uses = np.zeros(0, np.int64)
        for batch in batches:
            for start, end in text_chunks(batch["text"]):
                _, texts = _readable(batch["text"].slice(start, end - start))
                if not texts:
                    continue
                found = known.read(texts)
                inexact = known.totals(found)[:, 0]
                used, _ = _flat([own for own, bad in zip(found, inexact) if not bad])
                now = np.bincount(used, minlength=len(known.columns))
                now[: len(uses)] += uses
                uses = now
                if len(known) > KNOWN_WORDS:
                    yield summed()
                    known.forget()
                    known.start(describe)
                    uses = np.zeros(0, np.int64)
        if len(uses):
            yield summed()

    return run


def _tokenizers(spark: SparkSession, tokenizer_file: str, model_file: str):
    spec, model = Path(tokenizer_file).read_text(encoding="utf-8"), Path(model_file).read_bytes()
    return spark.sparkContext.broadcast((spec, model))


def count_links(docs: DataFrame, tokenizer_file: str, model_file: str, text_col: str = "text") -> DataFrame:
    """How often each pair of tokens overlaps in all texts of ``docs``.

    Returns ``a_id``, ``b_id``, ``links`` and ``best``: whether no other token
    of A is linked with ``b_id`` more often. Texts that are null, empty or not
    given back whole by both tokenizers count nothing.
    """
    bound_batches(docs.sparkSession)
    shared = _tokenizers(docs.sparkSession, tokenizer_file, model_file)
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_links(shared), "pair long, links long")
    pairs = store(found.groupBy("pair").agg(F.sum("links").alias("links")), "token_pairs").select(
        F.shiftright("pair", 32).cast("int").alias("a_id"), F.expr("cast(pair & 4294967295 AS int)").alias("b_id"), "links"
    )
    highest = pairs.groupBy("b_id").agg(F.max("links").alias("highest"))
    return pairs.join(highest, "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("highest")).alias("best"))


def _frequent(pairs: DataFrame, most: int) -> tuple[int, list[np.ndarray]]:
    """The smallest count, a power of two, that at most ``most`` pairs reach, and those pairs in order."""
    classes = pairs.groupBy(F.length(F.bin("links")).alias("bits")).count().collect()
    bits, total = 63, 0
    for row in sorted(classes, key=lambda row: -row["bits"]):
        total += row["count"]
        if total > most:
            break
        bits = row["bits"]
    least = 1 << (bits - 1)
    table = pairs.where(F.col("links") >= F.lit(least)).select("pair", "links", "best").orderBy("pair").toArrow()
    return least, [table[name].to_numpy() for name in table.column_names]


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _describe_documents(shared, frequent) -> Callable:
    """Per text the sums over its words; links of pairs that aren't ``frequent`` are left in ``rare``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(*shared.value)
        pairs, counts, best = frequent.value
        groups: list[str] = []
        rare: dict[int, np.ndarray] = {}

        def describe(words: Aligned) -> np.ndarray:
            place = np.minimum(np.searchsorted(pairs, words.links), max(len(pairs) - 1, 0))
            known = pairs[place] == words.links if len(pairs) else np.zeros(len(words.links), bool)
            for k in np.flatnonzero(np.diff(_sums(~known, words.link_at))):
                own = slice(words.link_at[k], words.link_at[k + 1])
                rare[len(groups) + int(k)] = words.links[own][~known[own]]
            links = counts[place] * known if len(pairs) else np.zeros(len(words.links), np.int64)
            highest = best[place] & known if len(pairs) else known
            groups.extend(words.texts(lexicon.aligner.marked))
            n_a, n_b, n_links = (np.diff(at) for at in (words.a_at, words.b_at, words.link_at))
            sums = [np.diff(_sums(x, words.link_at)) for x in (~known, highest, links)]
            return np.stack([~words.exact, sums[0], n_a, n_b, n_a + n_b - n_links, n_links, *sums[1:]], 1).astype(np.int64)

        lexicon.start(describe)
        for batch in batches:
            for start, end in text_chunks(batch["text"]):
                part = batch.slice(start, end - start)
                at, texts = _readable(part["text"])
                columns = np.zeros((len(part), len(COLUMNS)), np.int64)
                digests, left = [""] * len(part), [None] * len(part)
                if texts:
                    found = lexicon.read(texts)
                    totals = lexicon.totals(found)
                    for k, own, row in zip(at.tolist(), found, totals):
                        if row[0]:
                            continue
                        columns[k] = row[2:]
                        digests[k] = sha256("".join(map(groups.__getitem__, own))[:-1].encode()).hexdigest()
                        if row[1]:
                            left[k] = np.concatenate([rare[word] for word in own if word in rare])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], *map(pa.array, columns.T), pa.array(digests), pa.array(left, pa.list_(pa.int64()))],
                    ["id", *COLUMNS, "groups_sha256", "rare"],
                )
                if len(lexicon) > KNOWN_WORDS:
                    groups.clear()
                    rare.clear()
                    lexicon.forget()
                    lexicon.start(describe)

    return run


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The running total of ``values`` at each of the places ``at``."""
    return _offsets(values)[at]


def align_tokenizers(
    docs: DataFrame,
    tokenizer_file: str,
    model_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    shared_pairs: int = SHARED_PAIRS,
) -> DataFrame:
    """How two tokenizers cut each document, and how usual the pairs of tokens that overlap are.

    A is the byte-level BPE of ``tokenizer_file``, B the sentencepiece BPE of
    ``model_file``; both read the text with a space before it, without special
    tokens. Returns one row per document:

    - ``id_col``, ``n_a``, ``n_b``: its tokens
    - ``n_groups``: groups of tokens between common cuts
    - ``n_links``: pairs of overlapping tokens
    - ``n_best``: links whose pair is the most frequent one of its B token in all of ``docs``, ties included
    - ``count_sum``: over the links, how often their pair is linked in all of ``docs``
    - ``groups_sha256``: digest of the groups, as in :func:`token_groups`

    Texts that are null, empty or not given back whole by both tokenizers have
    no tokens: zeros and an empty digest. Repeated rows count, and are
    returned, once each. An empty table gives no rows. Other columns are not read.

    The counts of the most frequent pairs, at most ``shared_pairs``, go to
    every task; those of the others are joined.
    """
    spark = docs.sparkSession
    pairs = count_links(docs, tokenizer_file, model_file, text_col)
    pairs = store(pairs.select(F.expr("shiftleft(cast(a_id AS long), 32) | b_id").alias("pair"), "links", "best"), "pairs")
    least, frequent = _frequent(pairs, shared_pairs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in COLUMNS)}"
    run = _describe_documents(_tokenizers(spark, tokenizer_file, model_file), spark.sparkContext.broadcast(frequent))
    found = texts.mapInArrow(run, f"{schema}, groups_sha256 string, rare array<long>")
    others = pairs.where(F.col("links") < F.lit(least))
    if not others.isEmpty():
        found = store(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
        more = found.select("row", F.explode("rare").alias("pair")).join(others, "pair").groupBy("row").agg(
            F.count_if("best").alias("more_best"), F.sum("links").alias("more_links")
        )
        found = found.join(more, "row", "left").withColumns(
            {
                "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                "count_sum": F.col("count_sum") + F.coalesce("more_links", F.lit(0)),
            }
        )
    return found.select(F.col("id").alias(id_col), *COLUMNS, "groups_sha256")


def token_groups(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The aligned groups of each document as text, ``a1,a2|b1;a3|b2,b3``: ids of A and of B between common cuts.

    Texts that are null, empty or not given back whole have an empty string.
    """
    bound_batches(docs.sparkSession)
    shared = _tokenizers(docs.sparkSession, tokenizer_file, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            groups = []
            for text in batch["text"].to_pylist():
                words = aligner.align(_WORD.findall(" " + text)) if text else None
                groups.append("".join(words.texts(aligner.marked))[:-1] if words and words.exact.all() else "")
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(groups, pa.string())], ["id", "groups"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, groups string")
    return found.withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of the whole document table, with the tokenizers in TOKENIZER_DIR."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return align_tokenizers(docs, str(folder / "byte_bpe_50k.json"), str(folder / "piece_bpe_32k.model"))
