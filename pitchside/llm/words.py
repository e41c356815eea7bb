"""Word and n-gram hashes of whole Arrow batches, computed on their UTF-8 bytes.

Splitting billions of words into Python strings costs far more than any later
step. These helpers hash every word of a batch with a few numpy passes over
its bytes, so the operators on word sequences never build a string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Texts are hashed in chunks of about this many bytes, which bounds the
# memory of a task; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

# Rows that Spark hands to Python at once. Its default of 10,000 would hold
# gigabytes where texts are long.
BATCH_ROWS = 1_000

U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64

#: Bytes between words: ASCII white space.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes between words: every ASCII byte that is neither a digit nor a letter.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that each hold about ``max_bytes`` bytes or one longer text."""
    sizes = np.diff(text_bytes(texts)[1])
    start, size = 0, 0
    for row, n in enumerate(sizes):
        if size and size + n > max_bytes:
            yield start, row
            start, size = row, 0
        size += int(n)
    if start < len(sizes):
        yield start, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text in them; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(at):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. 2^bits - 1 of the multiplier and of its inverse, modulo 2^64."""
    tables = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
        table = np.ones(1, U64)
        for k in range(bits):
            table = np.concatenate([table, table * U64(pow(base, 1 << k, 1 << 64))])
        tables.append(table)
    return tables[0], tables[1]


@lru_cache(maxsize=4)
def _codes(separators: bytes) -> np.ndarray:
    """A random 64-bit code per byte; letters share it with their upper case, separators have 0."""
    codes = mix(np.arange(1, 257, dtype=U64) * U64(_MULTIPLIER))
    codes[0x41:0x5B] = codes[0x61:0x7B]
    codes[np.frombuffer(separators, bool)] = 0
    return codes


def word_hashes(texts: pa.Array, separators: np.ndarray, head: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin (one offset more than texts).

    Words are maximal runs of bytes outside ``separators``; ASCII letters
    count as lower case. A null text has no words. With ``head``, only that
    many first bytes of each word count.
    """
    data, at = text_bytes(texts)
    word = ~separators[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    starts = at[:-1][at[:-1] < len(data)]
    first[starts] = word[starts]
    first = np.flatnonzero(first)
    offsets = np.searchsorted(first, at)
    if not len(first):
        return np.zeros(0, U64), offsets
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    codes = _codes(separators.tobytes())[data] * power[: len(data)]
    if head:
        depth = np.arange(first[0], len(data)) - np.repeat(first, np.diff(first, append=len(data)))
        codes[first[0] :][depth >= head] = 0
    sums = np.add.reduceat(codes, first)
    return mix(sums * inverse[first]), offsets


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``size`` consecutive words from each position, across text borders."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = np.full(n, size, U64)
    for k in range(size):
        total = total * U64(_MULTIPLIER) + words[k : k + n]
    return mix(total)


def inside(offsets: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` n-gram positions lie wholly inside one text."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    return left[:n] >= size
