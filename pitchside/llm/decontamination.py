"""Benchmark passages in training documents, found by winnowing.

Of every window of six consecutive 5-word hashes only the smallest is kept as
a fingerprint. Any ten consecutive words shared with a benchmark item span
such a window in both texts, so both keep the same fingerprint. A document
window whose fingerprint the benchmark has is extended to its ten words and
compared as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.components import store
from pitchside.llm.words import PUNCTUATION, U64, bound_batches, gram_hashes, inside, text_chunks, word_hashes
from pitchside.sources.tables import table_path

WINDOW = 10
GRAM = 5
GRAMS = WINDOW - GRAM + 1

# The benchmark is matched in blocks of about this many bytes of text, so what
# each task holds of it is bounded however large the benchmark grows.
BLOCK_BYTES = 16 << 20


@dataclass
class Passages:
    """The windows of a block of benchmark items, by number of words.

    ``windows[n]`` has the sorted hashes of all n-word windows, where each
    one's items begin in ``items[n]``, and those items.
    """

    prints: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]
    items: dict[int, np.ndarray]
    names: list[str | None]


def window_minima(words: np.ndarray) -> np.ndarray:
    """The winnowing fingerprint of the window that starts at each word."""
    grams = gram_hashes(words, GRAM)
    n = max(0, len(grams) - GRAMS + 1)
    least = grams[:n].copy()
    for k in range(1, GRAMS):
        np.minimum(least, grams[k : k + n], out=least)
    return least


def index_passages(names: list[str | None], texts: list[str | None]) -> Passages:
    """Every window of the items; an item of fewer than ten words is one window."""
    words, at = word_hashes(pa.array(texts, pa.string()), PUNCTUATION)
    sizes, owner = np.diff(at), np.repeat(np.arange(len(texts)), np.diff(at))
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in np.unique(np.minimum(sizes, WINDOW)).tolist():
        if size:
            grams = gram_hashes(words, size)
            whole = inside(at, size, len(grams))
            if size < WINDOW:
                whole &= (sizes == size)[owner[: len(grams)]]
            found[size] = grams[whole], owner[: len(grams)][whole]
    windows, items = {}, {}
    for size, (grams, own) in found.items():
        order = np.lexsort((own, grams))
        hashes, first = np.unique(grams[order], return_index=True)
        windows[size], items[size] = (hashes, np.append(first, len(order))), own[order]
    least = window_minima(words)
    return Passages(np.unique(least[inside(at, WINDOW, len(least))]), windows, items, names)


def _lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` the sorted ``table`` has, and where."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[place] == values, place


def find_windows(words: np.ndarray, at: np.ndarray, passages: Passages) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window size: where benchmark windows occur in ``words``, and which ones."""
    for size, (hashes, _) in passages.windows.items():
        if size == WINDOW:
            least = window_minima(words)
            changed = np.flatnonzero(np.append(True, least[1:] != least[:-1])) if len(least) else np.zeros(0, int)
            known, _ = _lookup(passages.prints, least[changed])
            starts = np.flatnonzero(np.repeat(known, np.diff(np.append(changed, len(least)))))
            starts = starts[inside(at, size, len(least))[starts]]
            spans = words[starts[:, None] + np.arange(size)] if len(starts) else np.zeros((0, size), U64)
            grams = gram_hashes(spans.ravel(), size)[::size]
        else:
            grams = gram_hashes(words, size)
            starts = np.flatnonzero(inside(at, size, len(grams)))
            grams = grams[starts]
        known, place = _lookup(hashes, grams)
        yield size, starts[known], place[known]


def _scan(block) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages: Passages = block.value
        for batch in batches:
            for start, end in text_chunks(batch["text"]):
                part = batch.slice(start, end - start)
                words, at = word_hashes(part["text"], PUNCTUATION)
                edge = np.zeros(len(words) + 1, np.int64)
                items = [set(x) for x in part["items"].to_pylist()]
                for row, ranges in enumerate(part["hits"].to_pylist()):
                    for x in ranges:
                        edge[at[row] + x["first"]] += 1
                        edge[at[row] + x["end"]] -= 1
                for size, starts, place in find_windows(words, at, passages):
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + size, -1)
                    bounds, own = passages.windows[size][1], passages.items[size]
                    met = defaultdict(set)
                    for row, window in zip((np.searchsorted(at, starts, "right") - 1).tolist(), place.tolist()):
                        met[row].add(window)
                    for row, seen in met.items():
                        for window in seen:
                            items[row].update(passages.names[k] for k in own[bounds[window] : bounds[window + 1]])
                hit = np.cumsum(edge)[:-1] > 0
                hits: list[list[dict]] = [[] for _ in items]
                for row in np.unique(np.searchsorted(at, np.flatnonzero(hit), "right") - 1).tolist():
                    turns = np.flatnonzero(np.diff(hit[at[row] : at[row + 1]].astype(np.int8), prepend=0, append=0))
                    hits[row] = [{"first": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()]
                named = [sorted(x - {None}) for x in items]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        part["text"],
                        pa.array(np.diff(at)),
                        pa.array(named, pa.list_(pa.string())),
                        pa.array(hits, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                    ],
                    ["id", "text", "n_words", "items", "hits"],
                )

    return run


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """What each document shares with a benchmark (``item_col``, ``text``).

    Words are runs of digits, letters and non-ASCII characters; ASCII letters
    compare as lower case. Ten consecutive words of an item are a window; an
    item of one to nine words is a single window. Returns per row of ``docs``

    - ``id_col``: passed through; it may have any type, also a struct of the row
    - ``n_words``: words of the text
    - ``n_hit``: words inside any occurrence of a window
    - ``hits``: those words as ranges, first word and end
    - ``items``: ids of the items with occurring windows, as sorted strings

    Null, empty and wordless texts have no words and no hits; null and
    wordless items have no window. Repeated documents get a row each, repeated
    items count once, and an item without an id hits but isn't listed. Other
    columns of either table are not read.

    Documents are not shuffled. A benchmark of more than ``block_bytes`` is
    matched block by block, each pass adding to the hits of the one before.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col("text").alias("item")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("item")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<first:long,end:long>>").alias("hits"),
    )
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect()
        block = spark.sparkContext.broadcast(index_passages([x["name"] for x in own], [x["item"] for x in own]))
        found = (store(found, "contamination") if k else found).mapInArrow(_scan(block), found.schema)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])
    return found.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "hits", "items")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of the whole document table by the benchmark table, with a digest of the items found."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
