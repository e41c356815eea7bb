"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A bit of a document's 64-bit fingerprint is set if it is set in more than
half of its shingles' hashes, so similar texts differ in few bits. Two
fingerprints within four bits differ in at most two bits of their high half
or in at most one bit of their low half (pigeonhole). So the halves are
indexed apart, each under a small Hamming ball:

- A high half is filed under itself and its 32 neighbours at one bit. Two
  halves at two bits meet under the two values between them.
- A low half is filed under itself and every value with one more bit set. Two
  halves at one bit meet under the one that has the bit.

That makes about 50 short rows per fingerprint, whatever their number, and
every pair that meets is compared on all 64 bits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchside.llm.cells import CELL, cell_links, edge_batch, in_blocks, whole_cells
from pitchside.llm.components import connected_components, store
from pitchside.llm.words import U64, bound_batches, text_chunks
from pitchside.sources.tables import table_path

MAX_BITS = 4
SEED = 42

# Fingerprints that meet under one key are compared in pairs of blocks of about this size.
BLOCK_FINGERPRINTS = 20_000

# Bytes of a text that are split into words at once.
SPLIT_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_runs(text: bytes, size: int, step: int) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in runs; each begins with the ``size - 1`` words before it."""
    start, held = 0, []
    while start < len(text):
        border = _SPACE.search(text, start + step)
        end = border.start() if border else len(text)
        words = held + text[start:end].lower().split()
        yield words
        held, start = words[max(0, len(words) - size + 1) :], end


def fingerprint(text: bytes | None, size: int, step: int = SPLIT_BYTES) -> int:
    """The SimHash of a UTF-8 text over its ``size``-word shingles, repeats included, as a signed 64-bit number.

    Shingles are joined by one space and hashed by XXH64. A text of fewer
    words is one shingle; null and texts without words have fingerprint 0.
    """
    votes, total, words = np.zeros(64, np.int64), 0, []
    for words in _word_runs(text or b"", size, step):
        if len(words) < size:
            continue
        joined = b" ".join(words)
        ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
        starts = [0, *(end + 1 for end in ends)]
        shingles = map(joined.__getitem__, map(slice, starts, ends[size - 1 :]))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), U64, len(words) - size + 1)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    if not total:
        value = xxh64_intdigest(b" ".join(words), SEED) if words else 0
        return int(np.array([value], U64).view(np.int64)[0])
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def _fingerprints(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_chunks(batch["text"]):
                part = batch.slice(start, end - start)
                prints = [fingerprint(text, size) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return run


def _keys(prints: DataFrame) -> DataFrame:
    """Every fingerprint under the keys of its two halves."""
    high, low = "shiftrightunsigned(fingerprint, 32)", "(fingerprint & 4294967295)"
    below = f"transform(sequence(0, 31), i -> {high} ^ shiftleft(1L, i))"
    above = f"transform(filter(sequence(0, 31), i -> {low} & shiftleft(1L, i) = 0), i -> {low} | shiftleft(1L, i))"
    marked = f"transform(array_append({above}, {low}), k -> k | {1 << 32})"
    return prints.select("fingerprint", F.explode(F.expr(f"concat(array({high}), {below}, {marked})")).alias("key"))


def _match(bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_cells(batches, "key", *CELL):
            prints = table["fingerprint"].to_numpy()
            yield edge_batch(prints, cell_links(at, lambda i, j: np.bitwise_count((prints[i] ^ prints[j]).view(U64)) <= bits))

    return run


def similar_fingerprints(prints: DataFrame, bits: int = MAX_BITS, block: int = BLOCK_FINGERPRINTS) -> DataFrame:
    """Links ``a, b`` that join all of the distinct ``fingerprint`` values within ``bits`` differing bits."""
    if bits > MAX_BITS:
        raise ValueError(f"the halves' keys find all links only up to {MAX_BITS} differing bits")
    keys = _keys(prints)
    met = store(keys.groupBy("key").agg(F.count("*").alias("met")).where("met > 1"), "met")
    cells = in_blocks(keys.join(met, "key"), "key", "fingerprint", F.ceil(F.col("met") / block))
    return cells.drop("met").mapInArrow(_match(bits), "a long, b long")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, bits: int = MAX_BITS
) -> DataFrame:
    """One row per document with its fingerprint and the group of similar documents it belongs to.

    Documents are linked if their fingerprints differ in at most ``bits``
    bits; groups are the connected components of the links. Returns
    ``id_col``, ``fingerprint`` (a signed 64-bit number) and
    ``component_id``, the smallest id of the group.

    Words are separated by white space and ASCII letters compare as lower
    case. Null, empty and blank texts have fingerprint 0 and are linked like
    any other; a text shorter than one shingle has the hash of its word
    sequence. Repeated rows give one output row each. A null id is ignored in
    the smallest id, so ``component_id`` is null only if no document of the
    group has an id. An empty table gives no rows. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = store(texts.mapInArrow(_fingerprints(shingle_words), f"id {id_type}, fingerprint long"), "fingerprints")
    prints = store(found.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(similar_fingerprints(prints, bits)).withColumnRenamed("vertex", "fingerprint")
    linked = prints.join(roots, "fingerprint")
    least = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    least = linked.join(least, "root").select("fingerprint", "least_id")
    labels = prints.join(least, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")
    )
    return found.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole document table, in hexadecimal, with the groups they form."""
    found = similar_documents(spark.read.parquet(table_path(data_dir, "documents")))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
