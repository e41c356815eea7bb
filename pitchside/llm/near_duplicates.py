"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures, confirmed on whole shingle sets.

A document's MinHash signature has 40 components of 16 bits. Two documents
whose word-shingle sets have similarity ``s`` agree in each component with
probability ``s``. The signature is split into ten chunks of four. If two
signatures differ in at most 19 components, one of the ten chunks has at most
one difference (pigeonhole), so the pair meets under one of that chunk's four
keys, each of which leaves one component out. At a similarity of 0.8 a pair
differs in 8 components on average and in 20 or more once in about 30,000.

Signature matches only propose groups; links are decided on the full sets.
Texts with equal sets are joined once, as one class, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.bitmap import bit_of, bitmap_of, is_set
from pitchside.llm.cells import CELL, cell_links, edge_batch, in_blocks, spanning_links, whole_cells
from pitchside.llm.components import connected_components, store
from pitchside.llm.words import SPACES, U64, bound_batches, gram_hashes, mix, text_chunks, word_hashes
from pitchside.sources.tables import table_path

CHUNKS, WIDTH = 10, 4
COMPONENTS = CHUNKS * WIDTH
MAX_DISTANCE = 2 * CHUNKS - 1

# A group's signatures or shingle sets are compared in pairs of blocks of
# about this size, each pair in a task of its own, so no group has to fit
# into one task.
BLOCK_SIGNATURES = 20_000
BLOCK_SHINGLES = 400_000

_SCALE = mix(np.arange(1, COMPONENTS + 1, dtype=U64)) | U64(1)
_SHIFT = mix(np.arange(101, COMPONENTS + 101, dtype=U64))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has an empty set.
    """
    words, at = word_hashes(texts, SPACES)
    grams = gram_hashes(words, size)
    sets = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(grams[start : end - size + 1]))
        else:
            sets.append(gram_hashes(words[start:end], end - start) if end > start else words[:0])
    return sets


def identities(sets: list[np.ndarray]) -> np.ndarray:
    """A 128-bit identity of each non-empty set, as two columns."""
    flat = np.concatenate(sets)
    at = np.cumsum([0, *map(len, sets)])[:-1]
    return np.stack([np.add.reduceat(mix(flat ^ U64(salt)), at) for salt in (0x5BD1, 0xC2B2AE35)], 1).view(np.int64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash signature of each non-empty set."""
    flat = np.concatenate(sets)
    at = np.cumsum([0, *map(len, sets)])[:-1]
    signs = np.empty((len(sets), COMPONENTS), np.uint16)
    for k in range(COMPONENTS):
        signs[:, k] = mix(np.minimum.reduceat(flat * _SCALE[k] + _SHIFT[k], at)).astype(np.uint16)
    return signs


def _sign(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_chunks(batch["text"]):
                part = batch.slice(start, end - start)
                sets = shingle_sets(part["text"], size)
                counts = np.array([len(s) for s in sets])
                full = np.flatnonzero(counts)
                identity = np.zeros((len(sets), 2), np.int64)
                signs = np.full(len(sets), b"", object)
                if len(full):
                    own = [sets[k] for k in full]
                    identity[full] = identities(own)
                    signs[full] = [row.tobytes() for row in signatures(own)]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(counts), *map(pa.array, identity.T), pa.array(signs, pa.binary())],
                    ["id", "n_shingles", "high", "low", "signature"],
                )

    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forty keys of each signature: every chunk with each of its components left out."""
    for batch in batches:
        if not len(batch):
            continue
        signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
        signs = signs.reshape(-1, CHUNKS, WIDTH).astype(np.int64)
        for out in range(WIDTH):
            a, b, c = (signs[:, :, k] for k in range(WIDTH) if k != out)
            label = np.arange(CHUNKS) * WIDTH + out
            key = (label << 48) | (a << 32) | (b << 16) | c
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["class"].to_numpy(), CHUNKS)), pa.array(key.ravel())], ["class", "key"]
            )


def _match_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all signatures of a cell within the allowed distance of each other."""
    for table, at in whole_cells(batches, "key", *CELL):
        signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, COMPONENTS)
        links = cell_links(at, lambda i, j: (signs[i] != signs[j]).sum(-1) <= MAX_DISTANCE)
        yield edge_batch(table["class"].to_numpy(), links)


def _confirm(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_cells(batches, "root", *CELL):
            classes, packed = table["class"].to_numpy(), table["shingles"].to_pylist()
            links = []
            for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
                sets = [np.frombuffer(x, U64) for x in packed[start:end]]
                links += [(start + i, start + j) for i, j in similar_sets(sets, percent)]
            yield edge_batch(classes, links)

    return run


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of which 100 * intersection >= percent * union.

    Shingles that occur in one set only count in its size; the others become
    columns of a bit matrix, in which an intersection is a population count.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    used = shared[column]
    column = (np.cumsum(shared) - 1)[column[used]]
    row = np.repeat(np.arange(len(sets)), sizes)[used]
    width = -(-int(shared.sum()) // 64) * 8
    bits = np.zeros(len(sets) * width, np.uint8)
    np.add.at(bits, row * width + (column >> 3), (1 << (column & 7)).astype(np.uint8))
    bits = bits.reshape(len(sets), width).view(U64)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        common = np.bitwise_count(bits[rest] & bits[i]).sum(1, dtype=np.int64)
        return (100 * common >= percent * (sizes[rest] + sizes[i] - common)) & (common > 0)

    return spanning_links(len(sets), near)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of distinct ``shingle_words``-word shingles; words are separated by
    white space and ASCII letters compare as lower case. Groups are the
    connected components of the links. Returns

    - ``id_col``: the document's id
    - ``n_shingles``: size of its shingle set
    - ``group_id``: a number shared by the documents of one group, different
      between groups and from run to run; null for a document without words
    - ``component_id``: the smallest id in its group

    A null, empty or blank text has no shingles and is linked with nothing;
    a text shorter than one shingle has its whole word sequence as its only
    shingle. Repeated rows are linked like any equal texts, one output row
    each. A null id is ignored in the smallest id, so ``component_id`` is null
    only if no document of the group has an id. Other columns are not read.
    """
    if percent < 80:
        raise ValueError("signatures propose all links only from a similarity of 80 percent")
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = store(
        texts.mapInArrow(
            _sign(shingle_words), f"id {id_type}, n_shingles long, high long, low long, signature binary"
        ),
        "signed",
    )
    classes = store(
        signed.where("n_shingles > 0")
        .groupBy("high", "low")
        .agg(F.min("id").alias("first_id"), F.max("n_shingles").alias("size"), F.max("signature").alias("signature"))
        .withColumn("class", F.monotonically_increasing_id()),
        "classes",
    )

    # Groups of signatures within the distance, then links within those groups on whole sets.
    keys = classes.select("class", "signature").mapInArrow(_keys, "class long, key long")
    met = store(keys.groupBy("key").agg(F.count("*").alias("met")).where("met > 1"), "met")
    cells = in_blocks(
        keys.join(met, "key").join(classes.select("class", "signature"), "class"),
        "key",
        "class",
        F.ceil(F.col("met") / BLOCK_SIGNATURES),
    )
    proposed = connected_components(cells.drop("met").mapInArrow(_match_signatures, "a long, b long"))
    groups = store(
        proposed.withColumnRenamed("vertex", "class").join(classes.drop("signature"), "class"), "proposed"
    )
    links = _confirmed(texts, groups, shingle_words, percent)
    roots = connected_components(links).withColumnRenamed("vertex", "class")

    labelled = classes.select("high", "low", "class", "first_id").join(roots, "class", "left")
    labelled = labelled.withColumn("group_id", F.coalesce("root", "class"))
    smallest = labelled.where("root IS NOT NULL").groupBy("root").agg(F.min("first_id").alias("least_id"))
    labelled = labelled.join(smallest, "root", "left").select(
        "high", "low", "group_id", F.coalesce("least_id", "first_id").alias("component_id")
    )
    found = signed.drop("signature").join(labelled, ["high", "low"], "left")
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        "group_id",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def _confirmed(texts: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The links, on whole shingle sets, between classes of the same proposed group.

    A bitmap of the groups' ids spares most other texts the way to the join.
    """

    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap_of(groups, "first_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(pa.array(is_set(bitmap.value, batch["bit"].to_numpy())))["text"]
            for start, end in text_chunks(wanted):
                found = [s for s in shingle_sets(wanted.slice(start, end - start), shingle_words) if len(s)]
                if found:
                    packed = pa.array([s.tobytes() for s in found], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, identities(found).T), packed], ["high", "low", "shingles"]
                    )

    whole = texts.select("text", bit_of("id")).mapInArrow(sets, "high long, low long, shingles binary")
    total = groups.groupBy("root").agg(F.sum("size").alias("total"))
    wanted = groups.join(total, "root").select("high", "low", "class", "root", "total")
    rows = whole.join(wanted, ["high", "low"]).dropDuplicates(["class"]).drop("high", "low")
    cells = in_blocks(rows, "root", "class", F.ceil(F.col("total") / BLOCK_SHINGLES))
    return cells.drop("total").mapInArrow(_confirm(percent), "a long, b long")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.

    Documents without words stay, as do all columns. Of repeated rows one
    stays; rows with an equal id and different texts are different documents.
    Only documents with a near duplicate are shuffled.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("key")
    keyed = docs.select(key, F.col(text_col).alias("text"), F.struct("*").alias("row"))
    found = near_duplicates(keyed, "key", "text", shingle_words, percent).where("n_shingles > 0")
    groups = found.groupBy("key").agg(F.count("*").alias("rows"), F.min("component_id").alias("first"))
    crowded = groups.where("key <> first OR rows > 1").select("key", (F.col("key") == F.col("first")).alias("stays"))
    crowded = store(crowded, "crowded")
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(crowded, "key"))

    @F.pandas_udf("boolean")
    def listed(bits: pd.Series) -> pd.Series:
        return pd.Series(is_set(bitmap.value, bits.to_numpy()))

    marked = keyed.select("key", "row", listed(bit_of("key")).alias("listed"))
    others = marked.where("listed").join(crowded, "key", "left").where("stays IS NULL OR stays")
    return marked.where("NOT listed").select("row.*").unionAll(others.dropDuplicates(["key"]).select("row.*"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table on four-word shingles.

    ``kept`` marks the one document of each group that a clean corpus keeps.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = near_duplicates(docs, shingle_words=4).drop("group_id")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
