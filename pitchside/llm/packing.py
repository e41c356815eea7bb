"""Packing of tokenised documents into training sequences: first-fit decreasing in randomised groups.

Documents are cut into pieces of at most one sequence. The pieces are dealt
at random into groups, and each group fills its own sequences, longest piece
first, each into the first sequence with room. A tournament tree over the
free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm.words import bound_batches, text_chunks
from pitchside.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

# Pieces packed together. More pieces waste less room; a task holds one group.
GROUP_PIECES = 5_000

#: How byte-level BPE splits a text before merging. The possessive runs find the same words without keeping places
#: to return to.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    A byte is written as itself where it is printable, else as the next free
    character from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def load_tokenizer(path: str) -> dict:
    """Settings of a byte-level BPE tokenizer from its JSON file, for ``tiktoken.Encoding``.

    The vocabulary's ids must be in merge order, as they are where merges
    are learned one after another.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = byte_of_character()
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): k for t, k in spec["model"]["vocab"].items() if t not in special}
    return {"name": "bpe", "pat_str": SPLIT, "mergeable_ranks": ranks, "special_tokens": special}


def encoder(settings: dict, spec: str) -> Callable[[str], np.ndarray]:
    """The token ids of a text, by ``load_tokenizer``'s settings and the text of the tokenizer's file.

    ``tiktoken`` is many times faster but can't split runs of about a million
    white-space characters. Texts with one are encoded by ``tokenizers``,
    which gives the same ids.
    """
    encoding = tiktoken.Encoding(**settings)

    @lru_cache(maxsize=1)
    def tokenizer() -> Tokenizer:
        return Tokenizer.from_str(spec)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(tokenizer().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _pieces(shared, tokens: int, with_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*shared.value)
        for batch in batches:
            for first, end in text_chunks(batch["text"]):
                part = batch.slice(first, end - first)
                rows, starts, lengths, sums, totals, ids = [], [], [], [], [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    own = np.append(encode(text or ""), END_OF_DOCUMENT).astype("<u4")
                    for start in range(0, len(own), tokens):
                        piece = own[start : start + tokens]
                        rows.append(row)
                        starts.append(start)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                        totals.append(len(own))
                        if with_ids:
                            ids.append(piece.astype(np.int32))
                columns = [part["id"].take(pa.array(rows, pa.int64()))]
                columns += [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
                names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there.

    Pieces go longest first (ties in the given order), each into the first
    bin with room for it. ``tree[k]`` is the largest free room below node k;
    leaves are the bins in order.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    tree = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[k], offsets[k] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def _pack(tokens: int, group: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequences are numbered within the partition, whose pieces and their order are fixed.
        sequence, held = TaskContext.get().partitionId() << 32, []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            table, held = pa.Table.from_batches(held), []
            bins, offsets = first_fit_decreasing(table["length"].to_numpy(), tokens)
            table = table.append_column("sequence_id", pa.array(bins + sequence))
            yield from table.append_column("offset", pa.array(offsets)).to_batches()
            sequence += int(bins.max()) + 1

        for batch in batches:
            while len(batch):
                room = group - sum(map(len, held))
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(map(len, held)) == group:
                    yield from packed()
        if held:
            yield from packed()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``tokens`` ids.

    A document is its text's ids and a closing id 1, cut every ``tokens`` ids.
    Returns one row per piece:

    - ``id_col``, ``start`` (ids of the document before the piece), ``length``
    - ``ids_crc32``: CRC-32 of the ids as little-endian unsigned 32-bit numbers
    - ``doc_tokens``: ids of the whole document
    - ``sequence_id``, ``offset``: the sequence and the piece's place in it
    - ``ids``: the piece's token ids, if ``with_ids``

    Pieces of a sequence follow each other without gaps. A null or empty text
    is the closing id alone. Repeated rows are packed once each; a null id is
    kept. An empty table gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = spark.sparkContext.broadcast((load_tokenizer(tokenizer_file), spec))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", ids array<int>" if with_ids else ""
    pieces = texts.mapInArrow(_pieces(shared, tokens, with_ids), schema)
    # A partition may hold any number of groups, so their number doesn't grow with the corpus.
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = min(max(1, docs.count() // group_pieces), most)
    dealt = F.xxhash64("id", "start", "ids_crc32")
    grouped = pieces.repartition(groups, dealt).sortWithinPartitions(dealt, "id", "start", "ids_crc32")
    packed = grouped.mapInArrow(_pack(tokens, group_pieces), f"{schema}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table packed into sequences of 2048 ids, with the tokenizer in TOKENIZER_DIR."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
