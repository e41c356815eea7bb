"""Comparing the rows of a group in cells of bounded size, however large the group is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["low_block", "high_block"]


def in_blocks(rows: DataFrame, group: str, item: str, blocks: Column) -> DataFrame:
    """Deal each group's rows into cells, one for every pair of its ``blocks`` blocks.

    A group of one block is one cell and its rows are not repeated. ``item``
    tells the rows of a group apart.
    """
    return (
        rows.withColumn("blocks", blocks.cast("int"))
        .withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("blocks", "block", "other")
        .repartition(group, *CELL)
        .sortWithinPartitions(group, *CELL, item)
    )


def whole_cells(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables of whole cells, with the offsets of the cells.

    A cell is a run of rows with equal numbers in ``keys``.
    """
    held: list[pa.RecordBatch] = []

    def borders(table: pa.Table) -> np.ndarray:
        columns = [table[c].to_numpy() for c in keys]
        new = np.any([c[1:] != c[:-1] for c in columns], 0)
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        at = borders(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
            held = table.slice(at[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, borders(table)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the graph in which ``near(i, rest)`` tells which of ``rest`` touch ``i``."""
    links, rest = [], np.arange(n)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = near(i, rest)
            found = rest[hit].tolist()
            links += [(i, j) for j in found]
            queue += found
            rest = rest[~hit]
    return links


def cell_links(at: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs of rows that join all near rows of each cell; ``near(i, j)`` compares row numbers element by element."""
    sizes = np.diff(at)
    first = np.repeat(at[:-1], sizes)
    rows = np.arange(len(first))
    close = near(first, rows)
    star = close & (first != rows)
    links = [np.stack([first[star], rows[star]], 1)]
    # Cells whose first row is near all others are done.
    for k in np.flatnonzero((np.add.reduceat(close, at[:-1], dtype=np.int64) < sizes) & (sizes > 2)):
        found = spanning_links(int(sizes[k]), lambda i, rest: near(at[k] + i, at[k] + rest))
        links.append(at[k] + np.array(found, np.int64).reshape(-1, 2))
    return np.concatenate(links)


def edge_batch(items: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    """The items at both ends of each link."""
    pairs = items[np.asarray(links, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
