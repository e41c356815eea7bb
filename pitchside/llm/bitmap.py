"""Membership of keys in a set of any size, tested by a bitmap of fixed size.

Joining a large table with a list of some of its keys shuffles the whole
table. The bitmap tells most rows apart beforehand: a row whose bit isn't set
is surely not on the list. Its size doesn't depend on the list's, so every
task can hold it; a very long list only lets more rows through to the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25  # 4 MB


def bit_of(*columns: str) -> Column:
    """The place of a key in the bitmap."""
    return F.pmod(F.xxhash64(*columns), F.lit(BITS)).alias("bit")


def bitmap_of(keys: DataFrame, *columns: str) -> np.ndarray:
    """The bitmap of the keys in ``columns``."""
    word, mask = F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit & 63 AS int))").alias("mask")
    words = keys.select(bit_of(*columns)).select(word, mask).groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["mask"].to_numpy()
    return bitmap


def is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 6] >> (bits & 63) & 1).astype(bool)
