"""A bit map of 64-bit keys with a fixed size, for leaving out most rows before a shuffle.

A key that was put in is always found. Others are found by chance, more often the more keys there are, so what follows
has to be right without the filter; it only saves moving rows. The size does not grow with the data, so the map can be
broadcast at any scale.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The map of the keys in the only column of ``keys``, as 64-bit words. Tasks reduce the keys to at most one row a word."""
    slot = F.col(keys.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    table = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return out.view(np.uint64)


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned key may be in the map."""
    slots = keys & np.uint64(64 * len(words) - 1)
    return (words[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0
