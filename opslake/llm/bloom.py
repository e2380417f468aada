"""A Bloom filter over 64-bit hashes, used to drop non-matching rows before a join."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cap the filter at 2**21 cells (16 MB). Additional keys only raise the false positive rate.
MAX_CELL_BITS = 21

# A key's top bits select its cell. The 6-bit fields at these shifts select the bits to set in it.
_BIT_SHIFTS = (0, 6, 12, 18)


class BloomFilter:
    """Blocked Bloom filter: a key's bits share one 64-bit cell, so a lookup is one memory access."""

    def __init__(self, cells: np.ndarray):
        self._cells = cells
        self._shift = 65 - len(cells).bit_length()

    def admitted(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``keys`` that may be in the filter, with no false negatives."""
        keys = keys.view(np.uint64)
        cells = self._cells.take((keys >> self._shift).view(np.int64))
        indices = np.flatnonzero((cells >> (keys & 63) & 1).astype(bool))
        for shift in _BIT_SHIFTS[1:]:
            indices = indices[cells[indices] >> (keys[indices] >> shift & 63) & 1 == 1]
        return indices


def broadcast_bloom_filter(df: DataFrame, key: str) -> Broadcast:
    """Build a :class:`BloomFilter` over the ``key`` column and broadcast it.

    The bits are aggregated on the executors. ``df`` is read twice, so it should be materialized.
    """
    index_bits = min(df.count().bit_length() + 1, MAX_CELL_BITS)
    bit_masks = (
        F.expr(f"shiftleft(1L, int({key} >> {shift} & 63))") for shift in _BIT_SHIFTS
    )
    by_cell = df.groupBy(F.shiftrightunsigned(key, 64 - index_bits).alias("cell"))
    cell_masks = by_cell.agg(
        F.bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("flags")
    ).toArrow()
    cells = np.zeros(1 << index_bits, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["flags"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(BloomFilter(cells.view(np.uint64)))
