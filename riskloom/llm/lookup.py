"""Lookup tables of bounded size for the most frequent keys of a stored table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import mix


class Lookup:
    """Values by 64-bit key, for many keys at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._shift = np.uint64(64 - max(8, len(keys).bit_length() + 1))
        slots = 1 << int(64 - self._shift)
        self._keys, self._values = np.zeros(slots, np.uint64), np.full(slots, np.nan, values.dtype)
        at = mix(keys) >> self._shift
        self._keys[at], self._values[at] = keys, values
        other = self._keys[at] != keys  # lost their slot to another key
        order = np.argsort(keys[other])
        self._rest, self._rest_values = keys[other][order], values[other][order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, not a number where there is none."""
        at = mix(keys) >> self._shift
        out = np.where(self._keys[at] == keys, self._values[at], self._values.dtype.type(np.nan))
        missing = np.flatnonzero(np.isnan(out))
        if len(missing) and len(self._rest):
            place = np.minimum(np.searchsorted(self._rest, keys[missing]), len(self._rest) - 1)
            out[missing] = np.where(self._rest[place] == keys[missing], self._rest_values[place], np.nan)
        return out


def most_frequent(table: DataFrame, value: str, rows: int) -> tuple[np.ndarray, pa.ChunkedArray]:
    """``key`` and ``value`` of the rows of ``table`` with the highest ``n``, ``rows`` at most."""
    size = F.floor(F.log2(F.col("n") + 1)).alias("size")
    total, least = 0, 64
    for row in sorted(table.groupBy(size).count().collect(), reverse=True):
        total += row[1]
        if total > rows:
            break
        least = row[0]
    found = table.where(size >= least).select("key", value).toArrow()
    return found["key"].to_numpy().view(np.uint64), found[value]
