"""Vectors as exact integers, so that distances and products don't depend on the order of additions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components beyond this count as this, so that sums of 1,024 products fit 64 bits.
LARGEST = 1 << 26


def finite(vector: str) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    number = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < number)), F.lit(False))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The lists of an Arrow column as rows; shorter ones end in zeros."""
    values, lengths = column.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(column).to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def whole_numbers(x: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` as 64-bit integers."""
    return np.clip(np.floor(scale * x.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)


def lists(x: np.ndarray) -> pa.ListArray:
    """Rows of a matrix as an Arrow column of lists."""
    offsets = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(x).ravel()))
