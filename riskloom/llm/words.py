"""Words, lines and their hashes for whole batches of texts, in NumPy.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. All functions work on the UTF-8 bytes of an Arrow
string column, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled together; a longer single text forms a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_space = np.zeros(256, bool)
_space[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_byte_value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    if n > 4 * PIECE_BYTES:
        return _make_powers(n, inverse)
    if len(_powers[inverse]) < n:
        _powers[inverse] = _make_powers(max(n, 2 * len(_powers[inverse])), inverse)
    return _powers[inverse][:n]


def _make_powers(n: int, inverse: bool) -> np.ndarray:
    out = np.full(n, _INVERSE if inverse else _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)), dtype=np.uint64)])
    return mix((sums[width:] - sums[:-width]) * powers(n, inverse=True))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of values from ``starts`` to ``ends``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)), dtype=np.uint64)]) if len(values) else np.zeros(1, np.uint64)
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1, inverse=True)[starts] + (ends - starts).astype(np.uint64))


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive ``bounds``."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


class Texts:
    """The texts of one Arrow column; null counts as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.column = column
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(offsets) else np.zeros(0, np.uint8)
        #: Where each text starts in ``data``, and the end of the last.
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.column)

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_space[self.data]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``inside``, cut where a text ends."""
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.bounds] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        return np.flatnonzero(after & (~before | cut)), np.flatnonzero(before & (~after | cut))

    @cached_property
    def _word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(self.in_word)

    @property
    def starts(self) -> np.ndarray:
        return self._word_spans[0]

    @property
    def ends(self) -> np.ndarray:
        return self._word_spans[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words."""
        return np.searchsorted(self.starts, self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the byte ranges from ``starts`` to ``ends``, which ascend."""
        data = self.data if data is None else data
        out = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            low = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
            high = ends[last - 1]
            values = _byte_value[data[low:high]] * powers(high - low)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
            a, b = starts[first:last] - low, ends[first:last] - low
            out[first:last] = (sums[b] - sums[a]) * powers(high - low + 1, inverse=True)[a]
            first = last
        return mix(out + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``width`` words within one text."""
        hashes = rolling_hashes(self.hashes, width)
        first = np.arange(len(hashes))
        whole = first + width <= self.word_bounds[1:][self.text_of_word[: len(hashes)]]
        return first[whole], hashes[whole]


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(a, b - a)
            yield part, Texts(part.column(text))
