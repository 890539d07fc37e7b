"""BPE encoding of whole texts to token ids, and decoding back to text.

New text units are encoded together: their symbols lie in one flat array, and
each round finds all neighbouring pairs in the sorted table of merges by
binary search and joins every word's pair of lowest rank. Words without a
mergeable pair leave the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.vocabulary import Ragged, UnitCache, Vocabulary, read_tokenizer, spaced
from riskloom.llm.words import pieces

_NONE = np.iinfo(np.int64).max


class MergeTable:
    """Merges as sorted pair keys."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, joined = vocabulary.merges.T
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.joined = keys[order], order, joined
        self.of_byte = np.array([vocabulary.tokens[bytes([b])] for b in range(256)], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, a large number for pairs without one."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and the number of each word's tokens."""
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks = np.append(self.find(symbols[:-1], symbols[1:]), _NONE)
            ranks[:-1][owner[1:] != owner[:-1]] = _NONE
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(owner))))
            active = lowest < _NONE
            done.append((owner[~active], symbols[~active]))
            if not active.any():
                break
            owner, symbols, ranks, lowest = owner[active], symbols[active], ranks[active], lowest[active]
            chosen = ranks == lowest
            # In a run of one repeated symbol the pairs overlap: every other one counts.
            place = np.arange(len(chosen))
            start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), place, 0))
            chosen &= (place - start) % 2 == 0
            symbols[chosen] = self.joined[ranks[chosen]]
            kept = ~np.append(False, chosen[:-1])
            owner, symbols = owner[kept], symbols[kept]
        owner = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate([s for _, s in done])[order] if done else np.zeros(0, np.int64)
        return ids.astype(np.uint32), np.bincount(owner, minlength=len(words))


def unit_encoder(vocabulary: Vocabulary):
    """A function that encodes a list of units in batched merge rounds."""
    table = MergeTable(vocabulary)

    def encode(units: list) -> tuple[np.ndarray, np.ndarray]:
        words, counts, special = [], [], {}
        for unit in units:
            if isinstance(unit, str) or len(unit) == 1:
                own = vocabulary.pieces(spaced(unit))
            else:
                special[len(words)] = unit[1]
                own = [b" "]  # keeps the place of the one id
            words += own
            counts.append(len(own))
        ids, lengths = table.encode(words)
        starts = np.cumsum(lengths) - lengths
        for at, token in special.items():
            ids[starts[at]] = token
        return ids, np.add.reduceat(lengths, np.cumsum(counts) - counts)

    return encode


@lru_cache(maxsize=1)
def _id_cache(tokenizer_json: str) -> tuple[Vocabulary, UnitCache]:
    vocabulary = Vocabulary(tokenizer_json)
    return vocabulary, UnitCache(unit_encoder(vocabulary), np.uint32)


def _binary(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of byte strings that lie end to end in ``values``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64 if kind in (pa.large_binary(), pa.large_string()) else np.int32)
    return pa.Array.from_buffers(kind, len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def encode_texts(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text as little-endian unsigned 32-bit integers.

    Strings of special tokens inside a text become those tokens; none are
    added. Null and empty texts have no ids. Other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, folder))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, cache = _id_cache(spec.value)
        for batch, texts in pieces(batches):
            units = [vocabulary.units(text) for text in texts.column.to_pylist()]
            sizes = np.fromiter(map(len, units), np.int64, len(units))
            rows = cache.rows(chain.from_iterable(units), int(sizes.sum()))
            lengths = np.concatenate([[0], np.cumsum(cache.values.lengths(rows))])
            ends = lengths[np.cumsum(sizes)]
            ids = cache.values.take(rows).astype("<u4")
            column = _binary(ids.view(np.uint8), 4 * np.diff(ends, prepend=0), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """``encoded`` with ``text``, the text of its ``ids``; null ids give an empty text.

    Special tokens give their strings. Bytes that are not valid UTF-8 become
    replacement characters. An id outside the vocabulary raises an error.
    """
    spec = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, folder))
    names = [name for name in encoded.columns if name != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Vocabulary(spec.value).bytes_of
        table = Ragged(np.uint8)
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        table.extend(np.frombuffer(b"".join(listed), np.uint8), np.fromiter(map(len, listed), np.int64, len(listed)))
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                blobs = [blob or b"" for blob in part.column("ids").to_pylist()]
                texts = [table.take(np.frombuffer(b, "<u4").astype(np.int64)).tobytes().decode("utf-8", "replace") for b in blobs]
                columns = [*(part.column(name) for name in names), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*map(F.col, names)).schema)
    return encoded.select(*names).mapInArrow(decode, f"{schema}, text string")
