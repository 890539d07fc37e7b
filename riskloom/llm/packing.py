"""Packing of tokenized documents into training sequences of one length.

The cost of a piece in a sequence is estimated as a linear part plus attention,
which grows with the square of the piece's length. Documents are taken in
descending order and each goes to the cheapest sequence with room for it, so
that sequences cost about the same. Where none has room, the document is cut.

Each task packs the documents of its own partition, a bounded buffer at a
time; what is left over at its end fills sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from riskloom.llm.vocabulary import Ragged, UnitCache, read_tokenizer
from riskloom.llm.words import pieces

#: Cost of a token, in units of the cost of one pair of tokens in attention.
TOKEN_COST = 4096
#: Tokens that a task gathers before it packs them.
BUFFER_TOKENS = 1 << 21

#: Letters at the start of a word, ASCII punctuation behind them, and whatever follows.
_WORD = re.compile(r"([^\W\d_]*)([!-/:-@\[-`{-~]*)([^ ]*)(?: |$)")
#: Letters that Python lower-cases by their neighbours or to several characters.
_UNUSUAL_CASE = frozenset("\u03a3\u0130")

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


def assign(lengths: np.ndarray, capacity: int, last: bool) -> list[Piece]:
    """Cut and place documents of these lengths.

    Fills whole sequences only, and leaves less than one sequence's tokens
    unplaced unless this is the ``last`` call; then these fill sequences that
    are powers of two long.
    """
    whole, rest = lengths // capacity, lengths % capacity
    out: list[Piece] = []
    for doc in np.flatnonzero(whole).tolist():
        for i in range(int(whole[doc])):
            out.append((doc, i * capacity, capacity, len(out), 0))
    total = int(rest.sum())
    sizes = [capacity] * (total // capacity)
    if last:
        sizes += [1 << b for b in range(capacity.bit_length(), -1, -1) if total % capacity >> b & 1]
    base, room = len(out), np.array(sizes, np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable").tolist():
        start, left = int(whole[doc]) * capacity, int(rest[doc])
        while left and len(room):
            fits = np.where(room >= left, cost, np.inf)
            at = int(fits.argmin())
            if fits[at] == np.inf:
                at = int(room.argmax())
            length = min(left, int(room[at]))
            if not length:
                break
            out.append((doc, start, length, base + at, int(size[at] - room[at])))
            room[at] -= length
            cost[at] += length * (TOKEN_COST + length)
            start, left = start + length, left - length
    return out


class WordEncoder:
    """Ids of words, each cut into letters and the punctuation behind them.

    The tokenizer starts anew at that cut and lower-cases letters, so most new
    words consist of known parts. New parts are encoded many at a time: a part
    of letters ends with the only token that carries the end-of-word mark.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Parts of lower-case letters need neither the normalizer nor the split pattern.
        self._letters = Tokenizer.from_str(tokenizer_json)
        self._letters.no_truncation()
        self._letters.no_padding()
        self._letters.normalizer = normalizers.Sequence([])
        steps = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(steps)
        mark = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True
        self._parts = UnitCache(self._encode_parts, np.uint32)

    def _encode(self, texts: list[str], letters: bool = False) -> list[list[int]]:
        tokenizer = self._letters if letters else self._tokenizer
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        order, lengths, ids = [], [], []
        alone = [i for i, part in enumerate(parts) if part and not part.isalpha()]
        letters = [i for i, part in enumerate(parts) if part.isalpha()]
        for first in range(0, len(letters), 500):
            group = letters[first : first + 500]
            joined = " ".join([parts[i] for i in group])
            plain = is_normalized("NFC", joined) and _UNUSUAL_CASE.isdisjoint(joined)
            own = np.array(self._encode([joined], letters=plain)[0], np.uint32)
            ends = np.flatnonzero(self._ends[own]) + 1
            if len(ends) == len(group):
                order += group
                lengths.append(np.diff(ends, prepend=0))
                ids.append(own)
            else:
                alone += group
        single = self._encode([parts[i] for i in alone])
        lengths.append(np.fromiter(map(len, single), np.int64, len(single)))
        ids.append(np.fromiter(chain.from_iterable(single), np.uint32, int(lengths[-1].sum())))
        found = Ragged(np.uint32)
        found.extend(np.concatenate(ids), np.concatenate(lengths))
        # Empty parts come last, where one more row without ids stands for them.
        found.extend(np.zeros(0, np.uint32), np.zeros(1, np.int64))
        rows = np.full(len(parts), len(order) + len(alone))
        rows[order + alone] = np.arange(len(order) + len(alone))
        return found.take(rows), found.lengths(rows)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of each word's ids."""
        parts: list[str] = []
        text = b" ".join(words).decode()
        unusual = not _UNUSUAL_CASE.isdisjoint(text)
        for letters, marks, rest in islice(_WORD.findall(text), len(words)):
            if rest or not letters.isalpha() or (unusual and not _UNUSUAL_CASE.isdisjoint(letters)):
                parts += (letters + marks + rest, "")
            else:
                parts += (letters.lower(), marks)
        rows = self._parts.rows(parts, len(parts))
        return self._parts.values.take(rows), self._parts.values.lengths(rows).reshape(-1, 2).sum(axis=1)


@lru_cache(maxsize=1)
def _word_cache(tokenizer_json: str) -> UnitCache:
    return UnitCache(WordEncoder(tokenizer_json).encode, np.uint32)


def pack_documents(
    docs: DataFrame, capacity: int = 2048, end_id: int = 1, tokenizer: str = "word_bpe_49k.json", folder: str | None = None
) -> DataFrame:
    """One row per piece of a document: where it starts, where it lies, and its token ids.

    ``ids`` holds little-endian unsigned 32-bit integers. Every document ends
    with ``end_id``, so null and empty texts make pieces of one token. The
    tokenizer must split texts at white space, and ``capacity`` must be a
    power of two. Other columns are ignored; repeated rows are packed each.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, folder))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_cache(spec.value)
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        held: list[tuple[object, int, int, np.ndarray]] = []  # document, start, all its tokens, ids from start on

        def placed(last: bool) -> pa.RecordBatch:
            nonlocal held, sequence
            found = assign(np.array([len(h[3]) for h in held], np.int64), capacity, last)
            done = np.zeros(len(held), np.int64)
            rows = []
            for doc, start, length, at, offset in found:
                name, before, total, ids = held[doc]
                done[doc] = max(done[doc], start + length)
                rows.append((name, before + start, length, total, sequence + at, offset, ids[start : start + length].tobytes()))
            sequence += max((f[3] for f in found), default=-1) + 1
            held = [(n, b + k, t, ids[k:]) for (n, b, t, ids), k in zip(held, done.tolist(), strict=True) if k < len(ids)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        waiting = 0
        for batch, texts in pieces(batches):
            data, bounds = texts.data.tobytes(), texts.bounds.tolist()
            words = [data[a:b].split() for a, b in zip(bounds, bounds[1:], strict=False)]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            rows = cache.rows(chain.from_iterable(words), int(sizes.sum()))
            ends = np.concatenate([[0], np.cumsum(cache.values.lengths(rows))])[np.cumsum(sizes)]
            ids = cache.values.take(rows).astype("<u4")
            for name, own in zip(batch.column("doc_id").to_pylist(), np.split(ids, ends[:-1]), strict=True):
                held.append((name, 0, len(own) + 1, np.append(own, np.array([end_id], "<u4"))))
                waiting += len(own) + 1
            if waiting >= BUFFER_TOKENS:
                yield placed(last=False)
                waiting = sum(len(h[3]) for h in held)
        if held:
            yield placed(last=True)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 6 + [pa.binary()]
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(
        pack, ", ".join(f"{n} long" for n in names[:-1]) + ", ids binary"
    )
