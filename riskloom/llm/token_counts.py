"""Exact token counts of whole texts and of all their prefixes.

For each prefix of a word, dynamic programming finds the last token of its BPE
encoding: the one token that ends there and that no merge would join with, or
break against, the last token of the shorter prefix before it. One more than
that prefix's count is the count. So any question about a shortened text or a
token budget is answered from stored counts, without encoding again.

Plain words are counted together: all prefixes of one length are one NumPy step.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.vocabulary import WHITE, Unit, UnitCache, Vocabulary, read_tokenizer, spaced, split_units
from riskloom.llm.words import pieces


#: Stands for the count of a prefix that would cut a special token's string.
UNCUT = 1 << 30


#: Words of more characters are counted one by one, since a step for their last prefixes would hold few words.
LONGEST_TOGETHER = 32
#: Pairs of tokens whose verdict is remembered for plain words, as a power of two.
REMEMBERED_PAIRS = 21


class TokenTree:
    """All tokens as a tree of bytes, to find every token inside many words at once."""

    def __init__(self, tokens: dict[bytes, int]):
        children: dict[int, int] = {}
        token_at = [-1]
        for text, token in tokens.items():
            node = 0
            for byte in text:
                key = node << 8 | byte
                node = children.get(key, 0)
                if not node:
                    node = children[key] = len(token_at)
                    token_at.append(-1)
            token_at[node] = token
        self._token_at = np.array(token_at, np.int64)
        self._keys = np.array(sorted(children), np.int64)
        self._nodes = np.array([children[key] for key in self._keys.tolist()], np.int64)
        #: Nodes of all single bytes, each of which is a token, and of all pairs of bytes, 0 for none.
        self._of_byte = np.array([children[byte] for byte in range(256)], np.int64)
        self._of_two = np.array([children.get(int(node) << 8 | byte, 0) for node in self._of_byte for byte in range(256)], np.int64)

    def find(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, last byte and id of each token in ``text``; one that starts at ``i`` lies before ``ends[i]``."""
        first = np.arange(len(text))
        found = [(first, first, self._token_at[self._of_byte[text]])]
        first = np.flatnonzero(first + 1 < ends)
        last, node = first + 1, self._of_two[text[first] << 8 | text[first + 1]]
        known = node > 0
        while True:
            first, last, node = first[known], last[known], node[known]
            token = self._token_at[node]
            found.append((first[token >= 0], last[token >= 0], token[token >= 0]))
            more = last + 1 < ends[first]
            first, last, node = first[more], last[more] + 1, node[more]
            if not len(first):
                break
            keys = node << 8 | text[last]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known, node = self._keys[at] == keys, self._nodes[at]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))


class PrefixCounter:
    """Token counts of every prefix of a text unit."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokens = vocabulary.tokens
        self._longest = max(map(len, self._tokens))
        self._rank = {(a, b): rank for rank, (a, b, _) in enumerate(vocabulary.merges.tolist())}
        self._parts = {joined: (a, b, rank) for rank, (a, b, joined) in enumerate(vocabulary.merges.tolist())}
        self._apart: dict[tuple[int, int], bool] = {}
        self._words: dict[bytes, list[int]] = {}
        self._tree = TokenTree(self._tokens)
        self._verdicts = np.full(1 << REMEMBERED_PAIRS, -1, np.int64)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that lie at one edge of ``token`` while it is built, each with the rank of the merge that ends it."""
        ended, out = float("inf"), [(token, float("inf"))]
        while token in self._parts:
            ended = self._parts[token][2]
            token = self._parts[token][side]
            out.append((token, ended))
        return out

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side."""
        self._apart[left, right] = found = left < 0 or self._never_joined(left, right)  # nothing lies before a word's first token
        return found

    def _never_joined(self, left: int, right: int) -> bool:
        rank, starts = self._rank, self._edge(right, 0)
        for a, a_ended in self._edge(left, 1):
            for b, b_ended in starts:
                # On equal ranks the pair that starts first is joined.
                if (r := rank.get((a, b))) is not None and r < a_ended and r <= b_ended:
                    return False
        return True

    def word(self, word: bytes) -> list[int]:
        """Tokens of ``word[:1]``, ``word[:2]`` and so on, where merges may join everything."""
        found = self._words.get(word)
        if found is None:
            self.learn([word])
            found = self._words[word]
        return found

    def learn(self, words: Iterable[bytes]) -> None:
        """Count the prefixes of these words alone, each shared prefix once."""
        tokens, longest, apart = self._tokens, self._longest, self._apart
        previous, last, counts = b"", [-1], [0]
        for word in sorted(set(words)):
            same = len(os.path.commonprefix((previous, word)))
            del last[same + 1 :], counts[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = tokens.get(word[start:end])
                    if token is not None:
                        before = last[start]
                        kept = apart.get((before, token))
                        if kept or kept is None and self.stay_apart(before, token):
                            last.append(token)
                            counts.append(counts[start] + 1)
                            break
            self._words[word] = counts[1:]
            previous = word

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``stay_apart`` for many pairs."""
        pairs = (left + 1) << 32 | right
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - REMEMBERED_PAIRS)).astype(np.int64)
        held = self._verdicts[slots]
        new = np.flatnonzero(held >> 1 != pairs)
        if len(new):
            missing, back = np.unique(pairs[new], return_inverse=True)
            known, decide = self._apart, self.stay_apart
            verdicts = [
                decide(a, b) if (found := known.get((a, b))) is None else found
                for a, b in zip(((missing >> 32) - 1).tolist(), (missing & 0xFFFFFFFF).tolist(), strict=True)
            ]
            held[new] = (missing << 1 | np.array(verdicts, np.int64))[back]
            self._verdicts[slots[new]] = held[new]
        return held & 1 == 1

    def together(self, words: list[bytes]) -> np.ndarray:
        """What ``word`` says for each, end to end."""
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.repeat(np.cumsum(lengths), lengths)
        place = np.arange(len(text)) - ends + np.repeat(lengths, lengths)
        first, last, token = self._tree.find(text, ends)
        order = np.argsort(place[last].astype(np.int16), kind="stable")
        first, last, token = first[order], last[order], token[order]
        # Behind the last byte stands what holds before any word's first token.
        before = np.where(place[first] > 0, first - 1, len(text))
        ending, counts = np.full(len(text) + 1, -1, np.int64), np.zeros(len(text) + 1, np.int32)
        steps = np.cumsum(np.bincount(place[last]))
        for a, b in zip([0, *steps.tolist()], steps.tolist(), strict=False):
            kept = a + np.flatnonzero(self._all_apart(ending[before[a:b]], token[a:b]))
            ending[last[kept]] = token[kept]
            counts[last[kept]] = counts[before[kept]] + 1
        return counts[:-1]

    def units(self, units: list[Unit]) -> tuple[np.ndarray, np.ndarray]:
        """What ``unit`` says for each, end to end, and the numbers of their characters."""
        self._words = {}
        cut = [self._vocabulary.simple(spaced(u)) if isinstance(u, str) and len(u) <= LONGEST_TOGETHER else None for u in units]
        plain = np.array([c is not None for c in cut], bool)
        others = [u for u, c in zip(units, cut, strict=True) if c is None]
        self.learn(p for u in others for p in self._vocabulary.pieces(spaced(u)))
        counts = [self.unit(u) for u in others]
        lengths = np.empty(len(units), np.int64)
        lengths[~plain] = np.fromiter(map(len, counts), np.int64, len(counts))
        lengths[plain] = np.fromiter((len(spaced(u)) for u, c in zip(units, cut, strict=True) if c), np.int64, int(plain.sum()))
        values, is_plain = np.empty(int(lengths.sum()), np.int32), np.repeat(plain, lengths)
        values[~is_plain] = np.fromiter(chain.from_iterable(counts), np.int32)
        if plain.any():
            values[is_plain] = self._plain([c for c in cut if c])
        return values, lengths

    def _plain(self, cut: list[list[bytes]]) -> np.ndarray:
        """Counts of units that are cut into pieces already, by character."""
        words = list(chain.from_iterable(cut))
        counts = self.together(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        totals = np.cumsum(counts[ends - 1])
        pieces_of = np.fromiter(map(len, cut), np.int64, len(cut))
        first = np.repeat(np.cumsum(pieces_of) - pieces_of, pieces_of)
        before = np.append(0, totals)
        counts = counts + np.repeat(before[:-1] - before[first], sizes)
        following = np.frombuffer(b"".join(words)[1:] + b" ", np.uint8)
        return counts[following & 0xC0 != 0x80]

    def unit(self, unit: Unit) -> list[int]:
        """Tokens of the unit's first character, its first two and so on."""
        if len(unit) == 2 and isinstance(unit, tuple):
            return [UNCUT] * (len(unit[0]) - 1) + [1]
        out: list[int] = []
        for run in split_units(spaced(unit)):
            base = out[-1] if out else 0
            out += [base + n for n in self._run(run)]
        return out

    def _run(self, text: str) -> list[int]:
        """The same for a run of white space with the word behind it."""
        word = text.lstrip(WHITE)
        white = text[: len(text) - len(word)]
        if white in ("", " "):
            counts, base, joined = [], 0, white == " "
        else:  # its last character starts the word's first piece, or is a piece of its own
            counts = _per_character(self.word(white.encode()), white.encode())
            if not word:
                return counts
            joined = white[-1] == " "
            base = (counts[-2] if len(white) > 1 else 0) + (0 if joined else self.word(white[-1].encode())[-1])
        out = []
        for piece in self._vocabulary.pieces(" " + word if joined else word):
            own = self.word(piece)
            if piece in (b"'re", b"'ve", b"'ll"):
                own = [1, 2, 1]  # without its last letter it is no contraction: an apostrophe and a letter
            out += [base + n for n in _per_character(own, piece)]
            base += own[-1]
        return counts + out[joined and len(counts) > 0 :]


def _per_character(counts: list[int], text: bytes) -> list[int]:
    """Of counts by byte, those at the end of a character."""
    if text.isascii():
        return counts
    return [n for n, following in zip(counts, text[1:] + b" ", strict=True) if following & 0xC0 != 0x80]


@lru_cache(maxsize=1)
def _prefix_cache(tokenizer_json: str) -> tuple[Vocabulary, UnitCache]:
    vocabulary = Vocabulary(tokenizer_json)
    return vocabulary, UnitCache(PrefixCounter(vocabulary).units, np.int32)


def count_tokens(docs: DataFrame, limit: int = 1024, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Per document ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars``.

    ``fitting_chars`` is the length of the longest prefix with at most
    ``limit`` tokens that cuts no special token's string, in characters. Null and empty texts have no tokens.
    Strings of special tokens count as one token. Other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, folder))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, cache = _prefix_cache(spec.value)
        for batch, texts in pieces(batches):
            totals, fitting = [], []
            units = [vocabulary.units(text) for text in texts.column.to_pylist()]
            sizes = np.fromiter(map(len, units), np.int64, len(units))
            rows = cache.rows(chain.from_iterable(units), int(sizes.sum()))
            prefix = cache.values
            before = np.concatenate([[0], np.cumsum(prefix.last(rows))])
            characters = np.concatenate([[0], np.cumsum(prefix.lengths(rows))])
            ends = np.cumsum(sizes)
            for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
                totals.append(int(before[b] - before[a]))
                if totals[-1] <= limit:
                    fitting.append(int(characters[b] - characters[a]))
                    continue
                at = a + int(np.searchsorted(before[a:b] - before[a], limit)) - 1
                within = np.flatnonzero(prefix.take(rows[at : at + 1]) <= limit - (before[at] - before[a]))
                fitting.append(int(characters[at] - characters[a] + (within[-1] + 1 if len(within) else 0)))
            totals = np.array(totals, np.int64)
            columns = [np.diff(texts.bounds), totals, totals > limit, np.array(fitting, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    )
