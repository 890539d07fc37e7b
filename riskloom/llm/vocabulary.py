"""Byte-level BPE vocabularies in the tokenizers library's JSON format, and a cache of encoded text units.

A unit is a run of white space with the word that follows it. Neither a merge
nor the tokenizer's split pattern ever joins two units, so a text's tokens are
those of its units, one after the other, and the same holds for every prefix.
Real texts repeat most of their units: a Python worker encodes each once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

#: White space as the split pattern knows it.
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f")
_UNIT = re.compile(r"\s*\S+|\s+")
#: Python counts these four control characters as white space; the split pattern doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_PLAIN_UNIT = re.compile(rf"[^\S{_SEPARATORS}]*[\S{_SEPARATORS}]+|[^\S{_SEPARATORS}]+")

#: White space other than spaces and line ends, and what is close to it.
_RARE = [*(c for c in WHITE if c not in " \n"), *_SEPARATORS]
#: A word of letters, with a space or line end before it and punctuation behind it at most.
_SIMPLE = re.compile(r"(\n?)( ?)([^\W\d_]+)([!-/:-@\[-`{-~]*)")

#: ``word`` for a space and that word, a line end with a word, ``(text,)`` for any other text, or a special token's string and id.
type Unit = str | tuple[str] | tuple[str, int]

#: Units that a Python worker keeps; beyond it the less used half is forgotten.
CACHED_UNITS = 300_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def split_units(text: str) -> list[str]:
    """Runs of white space, each with the word that follows it."""
    return (_PLAIN_UNIT if any(c in text for c in _SEPARATORS) else _UNIT).findall(text)


def spaced(unit: Unit) -> str:
    """The text that a unit stands for."""
    if isinstance(unit, tuple):
        return unit[0]
    return unit if unit[:1] == "\n" else " " + unit


class Vocabulary:
    """Tokens as bytes, merges as pairs of ids, and the split into pieces that merges never cross."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._characters = byte_characters()
        own = {token: i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens: dict[bytes, int] = {self._bytes(t): i for t, i in own.items() if t not in self.special}
        self.bytes_of = {i: b for b, i in self.tokens.items()} | {i: t.encode() for t, i in self.special.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        #: (left id, right id, id of both together), the earliest merge first.
        self.merges = np.array([(own[a], own[b], own[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self._split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self._at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def _bytes(self, mapped: str) -> bytes:
        return bytes(self._characters[c] for c in mapped)

    def units(self, text: str) -> list[Unit]:
        """The text's units in order."""
        if any(s in text for s in self.special):
            out: list[Unit] = []
            for i, part in enumerate(self._at_special.split(text)):
                out += [(part, self.special[part])] if i % 2 else self.units(part)
            return out
        if not text:
            return []
        if text[0].isspace() or text[-1].isspace() or any(c in text for c in ("  ", " \n", "\n ", "\n\n", *_RARE)):
            return [u[1:] if u[0] == " " and u[1:2] not in ("", "\n") else (u,) for u in split_units(text)]
        out = text.replace("\n", " \n").split(" ")
        out[0] = (out[0],)
        return out

    def simple(self, text: str) -> list[bytes] | None:
        """The pieces of one word of letters with no more than punctuation behind it."""
        found = _SIMPLE.fullmatch(text)
        if not found or not found[3].isalpha():
            return None
        line_end, space, word, marks = found.groups()
        return [part.encode() for part in (line_end, space + word, marks) if part]

    def pieces(self, text: str) -> list[bytes]:
        """The text's bytes, cut by the tokenizer's split pattern."""
        return self.simple(text) or [self._bytes(mapped) for mapped, _ in self._split(text)]


class Ragged:
    """Arrays of different lengths, end to end."""

    def __init__(self, dtype: type):
        self._values, self._ends, self._n, self.used = np.empty(1024, dtype), np.zeros(1024, np.int64), 0, 0

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        ends = self.used + np.cumsum(lengths)
        for name, size, new in (("_values", self.used, values), ("_ends", self._n + 1, ends)):
            held = getattr(self, name)
            if size + len(new) > len(held):
                grown = np.empty(2 * (size + len(new)), held.dtype)
                grown[:size] = held[:size]
                setattr(self, name, held := grown)
            held[size : size + len(new)] = new
        self._n += len(lengths)
        self.used += len(values)

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        return self._ends[rows + 1] - self._ends[rows]

    def last(self, rows: np.ndarray) -> np.ndarray:
        """The last value of each row, none of which is empty."""
        return self._values[self._ends[rows + 1] - 1]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The values of ``rows``, end to end."""
        lengths = self.lengths(rows)
        ends = np.cumsum(lengths)
        return self._values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._ends[rows] - ends + lengths, lengths)]


class _Numbers(dict):
    """Gives every new key the next number and remembers it in ``new``."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, key):
        self.new.append(key)
        self[key] = number = len(self)
        return number


class UnitCache:
    """What ``encode`` returns for units, computed once for each while it is in use."""

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], dtype: type):
        self._encode, self._dtype = encode, dtype
        self._numbers, self.values = _Numbers(), Ragged(dtype)
        self._uses = np.zeros(0, np.int64)

    def rows(self, units: Iterable, n: int) -> np.ndarray:
        """Where ``values`` has each unit; valid until the next call."""
        if len(self._numbers) > CACHED_UNITS:
            self._forget()
        rows = np.fromiter(map(self._numbers.__getitem__, units), np.int64, n)
        if self._numbers.new:
            self.values.extend(*self._encode(self._numbers.new))
            self._numbers.new = []
        uses = np.bincount(rows, minlength=len(self._numbers))
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        return rows

    def _forget(self) -> None:
        """Keep the most used units, as many as half the cache holds; older uses count less each time."""
        kept = np.sort(np.argsort(self._uses, kind="stable")[-(CACHED_UNITS // 2) :])
        units, numbers, values = list(self._numbers), _Numbers(), Ragged(self._dtype)
        numbers.update((units[i], number) for number, i in enumerate(kept.tolist()))
        values.extend(self.values.take(kept), self.values.lengths(kept))
        self._numbers, self.values, self._uses = numbers, values, self._uses[kept] // 2
