"""Rejection of low-quality documents by rules, cheapest useful rule first.

Each rule looks at whole texts. On a bounded sample the executors time every
rule and count what it rejects; the rules then run in descending order of
rejections per second, and a document that one rule rejects never reaches the
next. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.words import Texts, mix, per_text, pieces

#: Documents on which the rules' cost and selectivity are estimated.
SAMPLE_ROWS = 1000

_symbol = np.zeros(256, bool)
_symbol[list(b"#*$%&|<>")] = True
_upper = np.zeros(256, bool)
_upper[65:91] = True
_lower = np.zeros(256, bool)
_lower[97:123] = True


def word_characters(texts: Texts) -> np.ndarray:
    """Code points in words."""
    return per_text(texts.in_word & ((texts.data & 0xC0) != 0x80), texts.bounds)


def symbols(texts: Texts) -> np.ndarray:
    """Characters that are common in markup and rare in prose: ``#*$%&|<>``."""
    return per_text(_symbol[texts.data], texts.bounds)


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every line that has a word."""
    starts, ends = texts.spans(texts.data != 10)
    words = np.concatenate([[0], np.cumsum(texts.in_word)])
    filled = words[ends] > words[starts]
    starts, ends = starts[filled], ends[filled]
    return np.searchsorted(texts.bounds, starts, side="right") - 1, texts.span_hashes(starts, ends)


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    owner, hashes = _lines(texts)
    distinct = np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def repeated_words(texts: Texts, width: int = 8) -> np.ndarray:
    """Words in runs of ``width`` words that their text has twice or more, the first included."""
    first, hashes = texts.windows(width)
    keys = mix(hashes + texts.text_of_word[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(texts.starts) + 1, np.int64)
    np.add.at(edges, first[again], 1)
    np.add.at(edges, first[again] + width, -1)
    return per_text(np.cumsum(edges)[:-1] > 0, texts.word_bounds)


def stutters(texts: Texts) -> np.ndarray:
    """Words that equal the word before them."""
    same = np.zeros(len(texts.starts), bool)
    same[1:] = (texts.hashes[1:] == texts.hashes[:-1]) & (texts.text_of_word[1:] == texts.text_of_word[:-1])
    return per_text(same, texts.word_bounds)


@dataclass(frozen=True)
class Rule:
    """``rejects`` says for each text whether the rule turns it down."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _shouting(texts: Texts) -> np.ndarray:
    upper, lower = per_text(_upper[texts.data], texts.bounds), per_text(_lower[texts.data], texts.bounds)
    return 2 * upper > upper + lower


#: What no document may fail.
BASE_RULES = (
    Rule("few words", lambda texts: texts.n_words < 20),
    Rule("repeated passages", lambda texts: 100 * repeated_words(texts) > 30 * texts.n_words),
)
#: Signs of markup, tables, boilerplate and shouting.
STYLE_RULES = (
    Rule("symbols", lambda texts: 100 * symbols(texts) > 15 * texts.n_words),
    Rule("duplicate lines", lambda texts: 100 * duplicate_lines(texts) > 30 * per_text(texts.data == 10, texts.bounds) + 100),
    Rule("capitals", _shouting),
    Rule("stutter", lambda texts: 100 * stutters(texts) > 20 * texts.n_words),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejected documents per second on a sample, the highest first."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in pieces(batches):
            for i, rule in enumerate(rules):
                fresh = Texts(batch.column("text"))
                began = time.perf_counter()
                rejected = int(np.count_nonzero(rule.rejects(fresh)))
                took = time.perf_counter() - began
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([took]), pa.array([rejected])], ["rule", "took", "rejected"])

    sample = docs.select("text").limit(sample_rows).mapInArrow(measure, "rule long, took double, rejected long")
    measured = sample.groupBy("rule").sum("took", "rejected").collect()
    worth = {row[0]: row[2] / max(row[1], 1e-9) for row in measured}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0))]


def passes(texts: Texts, rules: Sequence[Rule], among: np.ndarray | None = None) -> np.ndarray:
    """Which texts no rule rejects; ``among`` marks those to look at."""
    left = np.arange(len(texts)) if among is None else np.flatnonzero(among)
    current = texts
    for rule in rules:
        if len(left) < len(current):
            current = Texts(texts.column.take(pa.array(left)))
        left = left[~rule.rejects(current)]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The rows of ``docs``, all columns included, that no rule rejects.

    Null and empty texts have too few words. Repeated rows are judged alike.
    """
    ordered = order_rules(docs, rules)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            yield batch.filter(pa.array(passes(texts, ordered)))

    return docs.mapInArrow(keep, docs.schema)


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """Per document the counts behind the rules, ``base_failed`` and ``kept``.

    The counts are taken for every document; the style rules only see those
    that pass the base rules. Null texts count as empty. Other columns of
    ``docs`` are ignored.
    """
    ordered = order_rules(docs, rules)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            repeated = repeated_words(texts)
            failed = (texts.n_words < 20) | (100 * repeated > 30 * texts.n_words)
            counts = [texts.n_words, word_characters(texts), symbols(texts), duplicate_lines(texts), repeated]
            columns = [batch.column("doc_id"), *map(pa.array, counts), pa.array(failed), pa.array(passes(texts, ordered, ~failed))]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = ", ".join(f"{name} long" for name in names[1:6])
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {counted}, base_failed boolean, kept boolean")
