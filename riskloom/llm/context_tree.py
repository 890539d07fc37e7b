"""Likelihood of texts under a context-tree weighting model of their bytes.

A text is its lower-cased words, joined by spaces and closed by a line end.
Each byte is predicted as eight binary decisions. A decision's context is the
last ``DEPTH`` bytes and the bits of the byte so far; at every context length
a Krichevsky-Trofimov estimate says how likely the next bit is, and the weights
that the training texts give to shorter and longer contexts mix them all.

A byte's probability depends on the run of ``DEPTH`` + 1 bytes that ends with it,
so every distinct run is scored once. A lookup table of bounded size holds
the common runs; the others are found by a join. Word counts work alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.lookup import Lookup, most_frequent
from riskloom.llm.scratch import Scratch
from riskloom.llm.words import Texts, pieces

DEPTH = 5
#: Entries of a broadcast lookup table at most.
TABLE_ROWS = 1 << 20
#: Counts that a task holds before it hands them on.
_HELD = 1 << 19
_WORD, _RUN = 0, 1
#: Stands for the end of a text among the word hashes.
_END = np.uint64(0x5DEECE66D)
_BITS = np.arange(8)


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of the run of bytes that ends with each byte to predict."""
    data, bounds = texts.data.tobytes(), texts.bounds.tolist()
    start = b"\n" * DEPTH
    streams = [start + b" ".join(data[a:b].lower().split()) + b"\n" for a, b in zip(bounds, bounds[1:], strict=False)]
    lengths = np.fromiter(map(len, streams), np.int64, len(streams))
    values = np.frombuffer(b"".join(streams), np.uint8)
    codes = np.zeros(max(len(values) - DEPTH, 0), np.uint64)
    for k in range(DEPTH + 1):
        codes = codes << np.uint64(8) | values[k : k + len(codes)]
    within = np.ones(len(codes), bool)
    cuts = np.cumsum(lengths)[:-1]
    for k in range(DEPTH):
        within[cuts - DEPTH + k] = False
    return np.repeat(np.arange(len(texts)), lengths - DEPTH), codes[within]


def _word_keys(texts: Texts) -> np.ndarray:
    data = texts.data.copy()
    capital = (data >= 65) & (data <= 90)
    data[capital] += 32
    return texts.span_hashes(texts.starts, texts.ends, data)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and run occurs in training texts; runs of other texts count zero."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {_WORD: [], _RUN: []}

    def rows(kind: int) -> pa.RecordBatch:
        keys, counts = (np.concatenate(x) for x in zip(*held[kind], strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)], ["kind", "key", "n"]
        )

    for batch, texts in pieces(batches):
        training = batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
        owner, codes = _runs(texts)
        used = training[owner]
        words = np.append(_word_keys(texts)[training[texts.text_of_word]], np.full(training.sum(), _END))
        for kind, keys, weight in ((_WORD, words, 1), (_RUN, codes[used], 1), (_RUN, codes[~used], 0)):
            distinct, n = np.unique(keys, return_counts=True)
            held[kind].append((distinct, n * weight))
        for kind, parts in held.items():
            if sum(len(k) for k, _ in parts) > 4 * _HELD:
                held[kind] = [_summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))]
                if len(held[kind][0][0]) > _HELD:
                    yield rows(kind)
                    held[kind] = []
    for kind, parts in held.items():
        if parts:
            held[kind] = [_summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))]
            yield rows(kind)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from x + 8 on."""
    low = np.log(np.prod([x + k for k in range(8)], axis=0))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - low


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of each node, and the share of its own estimate in it."""
    own = _log_estimate(zeros, ones)
    if longer is None:
        return own, np.ones(len(own))
    return np.logaddexp(own, longer) - np.log(2), 1 / (1 + np.exp(np.clip(longer - own, -700, 700)))


class _Subtree:
    """All contexts that end with the same two bytes."""

    def __init__(self, frame: pd.DataFrame):
        codes, n = frame["key"].to_numpy().view(np.uint64), frame["n"].to_numpy(np.float64)
        following = (codes & np.uint64(255)).astype(np.int64)[:, None]
        node, bit = (1 << _BITS) | following >> (8 - _BITS), following >> (7 - _BITS) & 1
        mixed = longer = None
        levels = []
        at_longer = None
        for depth in range(DEPTH, 1, -1):
            context = codes >> np.uint64(8) & np.uint64((1 << 8 * depth) - 1)
            keys, first, at = np.unique((context[:, None] << np.uint64(8) | node.astype(np.uint64)).ravel(), return_index=True, return_inverse=True)
            ones = np.bincount(at, (n[:, None] * bit).ravel(), len(keys))
            zeros = np.bincount(at, (n[:, None] * (1 - bit)).ravel(), len(keys))
            if at_longer is not None:
                # Each longer context adds its probability once, through the first row that has it.
                longer = np.bincount(at[first_longer], weighted, len(keys))
            weighted, share = _weigh(zeros, ones, longer)
            levels.append((at, zeros, ones, share))
            at_longer, first_longer = at, first
        for at, zeros, ones, share in levels:
            own = (np.where(bit.ravel(), ones[at], zeros[at]) + 0.5) / (zeros[at] + ones[at] + 1)
            mixed = own if mixed is None else share[at] * own + (1 - share[at]) * mixed
        self.probability = mixed.reshape(-1, 8)
        self.node, self.bit = node, bit
        self.nodes, self.zeros, self.ones, self.weighted = keys & np.uint64(255), zeros, ones, weighted


def _summary(frame: pd.DataFrame) -> pd.DataFrame:
    tree = _Subtree(frame)
    last = int(frame["key"].iloc[0]) >> 8 & 255
    return pd.DataFrame({"last": last, "node": tree.nodes.astype(np.int64), "zeros": tree.zeros, "ones": tree.ones, "weighted": tree.weighted})


def _run_scores(runs: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``value``, the log10 probability of the last byte of each run."""
    ends = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF)).alias("ends")
    top = runs.groupBy(ends).applyInPandas(_summary, "last long, node long, zeros double, ones double, weighted double")
    table = top.groupBy("last", "node").agg(*(F.sum(c) for c in ("zeros", "ones", "weighted"))).toPandas().to_numpy(np.float64).reshape(-1, 5)
    # The two shortest contexts: 256 last bytes and none, with 255 nodes each.
    last, node = table[:, :2].T.astype(np.int64)
    shares, estimates = np.ones((2, 256, 256)), np.full((2, 256, 256), 0.5)
    weighted, share = _weigh(table[:, 2], table[:, 3], table[:, 4])
    shares[1, last, node], estimates[1, last, node] = share, (table[:, 3] + 0.5) / (table[:, 2] + table[:, 3] + 1)
    zeros, ones, longer = (np.bincount(node, x, 256) for x in (table[:, 2], table[:, 3], weighted))
    shares[0], estimates[0] = _weigh(zeros, ones, longer)[1], (ones + 0.5) / (zeros + ones + 1)

    def score(frame: pd.DataFrame) -> pd.DataFrame:
        tree = _Subtree(frame)
        mixed, last = tree.probability, int(frame["key"].iloc[0]) >> 8 & 255
        for depth in (1, 0):
            own = estimates[depth, last, tree.node]
            share = shares[depth, last, tree.node]
            mixed = share * np.where(tree.bit, own, 1 - own) + (1 - share) * mixed
        return pd.DataFrame({"key": frame["key"], "n": frame["n"], "value": np.log10(mixed).sum(axis=1)})

    return runs.groupBy(ends).applyInPandas(score, "key long, n long, value double")


def _rest(owner: np.ndarray, keys: np.ndarray, n_texts: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n_texts + 1)).astype(np.int32)), pa.array(keys.view(np.int64)))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under the model and under word frequencies.

    The model learns from the rows where ``training`` holds. Returns
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` (add-half word
    frequencies) and ``score`` (the context tree). Null texts count as empty.
    Repeated and missing ids keep their rows. Other columns of ``docs`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "likelihood")
    own = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    counted = own.select("text", "training").mapInArrow(_count, "kind int, key long, n long")
    counts = scratch.write(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words = counts.where(F.col("kind") == _WORD).select("key", "n", F.log10(F.col("n") + 0.5).alias("value"))
    runs = scratch.write(_run_scores(counts.where(F.col("kind") == _RUN)))
    n_train, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = words.where(F.col("key") == int(_END)).select("value").first()
    end_value, end_known = (end.value, 1) if end else (float(np.log10(0.5)), 0)
    tables = [most_frequent(table, "value", TABLE_ROWS) for table in (words, runs)]
    arrays = [(keys, values.to_numpy().astype(kind)) for (keys, values), kind in zip(tables, (np.float64, np.float32), strict=True)]
    shared = docs.sparkSession.sparkContext.broadcast(arrays)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_table, run_table = (Lookup(*table) for table in shared.value)
        row = TaskContext.get().partitionId() << 40
        for batch, texts in pieces(batches):
            columns = [pa.array(row + np.arange(len(texts))), batch.column("doc_id"), pa.array(texts.n_words + 1)]
            row += len(texts)
            for owner, keys, table in ((texts.text_of_word, _word_keys(texts), word_table), (*_runs(texts), run_table)):
                values = table.find(keys)
                missing = np.isnan(values)
                columns += [
                    pa.array(np.bincount(owner, np.where(missing, 0, values), len(texts)).astype(np.float64)),
                    _rest(owner[missing], keys[missing], len(texts)),
                ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "word_sum", "words", "run_sum", "runs"])

    schema = "row long, doc_id long, n_tokens long, word_sum double, words array<long>, run_sum double, runs array<long>"
    found = scratch.write(own.select("doc_id", "text").mapInArrow(look_up, schema))

    def rare(column: str, table: DataFrame) -> DataFrame:
        """Sums over what the lookup table lacks."""
        keys = found.select("row", F.explode(column).alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
        value = F.coalesce("value", F.lit(float(np.log10(0.5)))) * F.col("times")
        unknown = F.when(F.col("value").isNull(), F.col("times")).otherwise(0)
        sums = keys.join(table.select("key", "value"), "key", "left").groupBy("row")
        return sums.agg(F.sum(value).alias(f"rare_{column}"), F.sum(unknown).alias(f"unknown_{column}"))

    tokens = F.col("n_tokens")
    word_sum = F.col("word_sum") + F.coalesce("rare_words", F.lit(0.0)) + end_value
    return (
        found.drop("words", "runs")
        .join(rare("words", words), "row", "left")
        .join(rare("runs", runs), "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (tokens - 1 + end_known - F.coalesce("unknown_words", F.lit(0))).alias("n_known"),
            F.lit(int(n_train)).cast("long").alias("train_tokens"),
            (word_sum - tokens * float(np.log10(n_train + 0.5 * (n_distinct + 1)))).alias("base_score"),
            (F.col("run_sum") + F.coalesce("rare_runs", F.lit(0.0))).alias("score"),
        )
    )
