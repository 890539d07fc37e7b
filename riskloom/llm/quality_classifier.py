"""Text quality as a calibrated probability, from random-indexing word vectors.

Every word gives two terms: the word itself and its form (``Aa,`` for
``Word,``). A term's hash fixes its sparse random index vector. Its word vector
points to the sum of the index vectors of all neighbours that it has anywhere
in the corpus; the sums are taken in Spark, so each term has a vector of its own
however many there are. A document is the mean of its terms' vectors, with a
few measures of how much its words repeat. The vectors of frequent terms lie in
a lookup table of bounded size, those of all others are joined. A two-layer
network learns from labelled documents, and a temperature fitted on documents
that it has not seen makes its output a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labelled import SAMPLE_ROWS, adam, labelled_sample, sigmoid
from riskloom.llm.lookup import Lookup, most_frequent
from riskloom.llm.rows import with_row_keys
from riskloom.llm.scratch import Scratch
from riskloom.llm.words import Texts, mix, per_text, pieces

DIMENSIONS = 32
#: Terms whose vectors every task holds at most.
TABLE_ROWS = 1 << 19
#: Terms that a task sums up before it hands them on.
_HELD = 1 << 18
_NONZERO = 4
#: Length of a word vector, whose entries are rounded to integers.
_LENGTH = 127

_form = np.arange(256, dtype=np.uint8)
_form[65:91], _form[97:123], _form[128:], _form[48:58] = 65, 97, 97, 48


def _terms(texts: Texts) -> np.ndarray:
    """Keys of each word (even) and of its form (odd)."""
    forms = _form[texts.data]
    kept = texts.in_word.copy()
    kept[1:] &= (forms[1:] != forms[:-1]) | ~texts.in_word[:-1]
    kept[texts.starts] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    hashes = texts.span_hashes(place[texts.starts], place[texts.ends], forms[kept])
    return np.stack([texts.hashes & ~np.uint64(1), hashes | np.uint64(1)])


def _index_vectors(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero entries of every key's index vector."""
    bits = mix(keys)[:, None]
    entry = np.arange(_NONZERO, dtype=np.uint64)
    positions = (bits >> (np.uint64(8) * entry)) % np.uint64(DIMENSIONS)
    return positions.astype(np.int64), 1.0 - 2.0 * (bits >> (np.uint64(40) + entry) & np.uint64(1))


def _neighbour_sums(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, how often each occurs, and the sum of its neighbours' index vectors."""
    keys, at = np.unique(_terms(texts), return_inverse=True)
    at = at.reshape(2, -1)
    inside = texts.text_of_word[1:] == texts.text_of_word[:-1]
    left, right = at[:, :-1][:, inside].ravel(), at[:, 1:][:, inside].ravel()
    own, other = np.concatenate([left, right]), np.concatenate([right, left])
    positions, signs = _index_vectors(keys)
    cells = own[:, None] * DIMENSIONS + positions[other]
    sums = np.bincount(cells.ravel(), signs[other].ravel(), len(keys) * DIMENSIONS)
    return keys, np.bincount(at.ravel(), minlength=len(keys)), sums.reshape(-1, DIMENSIONS).astype(np.int32)


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, n, sums = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(n[order], first), np.add.reduceat(sums[order], first, axis=0, dtype=sums.dtype)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row's numbers as one binary value."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def _unpacked(column: pa.Array) -> np.ndarray:
    """Vectors from binary values: bytes where these are enough, else 32-bit integers."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data, wide = np.frombuffer(column.buffers()[2], np.uint8), np.diff(ends) > DIMENSIONS
    out = np.empty((len(column), DIMENSIONS), np.int64)
    for rows, kind in ((~wide, np.int8), (wide, np.int32)):
        width = DIMENSIONS * np.dtype(kind).itemsize
        out[rows] = data[ends[:-1][rows][:, None] + np.arange(width)].view(kind)
    return out


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(keys: np.ndarray, n: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        wide = np.abs(sums).max(axis=1) > 127
        for own, kind in ((~wide, np.int8), (wide, np.int32)):
            columns = [pa.array(keys[own].view(np.int64)), pa.array(n[own]), _packed(sums[own].astype(kind))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "sums"])

    parts = []
    for _, texts in pieces(batches):
        if not len(texts.starts):
            continue
        parts.append(_neighbour_sums(texts))
        if sum(len(keys) for keys, _, _ in parts) > 2 * _HELD:
            parts = [_merged(parts)]
            if len(parts[0][0]) > _HELD:
                yield from rows(*parts.pop())
    if parts:
        yield from rows(*_merged(parts))


def _totals(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sums for each key of parts that come in the order of their keys; only the last key is held back."""
    held = []
    for part in parts:
        keys, n, sums = _merged([*held, part])
        held = [(keys[-1:], n[-1:], sums[-1:])]
        yield keys[:-1], n[:-1], sums[:-1]
    yield from held


def _directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = ((b.column("key").to_numpy(), b.column("n").to_numpy(), _unpacked(b.column("sums"))) for b in batches if b.num_rows)
    for keys, n, sums in _totals(parts):
        length = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        vectors = np.rint(sums * (_LENGTH / length)).astype(np.int8)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n), _packed(vectors)], ["key", "n", "vector"])


def word_vectors(docs: DataFrame) -> DataFrame:
    """``key``, ``n`` (occurrences) and ``vector`` of every term, from the neighbours it has in all documents."""
    found = docs.select("text").mapInArrow(_gather, "key long, n long, sums binary")
    return found.repartition("key").sortWithinPartitions("key").mapInArrow(_directions, "key long, n long, vector binary")


def _rare_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the word and of the form vectors for each row."""

    def part(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors, form = _unpacked(batch.column("vector")), batch.column("key").to_numpy()[:, None] & 1
        return batch.column("row").to_numpy(), np.ones(len(vectors), np.int64), np.concatenate([vectors * (1 - form), vectors * form], axis=1)

    for rows, _, sums in _totals(part(b) for b in batches if b.num_rows):
        yield pa.RecordBatch.from_arrays([pa.array(rows), _lists(sums)], ["row", "more"])


def _repeats(texts: Texts) -> np.ndarray:
    """Share of words that equal the one before, share of distinct words, and the logarithm of the number of words."""
    size = np.maximum(texts.n_words, 1)
    same = np.zeros(len(texts.starts), bool)
    same[1:] = texts.hashes[1:] == texts.hashes[:-1]
    order = np.lexsort((texts.hashes, texts.text_of_word))
    new = np.ones(len(order), bool)
    new[1:] = (texts.hashes[order[1:]] != texts.hashes[order[:-1]]) | (texts.text_of_word[order[1:]] != texts.text_of_word[order[:-1]])
    return np.stack([per_text(same, texts.word_bounds) / size, per_text(new, texts.word_bounds) / size, np.log(size)], axis=1)


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` divides the output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x) / self.temperature)


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 1500, decay: float = 1e-3) -> Network:
    """Fit on four fifths of the rows and the temperature on the rest; one class alone gives its share everywhere."""
    rng = np.random.default_rng(2)
    n = x.shape[1]
    layers = [rng.normal(0, n**-0.5, (n, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    model = Network(x.mean(axis=0) if len(x) else np.zeros(n), (x.std(axis=0) if len(x) else np.ones(n)) + 1e-6, layers)
    share = (y.sum() + 0.5) / (len(y) + 1)
    layers[3][:] = np.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return model
    tuning = rng.random(len(y)) < 0.2
    own, target = (x[~tuning] - model.centre) / model.scale, y[~tuning]

    def gradient(_: int) -> list[np.ndarray]:
        rows = rng.integers(0, len(own), 512)
        part = own[rows]
        w1, b1, w2, b2 = layers
        inner = np.tanh(part @ w1 + b1)
        error = (sigmoid(inner @ w2 + b2) - target[rows]) / len(rows)
        back = np.outer(error, w2) * (1 - inner**2)
        return [part.T @ back + decay * w1, back.sum(axis=0), inner.T @ error + decay * w2, error.sum(keepdims=True)]

    adam(layers, gradient, steps)
    if tuning.any():
        logits, held = model.logits(x[tuning]), y[tuning]
        grid = np.geomspace(0.25, 8, 41)
        loss = [-np.log(np.where(held == 1, p := sigmoid(logits / t), 1 - p) + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


@dataclass
class WordVectors:
    """The stored vectors of all terms, and those of the frequent ones in every task."""

    stored: DataFrame
    frequent: Broadcast
    scratch: Scratch

    @classmethod
    def fit(cls, docs: DataFrame) -> WordVectors:
        scratch = Scratch(docs.sparkSession, "quality")
        stored = scratch.write(word_vectors(docs))
        keys, vectors = most_frequent(stored, "vector", TABLE_ROWS)
        table = np.frombuffer(b"".join(vectors.to_pylist()), np.int8).reshape(-1, DIMENSIONS)
        return cls(stored, docs.sparkSession.sparkContext.broadcast((keys, table)), scratch)

    def features(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``features`` of every row: means of the word and form vectors, and how much the words repeat."""
        shared = self.frequent

        def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, vectors = shared.value
            table = Lookup(keys, np.arange(len(keys), dtype=np.float64))
            vectors = np.concatenate([vectors, np.zeros((1, DIMENSIONS), np.int8)])
            row = TaskContext.get().partitionId() << 40
            for batch, texts in pieces(batches):
                terms, bounds = _terms(texts), texts.word_bounds
                place = table.find(terms.ravel()).reshape(terms.shape)
                missing = np.isnan(place)
                place = np.where(missing, len(keys), place).astype(np.int64)
                sums = []
                for kind in (0, 1):
                    running = np.concatenate([np.zeros((1, DIMENSIONS), np.int64), np.cumsum(vectors[place[kind]], axis=0, dtype=np.int64)])
                    sums.append(running[bounds[1:]] - running[bounds[:-1]])
                word, kind = np.nonzero(missing.T)
                ends = np.searchsorted(word, bounds).astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(terms[kind, word].view(np.int64)))
                columns = [pa.array(row + np.arange(len(texts))), batch.column("doc_id"), pa.array(np.maximum(texts.n_words, 1))]
                row += len(texts)
                names = ["row", "doc_id", "size", "sums", "repeats", "rare"]
                yield pa.RecordBatch.from_arrays([*columns, _lists(np.concatenate(sums, axis=1)), _lists(_repeats(texts)), rare], names)

        schema = "row long, doc_id long, size long, sums array<long>, repeats array<double>, rare array<long>"
        found = self.scratch.write(docs.select("doc_id", "text").mapInArrow(pool, schema))
        joined = found.select("row", F.explode("rare").alias("key")).join(self.stored, "key")
        rare = joined.repartition("row").sortWithinPartitions("row").mapInArrow(_rare_sums, "row long, more array<long>")
        total = F.when(F.col("more").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "more", lambda a, b: a + b))
        means = F.transform(total, lambda x: x / (_LENGTH * F.col("size")))
        return found.drop("rare").join(rare, "row", "left").select("doc_id", F.concat(means, "repeats").alias("features"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[WordVectors, Network]:
    """Word vectors of all ``docs`` and a network fitted on a bounded sample of the labelled ones."""
    vectors = WordVectors.fit(docs)
    sample = labelled_sample(labels).dropDuplicates(["doc_id"])
    # At most SAMPLE_ROWS labels; the limit holds where an id stands for several texts.
    own = vectors.scratch.write(docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi").select("doc_id", "text"))
    rows = vectors.features(own).join(sample, "doc_id").orderBy("doc_id", "features").limit(SAMPLE_ROWS).collect()
    x = np.array([row.features for row in rows]).reshape(-1, 2 * DIMENSIONS + 3)
    return vectors, fit_network(x, np.array([row.label for row in rows], np.float64))


def _scores(docs: DataFrame, vectors: WordVectors, network: Network) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            found = network.probabilities(x) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return vectors.features(docs).mapInArrow(score, "doc_id long, score double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is of good quality.

    ``labels`` has ``doc_id`` and ``label`` (1: good) of documents to learn
    from; the network sees a bounded sample of them (``labelled.SAMPLE_ROWS``),
    the word vectors all documents. Null and empty texts get a score like any
    other, and every row keeps its own where ids are missing or repeated.
    Without labels of both classes all scores are equal. Other columns of
    ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return _scores(docs, *fit_quality(docs, labels))


def keep_good_texts(docs: DataFrame, corpus: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns included, whose score is ``threshold`` or more.

    The classifier learns from ``corpus``, which may hold documents that earlier
    steps have taken out of ``docs``; see ``score_quality``.
    """
    fitted = fit_quality(corpus.select(F.col("doc_id").cast("long"), "text"), labels)
    rows = with_row_keys(docs)
    scores = _scores(rows.select(F.col("row_key").alias("doc_id"), "text"), *fitted)
    good = scores.where(F.col("score") >= threshold).select(F.col("doc_id").alias("row_key"))
    return rows.join(good, "row_key", "left_semi").select(docs.columns)
