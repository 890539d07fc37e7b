"""Toxicity scores by weak supervision.

Voters are small lexicons of word stems, found in labelled documents, and
patterns of writing. Each votes on every document. A generative model
estimates from all votes how often each voter speaks on toxic and on other
documents, and which voters repeat each other, and gives every document a
probability of being toxic. A linear classifier over the stems and patterns
is then trained on these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labelled import SAMPLE_ROWS, adam, labelled_sample, sigmoid
from riskloom.llm.scratch import Scratch
from riskloom.llm.words import Texts, per_text, pieces

#: Stems considered at most, by evidence; and lexicons that they are dealt into.
STEMS = 2048
LEXICONS = 10
#: Lengths of stems in bytes; whole words count too.
_STEM_BYTES = (4, 5, 6)

_lowered = np.arange(256, dtype=np.uint8)
_lowered[65:91] += 32
_letter = np.zeros(256, bool)
_letter[97:123] = _letter[65:91] = _letter[128:] = True
_upper = np.zeros(256, bool)
_upper[65:91] = True


def _stems(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the stems of every run of letters."""
    starts, ends = texts.spans(_letter[texts.data])
    owner = np.searchsorted(texts.bounds, starts, side="right") - 1
    data = _lowered[texts.data]
    owners, hashes = [owner], [texts.span_hashes(starts, ends, data)]
    for size in _STEM_BYTES:
        longer = ends - starts > size
        owners.append(owner[longer])
        hashes.append(texts.span_hashes(starts[longer], starts[longer] + size, data) ^ np.uint64(size))
    return np.concatenate(owners), np.concatenate(hashes)


def _patterns(texts: Texts) -> np.ndarray:
    """Signs of an agitated text: many exclamation marks, mostly capitals."""
    size = np.maximum(texts.n_words, 1)
    return np.stack([5 * per_text(texts.data == 33, texts.bounds) > size, 2 * per_text(_upper[texts.data], texts.bounds) > np.diff(texts.bounds)], axis=1)


N_PATTERNS = 2


def find_stems(docs: DataFrame, sample: list[tuple[int, int]]) -> np.ndarray:
    """Hashes of the stems that mostly occur in toxic documents of ``sample``, the strongest first."""
    ids = np.array(sorted(sample), np.int64).reshape(-1, 2)
    shared = docs.sparkSession.sparkContext.broadcast(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, toxic = shared.value.T
        for batch in batches:
            own = batch.column("doc_id").to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            wanted = pa.array(known[at] == own)
            for part, texts in pieces(iter([batch.filter(wanted)])):
                owner, hashes = _stems(texts)
                pairs = np.unique(np.stack([hashes, owner.astype(np.uint64)]), axis=1)
                label = toxic[np.searchsorted(known, part.column("doc_id").to_numpy(zero_copy_only=False))]
                keys, first, n = np.unique(pairs[0], return_index=True, return_counts=True)
                hits = np.add.reduceat(label[pairs[1].astype(np.int64)], first) if len(keys) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(hits)], ["stem", "n", "toxic"])

    if not len(ids):
        return np.zeros(0, np.uint64)
    least = max(4, int(0.005 * ids[:, 1].sum()))
    counts = docs.select("doc_id", "text").mapInArrow(count, "stem long, n long, toxic long").groupBy("stem").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    strong = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= 0.8 * F.col("n"))).orderBy(F.desc("toxic"), "n", "stem").limit(STEMS)
    return np.array([row.stem for row in strong.collect()], np.int64).view(np.uint64)


def stem_hits(docs: DataFrame, stems: np.ndarray) -> DataFrame:
    """``doc_id`` and ``hits``: the numbers of the stems that a document has, and of its patterns behind them."""
    shared = docs.sparkSession.sparkContext.broadcast(stems)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(shared.value)
        ordered = shared.value[order]
        for batch, texts in pieces(batches):
            owner, hashes = _stems(texts)
            at = np.minimum(np.searchsorted(ordered, hashes), max(len(ordered) - 1, 0))
            hit = ordered[at] == hashes if len(ordered) else np.zeros(len(hashes), bool)
            text, pattern = np.nonzero(_patterns(texts))
            pairs = np.unique(np.concatenate([np.stack([owner[hit], order[at[hit]]]), np.stack([text, len(order) + pattern])], axis=1), axis=1)
            ends = np.searchsorted(pairs[0], np.arange(len(texts) + 1))
            hits = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pairs[1].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), hits], ["doc_id", "hits"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, hits array<int>")


def choose_lexicons(hits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The voter of each stem, -1 for stems that add nothing.

    Takes the stem that explains most toxic documents not yet explained, again
    and again. So the chance words of a document with many copies drop out:
    its copies are explained by what is toxic elsewhere too.
    """
    voter, open_ = np.full(hits.shape[1], -1), toxic.astype(bool).copy()
    wrong = hits[~toxic.astype(bool)].sum(axis=0)
    for turn in range(hits.shape[1]):
        gain = hits[open_].sum(axis=0) - 3.0 * wrong
        best = int(np.argmax(gain)) if len(gain) else 0
        if not len(gain) or gain[best] < max(2, 0.001 * toxic.sum()):
            break
        voter[best] = turn % LEXICONS
        open_ &= ~hits[:, best]
    return voter


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of being toxic for each row of ``votes``, which occurs ``counts`` times.

    ``known`` has how many of these documents are labelled clean and toxic.
    They anchor the two classes, with ten times the weight of all others
    together; expectation maximisation adds what the others show. Voters that
    agree more often than their class explains share their weight.
    """
    anchor = known * (10 * counts.sum() / max(known.sum(), 1))
    toxic = (known[:, 1] + 0.1) / (known.sum(axis=1) + 1)
    weights = np.ones(votes.shape[1])
    for _ in range(rounds):
        parts = [(1 - toxic) * counts + anchor[:, 0], toxic * counts + anchor[:, 1]]
        total = parts[0].sum() + parts[1].sum()
        share = np.clip((parts[1].sum() + 1) / (total + 2), 1e-4, 1 - 1e-4)
        logit = np.full(len(votes), np.log(share / (1 - share)))
        overlap = np.zeros((votes.shape[1],) * 2)
        for part, sign in zip(parts, (-1, 1), strict=True):
            rate = (part @ votes + 0.1) / (part.sum() + 1)
            centred = votes - rate
            overlap += (centred.T * part) @ centred / (np.sqrt(np.outer(rate * (1 - rate), rate * (1 - rate))) * (total + 1))
            logit += sign * (votes @ (weights * np.log(rate)) + (1 - votes) @ (weights * np.log(1 - rate)))
        np.fill_diagonal(overlap, 0)
        weights = 1 / (1 + np.clip(overlap, 0, 1).sum(axis=1))
        toxic = sigmoid(logit)
    return toxic


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is toxic.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic) of documents to learn
    from. Stems and the classifier come from a bounded sample of them
    (``labelled.SAMPLE_ROWS``).
    The voters' rates come from the sample and from all documents, where the
    sample has ten times the weight of all documents together: about 91 % of
    each rate. Null and empty texts count as texts without any sign. Without
    toxic labels all scores are low. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sample = {row.doc_id: row.label for row in labelled_sample(labels, SAMPLE_ROWS).collect()}
    stems = find_stems(docs, list(sample.items()))
    signs = Scratch(docs.sparkSession, "toxicity").write(stem_hits(docs, stems))
    known = signs.join(labelled_sample(labels, SAMPLE_ROWS), "doc_id").select("hits", "label").collect()
    x = np.zeros((len(known), len(stems) + N_PATTERNS), bool)
    for i, row in enumerate(known):
        x[i, row.hits] = True
    y = np.array([row.label for row in known], np.float64)
    voter = np.append(choose_lexicons(x[:, : len(stems)], y), LEXICONS + np.arange(N_PATTERNS))
    chosen = np.flatnonzero(voter >= 0)

    votes_of = F.array_distinct(F.transform("hits", lambda h: F.element_at(F.array(*map(F.lit, (voter + 1).tolist())), h + 1)))
    ballots = signs.select(F.array_sort(F.array_remove(votes_of, 0)).alias("voters")).groupBy("voters").count().collect()
    votes = np.zeros((len(ballots), LEXICONS + N_PATTERNS))
    for i, row in enumerate(ballots):
        votes[i, [v - 1 for v in row.voters]] = 1
    row_of = {tuple(row.voters): i for i, row in enumerate(ballots)}
    own = np.array([row_of[tuple(sorted({int(voter[h]) + 1 for h in row.hits if voter[h] >= 0}))] for row in known], np.int64)
    anchors = np.zeros((len(ballots), 2))
    np.add.at(anchors, (own, y.astype(np.int64)), 1)
    target = label_model(votes, np.array([row[1] for row in ballots], np.float64), anchors)[own]

    features = x[:, chosen].astype(np.float64)
    weights, bias = np.zeros(len(chosen)), np.array([-3.0])
    if len(known):

        def gradient(_: int) -> list[np.ndarray]:
            error = (sigmoid(features @ weights + bias) - target) / len(target)
            return [features.T @ error + 1e-5 * weights, error.sum(keepdims=True)]

        adam([weights, bias], gradient, 600, rate=0.05)
    full = np.zeros(len(voter))
    full[chosen] = weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column("hits")
            total = per_text(full[hits.flatten().to_numpy()], hits.offsets.to_numpy() - hits.offsets[0].as_py())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(total + bias))], ["doc_id", "score"])

    return signs.mapInArrow(score, "doc_id long, score double")
