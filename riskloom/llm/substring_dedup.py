"""Removal of passages that an earlier document already has.

Every run of ``width`` consecutive words is a window with a Rabin-Karp hash.
Spark counts in which documents each hash starts; where an earlier document
has the same window, all its words go, and overlapping windows merge into
maximal intervals.

Only windows that may repeat are ever shuffled. Each window has an anchor, the
smallest hash of the shorter word runs inside it. Equal windows have equal
anchors, and neighbours mostly share theirs: such a stretch of windows is one
row. Stretches whose anchor only one document has are done with. A stretch
that an earlier document has word for word goes as a whole. Only the windows
of the others, the first of their kind, are hashed and counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import with_row_keys
from riskloom.llm.scratch import Scratch
from riskloom.llm.words import Texts, mix, per_text, pieces, rolling_hashes, run_hashes


def _anchors(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of each window."""
    first, _ = windows = texts.windows(width)
    if not len(first):
        return windows
    span = 1 << max(0, (2 * (width + 1) // 3).bit_length() - 1)
    lowest, reach = rolling_hashes(texts.hashes, width - span + 1), 1
    while reach < span:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), 2 * reach
    return first, lowest[first]


def _stretches(width: int):
    """Runs of neighbouring windows with one anchor: first window, number of windows and a hash of all their words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            first, anchors = _anchors(texts, width)
            owner = texts.text_of_word[first]
            new = np.ones(len(first), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
            begin = np.flatnonzero(new)
            size = np.diff(np.append(begin, len(first)))
            start, owner = first[begin], owner[begin]
            words = run_hashes(texts.hashes, start, start + size + width - 1)
            columns = [
                batch.column("doc_id").take(pa.array(owner)),
                pa.array(anchors[begin].view(np.int64)),
                pa.array(words.view(np.int64)),
                pa.array((start - texts.word_bounds[owner]).astype(np.int32)),
                pa.array(size.astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "words", "start", "size"])

    return compute


def _compressed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` as zstd-compressed bytes, for less to shuffle; null becomes empty."""
    at = docs.columns.index("text")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch, texts in pieces(batches):
            data, bounds = texts.data.tobytes(), texts.bounds.tolist()
            packed = [len(data[a:b]).to_bytes(8, "little") + codec.compress(data[a:b], asbytes=True) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield batch.set_column(at, "text", pa.array(packed, pa.binary()))

    return docs.mapInArrow(compress, ", ".join(f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema))


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Pieces of batches whose texts are compressed."""
    codec = pa.Codec("zstd")
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            texts = [codec.decompress(b[8:], int.from_bytes(b[:8], "little"), asbytes=True).decode() for b in part.column(at).to_pylist()]
            yield from pieces(iter([part.set_column(at, "text", pa.array(texts, pa.string()))]))


def _windows(width: int):
    """Hashes of the windows in the listed stretches of each document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _restored(batches):
            listed = batch.column("stretches")
            rows = listed.flatten()
            owner = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
            size = rows.field("size").to_numpy().astype(np.int64)
            start = np.repeat(rows.field("start").to_numpy() - np.cumsum(size) + size, size) + np.arange(size.sum())
            owner = np.repeat(owner, size)
            first = texts.word_bounds[owner] + start
            hashes, check = rolling_hashes(texts.hashes, width), rolling_hashes(mix(texts.hashes), width) >> np.uint64(32)
            columns = [
                batch.column("doc_id").take(pa.array(owner)),
                pa.array(start.astype(np.int32)),
                pa.array(hashes[first].view(np.int64)),
                pa.array(check[first].astype(np.uint32).view(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "hash", "check"])

    return compute


def _cut(width: int, schema_names: list[str]):
    """Drop the words that the windows in ``found`` cover; keep all else of each text as it is."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _restored(batches):
            found, bounds = batch.column("found"), texts.word_bounds
            edges = np.zeros(len(texts.starts) + 1, np.int64)
            rows = found.flatten()
            if len(rows):
                sizes = np.where(found.is_null().to_numpy(zero_copy_only=False), 0, np.diff(found.offsets.to_numpy()))
                at = rows.field("start").to_numpy() + np.repeat(bounds[:-1], sizes)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + rows.field("size").to_numpy() + width - 1, -1)
            covered = np.cumsum(edges)[:-1] > 0
            n_removed = per_text(covered, bounds)
            kept = texts.column.to_pylist()
            for i in np.flatnonzero(n_removed):
                a, b = bounds[i], bounds[i + 1]
                turns = np.flatnonzero(np.diff(np.concatenate([[1], covered[a:b], [1]])))
                runs = turns.reshape(-1, 2)
                kept[i] = " ".join(
                    texts.data[texts.starts[a + x] : texts.ends[a + y - 1]].tobytes().decode() for x, y in runs.tolist()
                )
            text = pa.array(kept, pa.string())
            own = [text if name == "text" else batch.column(name) for name in schema_names]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(texts.n_words.astype(np.int64)), pa.array(n_removed.astype(np.int64))],
                [*schema_names, "n_words", "n_removed"],
            )

    return cut


def repeated_windows(docs: DataFrame, scratch: Scratch, width: int = 50) -> DataFrame:
    """``doc_id`` and ``found``: runs of windows (``start``, ``size``) that a smaller ``doc_id`` also has."""
    plain = docs.select(F.col("doc_id").cast("long"), "text")
    stretches = scratch.write(plain.mapInArrow(_stretches(width), "doc_id long, anchor long, words long, start int, size int"))
    anchors = stretches.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = scratch.write(stretches.join(anchors.select("anchor"), "anchor"))
    scratch.drop(stretches)
    kind = ["anchor", "words", "size"]
    marked = scratch.write(shared.join(shared.groupBy(*kind).agg(F.min("doc_id").alias("first")), kind).select("doc_id", "start", "size", "first"))
    new = marked.where("first = doc_id").groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("stretches"))
    windows = scratch.write(
        _compressed(plain).join(new, "doc_id").mapInArrow(_windows(width), "doc_id long, start int, hash long, check int")
    )
    first = windows.groupBy("hash", "check").agg(F.min("doc_id").alias("first"))
    single = windows.join(first, ["hash", "check"]).where("first < doc_id").select("doc_id", "start", F.lit(1).alias("size"))
    found = marked.where("first < doc_id").select("doc_id", "start", "size").union(single)
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("found"))


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_words`` and ``n_removed``.

    A word goes if a window of ``width`` words that covers it also starts in a
    document with a smaller ``doc_id``, judged on the texts as given. What is
    left on both sides of a cut is joined by one space; texts without a cut
    stay byte for byte. Null texts become empty. Of rows that share an id, the
    later ones count as later documents, and so do rows without an id. Columns
    of ``docs`` named ``n_words``, ``n_removed`` or ``found`` are left out or replaced.
    """
    docs = docs.drop("n_words", "n_removed", "found")
    rows = with_row_keys(docs).withColumnsRenamed({"doc_id": "__own_id", "row_key": "doc_id"})
    found = repeated_windows(rows, Scratch(docs.sparkSession, "passages"), width)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    joined = _compressed(rows).join(found, "doc_id", "left")
    cut = joined.mapInArrow(_cut(width, rows.columns), f"{schema}, n_words long, n_removed long")
    return cut.drop("doc_id").withColumnRenamed("__own_id", "doc_id").select(*docs.columns, "n_words", "n_removed")
