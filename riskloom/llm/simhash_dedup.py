"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of the shingles' 64-bit hashes: 1 if it
is set in more than half of them. Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and links join them into groups.

Equal fingerprints count once. The others meet in tiles: two fingerprints
within the distance agree in at least two of ``max_bits + 2`` blocks of bits,
so it is enough to compare those that share two blocks. A large set is cut
into tiles by population count, tile pairs whose counts lie too far apart are
skipped, and the rest are compared exactly with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.scratch import Scratch
from riskloom.llm.words import pieces

SEED = 42
#: Fingerprints in one tile at most, on average.
TILE = 1024
#: Ids of documents lie below this number.
NAMELESS = 1 << 62


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one UTF-8 text; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: len(words) - width]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist(), strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            data, bounds = texts.data.tobytes(), texts.bounds.tolist()
            values = np.array([fingerprint(data[a:b], shingle_words) for a, b in zip(bounds, bounds[1:], strict=False)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _compare(max_bits: int):
    """Links within each pair of tiles: every linked node with the smallest node it reaches there."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for a, left, b, right in zip(frame.left_bits, frame.left_nodes, frame.right_bits, frame.right_nodes, strict=True):
                near = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)[None, :]) <= max_bits
                low_left, low_right = left.copy(), right.copy()
                while True:
                    to_right = np.minimum(low_right, np.where(near, low_left[:, None], np.iinfo(np.int64).max).min(axis=0))
                    to_left = np.minimum(low_left, np.where(near, to_right[None, :], np.iinfo(np.int64).max).min(axis=1))
                    if (to_right == low_right).all() and (to_left == low_left).all():
                        break
                    low_left, low_right = to_left, to_right
                nodes, lows = np.concatenate([left, right]), np.concatenate([low_left, low_right])
                found.append(np.stack([nodes, lows])[:, nodes != lows])
            links = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pd.DataFrame({"a": links[0], "b": links[1]})

    return compare


def fingerprint_links(nodes: DataFrame, scratch: Scratch, max_bits: int = 2) -> DataFrame:
    """Links that join all ``node`` whose distinct ``fingerprint`` lie within ``max_bits`` of each other."""
    blocks = max_bits + 2
    width = -(-64 // blocks)
    block = [F.shiftrightunsigned("fingerprint", width * i).bitwiseAND(F.lit((1 << width) - 1)) for i in range(blocks)]
    shared = [
        F.struct(F.lit(i).alias("pair"), block[a].alias("first"), block[b].alias("second"))
        for i, (a, b) in enumerate(combinations(range(blocks), 2))
    ]
    keyed = nodes.select("node", "fingerprint", F.explode(F.array(*shared)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    ones = F.bit_count("fingerprint")
    part = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / TILE))
    tiles = scratch.write(
        keyed.join(sizes, "key")
        .withColumn("tile", F.when(F.col("size") <= TILE, F.lit(0)).otherwise(ones * (1 << 40) + part))
        .groupBy("key", "tile")
        .agg(
            F.min(ones).alias("low"),
            F.max(ones).alias("high"),
            F.collect_list(F.struct("fingerprint", "node")).alias("members"),
        )
        .select("key", "tile", "low", "high", F.col("members.fingerprint").alias("bits"), F.col("members.node").alias("nodes"))
    )
    spans = tiles.select("key", "tile", "low", "high")
    left, right = spans.alias("l"), spans.alias("r")
    near = (F.col("l.low") <= F.col("r.high") + max_bits) & (F.col("r.low") <= F.col("l.high") + max_bits)
    pairs = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.tile") <= F.col("r.tile")) & near).select(
        F.col("l.key").alias("key"), F.col("l.tile").alias("left"), F.col("r.tile").alias("right")
    )

    def side(name: str) -> DataFrame:
        return tiles.select("key", F.col("tile").alias(name), F.col("bits").alias(f"{name}_bits"), F.col("nodes").alias(f"{name}_nodes"))

    return (
        pairs.join(side("left"), ["key", "left"])
        .join(side("right"), ["key", "right"])
        .select("left_bits", "left_nodes", "right_bits", "right_nodes")
        .mapInPandas(_compare(max_bits), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document itself included. Null and empty texts have fingerprint 0, which
    links like any other. A repeated ``doc_id`` keeps its rows. Documents
    without an id link too, and a group that has no id gets none. Other columns
    of ``docs`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.write(fingerprints(docs, shingle_words))
    # Fingerprints that no document with an id has get a node above all ids.
    nameless = F.xxhash64("fingerprint").bitwiseAND(F.lit(NAMELESS - 1)) + F.lit(NAMELESS)
    nodes = scratch.write(prints.groupBy("fingerprint").agg(F.coalesce(F.min("doc_id"), nameless).alias("node")))
    groups = connected_components(fingerprint_links(nodes, scratch, max_bits), scratch)
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    component = F.when(F.col("component_id") < NAMELESS, F.col("component_id")).alias("component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", component)
