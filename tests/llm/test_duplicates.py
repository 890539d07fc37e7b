"""SimHash groups and repeated passages against brute-force versions on small tables."""

import random
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.scratch import Scratch
from riskloom.llm.simhash_dedup import near_duplicate_groups
from riskloom.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def made_up_texts(n: int) -> list[tuple[int, str | None, str]]:
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(60)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n\t", "x"), (3, "one", "x"), (4, "one\x85two one", "x")]
    passage = rng.choices(vocabulary, k=12)
    for i in range(5, n):
        words = rng.choices(vocabulary, k=rng.choice([3, 8, 40, 90]))
        if i % 4 == 0 and i > 8:
            words = (rows[rng.randrange(5, i)][1] or "").split()
            words[rng.randrange(len(words))] = "changed"
        if i % 5 == 0:
            words[2:2] = passage
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(words), "x"))
    rows += [(n, "again " * 500, "x"), (n + 1, "again " * 400, "x"), (n + 2, rows[-1][1], "x")]
    return rows


def removed_by_hand(rows, width):
    first = {}
    words = {i: (text or "").encode().split() for i, text, _ in rows}
    for i in sorted(words):
        for a in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][a : a + width]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for a in range(len(own) - width + 1):
            if first[tuple(own[a : a + width])] < i:
                gone.update(range(a, a + width))
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


@pytest.mark.parametrize("width", [1, 3, 10, 50])
def test_repeated_passages_match_brute_force(spark, width):
    rows = made_up_texts(60)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), width).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, b" ".join(r.text.encode().split()).decode()) for r in found}
    assert got == removed_by_hand(rows, width)
    untouched = {i: text or "" for i, text, _ in rows}
    assert all(r.text == untouched[r.doc_id] for r in found if not r.n_removed)


def fingerprint_by_hand(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    while True:
        lower = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits) for i in prints}
        if lower == group:
            return group
        group = lower


@pytest.mark.parametrize(("bits", "tile"), [(2, 1024), (2, 3), (6, 1024)])
def test_simhash_groups_match_brute_force(spark, monkeypatch, bits, tile):
    monkeypatch.setattr("riskloom.llm.simhash_dedup.TILE", tile)
    rows = made_up_texts(150)
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), max_bits=bits).collect()
    prints = {i: fingerprint_by_hand(text) for i, text, _ in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == groups_by_hand(prints, bits)
    assert len(set(groups_by_hand(prints, bits).values())) < len(rows) - 3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long"), Scratch(spark, "test")).collect()
    assert {r.node: r.component_id for r in found} == {
        **{i: 100 for i in range(100, 161)},
        **{i: 500 for i in range(500, 540)},
    }
    assert len(found) == 101


def test_queries_cover_all_documents(spark, small_dir):
    data = small_dir
    rows = [(r.doc_id, r.text, "") for r in spark.read.parquet(f"{data}/documents.parquet").collect()]
    by_hand = removed_by_hand(rows, 50)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, data).collect()}
    assert got == {i: (n, gone, sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in by_hand.items()}
    groups = queries.simhash_groups(spark, data)
    prints = {i: fingerprint_by_hand(text) for i, text, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in groups.collect()} == prints
    assert groups.where(F.length("fingerprint") != 16).count() == 0
