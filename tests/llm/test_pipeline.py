"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def made_up_text(seed: int, n_words: int = 80) -> str:
    """Invented words that no other seed shares."""
    return " ".join(f"{seed}w{random.Random(seed * 1000 + i).randrange(10**6)}" for i in range(n_words))


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    a, b, c, d = map(made_up_text, range(4))
    rows = [(1, a), (1, a), (1, b), (3, a), (None, c), (2, c), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 1), (c, 2), (d, None)])


def test_repeated_passages_with_missing_and_repeated_ids(spark):
    passage, a, b, c = map(made_up_text, range(4))
    rows = [(1, f"{passage} {a}"), (2, b), (2, f"{passage} {b[::-1]}"), (None, f"{passage} {c}")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    want = {(1, rows[0][1]), (2, b), (2, b[::-1]), (None, c)}
    assert {(r.doc_id, r.text) for r in kept.collect()} == want
    assert all(r.n_chars == len(r.text) for r in kept.collect())
