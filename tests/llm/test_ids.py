"""Operators on tables whose ids are missing or repeated; the texts are made up."""

import random

from pyspark.sql import functions as F

from riskloom.llm.context_tree import score_texts
from riskloom.llm.simhash_dedup import near_duplicate_groups
from riskloom.llm.substring_dedup import remove_repeated_passages


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices([f"word{i}" for i in range(400)], k=n)


def test_near_duplicates_without_ids(spark):
    text = words(1, 400)
    near, other = [*text[:-1], "changed"], words(2, 400)
    rows = [(None, " ".join(text)), (None, " ".join(near)), (7, " ".join(other)), (7, " ".join(other)), (None, " ".join(other)), (9, "alone")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), max_bits=12).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == sorted(
        [("None", "None")] * 2 + [("7", "7")] * 2 + [("None", "7"), ("9", "9")]
    )


def test_repeated_passages_under_one_id(spark):
    passage, long, short = words(3, 12), words(4, 30), words(5, 3)
    rows = [(5, " ".join(long + passage), 1), (5, " ".join(short), 2), (None, " ".join(short + passage), 3), (6, " ".join(passage), 4)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, row int"), 10)
    assert got.columns == ["doc_id", "text", "row", "n_words", "n_removed"]
    assert {r.row: (r.doc_id, r.n_words, r.n_removed) for r in got.collect()} == {1: (5, 42, 0), 2: (5, 3, 0), 3: (None, 15, 12), 4: (6, 12, 12)}


def test_likelihoods_of_copies_agree_whatever_their_ids(spark, monkeypatch):
    monkeypatch.setattr("riskloom.llm.context_tree.TABLE_ROWS", 1)
    texts = [" ".join(words(i, 30)) for i in range(6)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, t) for t in texts] + [(3, t) for t in texts] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = score_texts(docs, F.lit(True)).select("n_tokens", "base_score", "score").collect()
    assert len(scored) == 19
    assert len({(r.n_tokens, round(r.base_score, 6), round(r.score, 4)) for r in scored}) == 7
    assert sum(r.score < -3 for r in scored) == 18
