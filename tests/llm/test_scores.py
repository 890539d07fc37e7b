"""Rules, classifiers, likelihoods and vector links on small invented rows and on held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.context_tree import score_texts
from riskloom.llm.embedding_dedup import fit_index, link_similar_vectors, unit
from riskloom.llm.quality_classifier import score_quality
from riskloom.llm.quality_rules import judge_documents, keep_good_documents
from riskloom.llm.toxicity import score_toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts_by_hand(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_rule_counts_match_brute_force(spark):
    prose = " ".join(f"word{i}é" for i in range(60))
    texts = [None, "", "\n\n", "a\na\n b\na", "# * <b> | &amp;", prose, prose + "\n" + prose, "so " * 50, prose.upper(), prose.replace(" ", " ### ")]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, kept string")
    for row in judge_documents(docs).collect():
        n = counts_by_hand(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == n
        assert row.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert row.kept == (row.doc_id == 5)
    assert [r.doc_id for r in keep_good_documents(docs).collect()] == [5]


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_classifiers_on_held_out_labels(spark, data_dir, query):
    column = "quality" if query is queries.quality_scores else "toxic"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = query(spark, data_dir).join(labels, "doc_id").where("held_out").select("predicted", column).collect()
    assert np.mean([p == y for p, y in rows]) > 0.9


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_classifiers_without_labels_or_documents(spark, score):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert all(0 <= r.score <= 1 for r in score(docs, labels).collect())
    assert score(docs.limit(0), labels).count() == 0


def test_likelihoods(spark):
    texts = {0: "the cat The", 1: "the dog", 2: None, 3: "a cat", 4: "zebra"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    words = {i: [*WORD.findall((t or "").lower()), "\n"] for i, t in texts.items()}
    counts = Counter(w for i in (0, 1, 2) for w in words[i])
    total = sum(counts.values())
    for row in score_texts(docs, F.col("doc_id") < 3).collect():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[row.doc_id])
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known) == (len(words[row.doc_id]), sum(w in counts for w in words[row.doc_id]))
        assert row.train_tokens == total and row.score < 0


def test_next_byte_probabilities_sum_to_one(spark):
    train = [(0, "abc abd abc"), (1, "abd abc xyz")]
    # The same text with every possible byte behind it; two bytes end a word and count once.
    asked = [(10 + i, "ab" + chr(c) + "q") for i, c in enumerate(range(33, 127)) if not 65 <= c <= 90]
    docs = spark.createDataFrame(train + asked, "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 10).collect()}
    likely = max(asked, key=lambda row: found[row[0]])
    assert likely[1] in ("abcq", "abdq") and sum(10 ** found[i] for i, _ in asked) < 1


def links_by_hand(vectors, least):
    usable = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    near = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= least} if i in unit else set() for i, _ in vectors}
    group = {i: i for i, _ in vectors}
    while True:
        lower = {i: min([group[i], *(group[j] for j in near[i])]) for i in group}
        if lower == group:
            return {i: (len(near[i]), group[i]) for i in group}
        group = lower


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("riskloom.llm.embedding_dedup.TILE", 7)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.05).tolist()) for i in range(150)] + [(150 + i, rng.normal(size=8).tolist()) for i in range(80)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] + [1.0] * 7), (304, [1.0]), (305, rows[3][1]), (306, [2 * x for x in rows[3][1]])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_similar_vectors(docs, 0.9).collect()}
    want = links_by_hand(rows, 0.9)
    assert found.keys() == want.keys() and all(found[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in found.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert np.mean([found[i][1] == want[i][1] for i in want]) > 0.97
    assert link_similar_vectors(docs.limit(0)).count() == 0


def test_searches_visit_as_many_cells_as_the_recall_needs():
    rng = np.random.default_rng(1)
    index = fit_index(rng.normal(size=(3000, 16)), 1 << 22, min_cosine=0.5, recall=0.98)
    asked = unit(rng.normal(size=(500, 16)))
    noise = rng.normal(size=asked.shape)
    noise = unit(noise - (noise * asked).sum(axis=1, keepdims=True) * asked)
    cosine = rng.uniform(0.5, 1, (500, 1))
    home = index.home(asked * cosine + noise * np.sqrt(1 - cosine**2))
    assert (index.nearest(asked, index.visits) == home[:, None]).any(axis=1).mean() > 0.96


def test_vectors_link_within_their_length(spark):
    rows = [(i, [1.0, i % 3, 0.0]) for i in range(9)] + [(20, [1.0, 2.0]), (21, [2.0, 4.0]), (22, [-1.0, 2.0]), (30, [3.0]), (31, [5.0]), (32, [-5.0])]
    docs = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_similar_vectors(docs, 0.99).collect()}
    assert found == {**{i: (2, i % 3) for i in range(9)}, 20: (1, 20), 21: (1, 20), 22: (0, 22), 30: (1, 30), 31: (1, 30), 32: (0, 32)}
