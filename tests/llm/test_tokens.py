"""Tokenization, counts and packing against the tokenizers library, on invented texts with odd characters."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm import vocabulary as vocabulary_module
from riskloom.llm.bpe_codec import decode_ids, encode_texts
from riskloom.llm.packing import pack_documents
from riskloom.llm.token_counts import PrefixCounter, count_tokens
from riskloom.llm.vocabulary import UnitCache, Vocabulary, read_tokenizer, spaced

PARTS = ["'re", "'r", "'ve", "'", "s", " ", "  ", "\n", "\t", "\x85", "\xa0", "é", "ß", "漢字", "12", "!", "<|endoftext|>", "<|endof"]
PARTS += ["the", "tion", " Word", "́", "😀", "\x1c", "　", "aaaa", "----", " ΟΔΟΣ", "İ", "x" * 300]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [None, "", " ", "a"] + ["".join(rng.choices(PARTS, k=rng.randrange(1, 12))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, ids string")


def library(name):
    return Tokenizer.from_str(read_tokenizer(name))


def test_round_trip_matches_the_library(docs, texts):
    own = library("byte_bpe_50k.json")
    for row in decode_ids(encode_texts(docs)).collect():
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == own.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_counts_of_all_prefixes(texts):
    own, vocabulary = library("byte_bpe_50k.json"), Vocabulary(read_tokenizer("byte_bpe_50k.json"))
    counter = PrefixCounter(vocabulary)
    for text in texts[1:120]:
        found, base = [], 0
        for unit in vocabulary.units(text):
            counts = counter.unit(unit)
            found += [base + n for n in counts]
            base += counts[-1]
        want = [len(own.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        # No prefix may end inside the string of a special token.
        assert len(found) == len(want) and all(a == b or a > 1 << 29 for a, b in zip(found, want, strict=True))


def test_plain_words_counted_together():
    """Made-up words, counted in one batch, against the library's count of every prefix."""
    own, vocabulary = library("byte_bpe_50k.json"), Vocabulary(read_tokenizer("byte_bpe_50k.json"))
    rng = random.Random(2)
    words = ["".join(rng.choices(["th", "e", "é", "Zu", "tion", "aa", "漢"], k=rng.randrange(1, 9))) + rng.choice(["", ".", "$$$"]) for _ in range(300)]
    units = [*words, *("\n" + w for w in words[:50]), ("first",), "x1y", "w" * 90, ("\n\n",)]
    values, lengths = PrefixCounter(vocabulary).units(units)
    want = []
    for unit in units:
        text = spaced(unit)
        want.append([len(own.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))])
    assert lengths.tolist() == list(map(len, want))
    assert values.tolist() == [n for counts in want for n in counts]


def test_a_full_cache_keeps_what_is_used(monkeypatch):
    monkeypatch.setattr(vocabulary_module, "CACHED_UNITS", 20)
    encoded = []

    def encode(units):
        encoded.extend(units)
        return np.array([len(u) for u in units for _ in u]), np.array([len(u) for u in units])

    cache = UnitCache(encode, np.int64)
    for i in range(50):
        units = ["often", "x" * (i + 1), "often"]
        rows = cache.rows(units, 3)
        assert cache.values.take(rows).tolist() == [5] * 5 + [i + 1] * (i + 1) + [5] * 5
    assert encoded.count("often") == 1


def test_longest_prefix_within_a_budget(docs, texts):
    own = library("byte_bpe_50k.json")
    for row in count_tokens(docs, limit=6).collect():
        text = texts[row.doc_id] or ""
        size = len(own.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), size, size > 6)
        if "<|endof" not in text:
            fits = [i for i in range(len(text) + 1) if len(own.encode(text[:i], add_special_tokens=False).ids) <= 6]
            assert row.fitting_chars == fits[-1]


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packing_loses_nothing(docs, texts, capacity):
    own = library("word_bpe_49k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, capacity).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
        assert row.length > 0 and len(row.ids) == 4 * row.length
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        rows = sorted(pieces[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == ids
        assert all(r.doc_tokens == len(ids) for r in rows)
    for rows in sequences.values():
        ends = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == ends
            ends += row.length
        assert ends <= capacity and ends & (ends - 1) == 0


def test_packed_query_reports_checksums(spark, small_dir):
    packed = queries.packed_sequences(spark, small_dir)
    own = library("word_bpe_49k.json")
    first = packed.where("start = 0 AND length = doc_tokens").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where(f"doc_id = {first.doc_id}").first().text
    ids = own.encode(text, add_special_tokens=False).ids + [1]
    assert first.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert [f(empty).count() for f in (count_tokens, encode_texts, pack_documents)] == [0, 0, 0]
