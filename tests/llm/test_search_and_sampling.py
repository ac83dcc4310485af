"""Lexical search and importance resampling against plain versions of their definitions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shoplens.llm import resampling, search
from tests.llm.conftest import ENGLISH, GERMAN, ODD_TEXTS, varied

# Made up for the tests: two kinds of prose, exact copies, very short texts and awkward ones.
TEXTS = [varied(GERMAN if n % 3 else ENGLISH, n % 50, 5 + n % 40) for n in range(300)] + ["Fox, FOX; fox!", "naïve 7 Wörter"] + ODD_TEXTS
ITEMS = ["quick Brown fox, the fox", "springt über den Hund", "nothing of this exists", "", None, " ".join(f"w{n}" for n in range(90)) + " fox owls"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_by_definition(texts, items, top):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    docs = {i: Counter(term.findall(lowered(t))) for i, t in enumerate(texts)}
    docs = {i: tf for i, tf in docs.items() if tf}
    n, length = len(docs), sum(sum(tf.values()) for tf in docs.values())
    df = Counter(t for tf in docs.values() for t in tf)
    for item, text in enumerate(items):
        wanted, scores = term.findall(lowered(text)), []
        for doc, tf in docs.items():
            m = 100 - 25 + (25 * sum(tf.values()) * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in wanted if t in tf)
            scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score < 0)


@pytest.mark.parametrize("set_terms", [search.SET_TERMS, 30])
def test_search_equals_its_definition(spark, monkeypatch, set_terms):
    monkeypatch.setattr(search, "SET_TERMS", set_terms)
    monkeypatch.setattr(search, "CELLS", 500)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5)
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    found = search.rank_documents(docs, items, top=7)
    assert sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()) == sorted(best_by_definition(TEXTS, ITEMS, 7))


def test_search_with_nothing_to_find(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(None, "x"), (1, "x"), (1, "x")], "item_id string, text string")
    assert search.rank_documents(no_docs, items).count() == 0
    assert search.rank_documents(odd_docs, items.limit(0)).count() == 0
    found = search.rank_documents(odd_docs, items).collect()
    assert sorted((str(r.item_id), r.rank, r.doc_id) for r in found) == [("1", 1, 3), ("1", 2, 3), ("None", 1, 3), ("None", 2, 3)]


def test_groups_hold_the_same_terms_however_many_there_are():
    holds = np.random.default_rng(1).random((75, 200)) < 0.02
    first, group = search.groups_by_terms(holds)
    assert (holds[:, first][:, group] == holds).all()
    assert len(first) == len(np.unique(holds, axis=1).T)


def drawn_by_definition(texts, target):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        words = word.findall(lowered(text))
        return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    def counts(texts):
        return Counter(crc32(f.encode()) % 10000 for text in texts for f in features(text)[1])

    s, t = counts(texts), counts(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    rows, usable = {}, []
    for doc, text in enumerate(texts):
        n, found = features(text)
        buckets = [crc32(f.encode()) % 10000 for f in found]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc] = [doc, len(found), weight, score, None]
        if n >= 20:
            usable.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(usable)[: 5 * len(usable) // 100], 1):
        rows[doc][4] = rank
    return [tuple(row) for row in rows.values()]


def test_resampling_equals_its_definition(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5)
    target = spark.createDataFrame([(t,) for t in ITEMS], "text string")
    found = resampling.resample(docs, target)
    assert sorted(tuple(r) for r in found.collect()) == drawn_by_definition(TEXTS, ITEMS)


def test_resampling_of_repeated_rows_and_empty_tables(spark, odd_docs, no_docs):
    rows = resampling.resample(odd_docs, no_docs, least_words=0, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, odd_docs.count() + 1))
    assert len({r.score for r in rows if r.doc_id == 3}) == 1
    assert resampling.resample(no_docs, odd_docs).count() == 0


def test_a_crc_moves_on_by_any_length():
    start, rest = b"ab" * 5000, b"xyz" * 70_000
    moved = resampling.shift(np.array([crc32(start)], np.uint32), np.array([len(rest)]))
    assert moved[0] ^ crc32(rest) == crc32(start + rest)
