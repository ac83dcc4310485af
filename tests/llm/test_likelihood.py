"""The language model against plain counts and the textbook recursion."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import hmm
from tests.llm.conftest import ENGLISH, GERMAN, varied


def test_forward_sums_over_all_state_paths():
    draw = np.random.default_rng(2)
    emit = draw.random((5, hmm.STATES))
    chain = hmm.Chain(np.full(hmm.STATES, 1 / hmm.STATES), draw.dirichlet(np.ones(hmm.STATES), hmm.STATES), emit / emit.sum(axis=0))
    classes = np.array([1, 4, 0, 2])
    paths = itertools.product(range(hmm.STATES), repeat=3)
    want = sum(
        chain.first[p[0]] * math.prod(chain.emit[c, s] for c, s in zip(classes, p, strict=False)) * math.prod(chain.step[a, b] for a, b in itertools.pairwise(p))
        for p in paths
    )
    got = hmm.forward(chain, classes, np.array([0, 3]), np.array([3, 1]))
    assert got == pytest.approx([math.log(want), math.log(chain.first @ chain.emit[2])])


def test_expected_counts_cover_every_token():
    draw = np.random.default_rng(4)
    emit = draw.random((hmm.CLASSES, hmm.STATES))
    chain = hmm.Chain(np.full(hmm.STATES, 1 / hmm.STATES), draw.dirichlet(np.ones(hmm.STATES), hmm.STATES), emit / emit.sum(axis=0))
    classes, lengths = draw.integers(0, 50, 90), np.array([40, 1, 49])
    counts = hmm.expected_counts(chain, classes, np.array([0, 40, 41]), lengths)
    assert counts.emit.sum(axis=1)[:50] == pytest.approx(np.bincount(classes, minlength=50))
    assert counts.first.sum() == pytest.approx(3) and counts.step.sum() == pytest.approx(90 - 3)


def test_scores(spark, odd_docs):
    texts = [(i, varied(GERMAN if i % 3 == 0 else ENGLISH, i) + f" Only{i}") for i in range(100, 400)]
    docs = odd_docs.union(spark.createDataFrame(texts, odd_docs.schema))
    training = docs.where("doc_id is null or doc_id % 5 > 0")
    vocabulary = hmm.count_words(training)
    got = hmm.score(docs, vocabulary, hmm.train(training, vocabulary)).collect()
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(t for r in training.collect() for t in tokens(r.text))
    total, types = sum(counts.values()), len(counts)
    want = sorted(
        (str(r.doc_id), len(w), sum(t in counts for t in w), total, round(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (types + 1))) for t in w), 6))
        for r in docs.collect()
        for w in [tokens(r.text)]
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    held_out = [r for r in got if r.doc_id and r.doc_id >= 100 and r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_no_rows(no_docs):
    vocabulary = hmm.count_words(no_docs)
    assert hmm.score(no_docs, vocabulary, hmm.train(no_docs, vocabulary)).collect() == []
