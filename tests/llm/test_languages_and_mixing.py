"""Language identification on held-out texts, and mixing to given weights."""

from __future__ import annotations

import re

import numpy as np
import pytest

from shoplens.llm import language_id, mixing
from tests.llm.conftest import ENGLISH, GERMAN, varied


@pytest.fixture(scope="module")
def bilingual(spark):
    """Three English texts to one German; every tenth language is unknown. Made up for the test."""
    rows = [(i, varied(GERMAN if i % 4 == 0 else ENGLISH, i), None if i % 10 == 5 else "de" if i % 4 == 0 else "en") for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_texts_that_were_not_learned(bilingual):
    model = language_id.fit(bilingual.where("doc_id < 100"))
    got = language_id.predict(bilingual.where("doc_id >= 100"), model).collect()
    assert len(got) == 100 and all(r.lang_pred == ("de" if r.doc_id % 4 == 0 else "en") and 0 <= r.score <= 1 for r in got)


def test_texts_without_letters_have_no_language(spark, bilingual, odd_docs, no_docs):
    model = language_id.fit(bilingual)
    digits = spark.createDataFrame([(77, "12 34!"), (78, "\u2764\ufe0f 12")], "doc_id long, text string")
    got = language_id.predict(odd_docs.union(digits), model).collect()
    assert len(got) == odd_docs.count() + 2
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {0, 1, 2, 8, 77, 78}
    assert language_id.predict(no_docs, model).collect() == []
    unlearned = language_id.fit(no_docs)
    assert {(r.lang_pred, r.score) for r in language_id.predict(odd_docs, unlearned).collect()} == {("und", 0.0)}
    assert language_id.predict(no_docs, unlearned).collect() == []


def test_scores_equal_kernel_ridge_regression_in_plain_python(bilingual):
    """With every text a landmark, the scores follow from the kernel of all pairs of texts."""
    learned = [r for r in bilingual.where("doc_id < 60 and lang is not null").orderBy("doc_id").collect()]
    model = language_id.fit(bilingual.where("doc_id < 60"), rows=100, landmarks=100)

    def runs(text):
        data = re.sub(r"[^\w]+|[\d_]", " ", text.lower()).encode()
        return {data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}

    def kernel(a, b):
        return np.array([[len(x & y) / np.sqrt(len(x) * len(y)) for y in b] for x in a])

    known, new = [runs(r.text) for r in learned], [runs(r.text) for r in bilingual.where("doc_id >= 150").orderBy("doc_id").collect()]
    k, truth = kernel(known, known), np.array([[1.0 if r.lang == x else -1.0 for x in model.languages] for r in learned])
    weights = np.linalg.solve(k @ k + language_id.RIDGE * 100 * (k + 1e-3 * np.eye(len(k))), k @ truth)
    want = np.clip((kernel(new, known) @ weights).max(axis=1) / 2 + 0.5, 0, 1)
    got = [r.score for r in language_id.predict(bilingual.where("doc_id >= 150"), model).orderBy("doc_id").collect()]
    assert got == pytest.approx(want.tolist(), abs=0.02)


def totals(rows, use) -> dict[str, float]:
    sums = {name: sum(r.tokens * r.shares[name] * use(r) for r in rows) for name in ("de", "en")}
    return {name: n / sum(sums.values()) for name, n in sums.items()}


def test_expected_tokens_meet_the_weights(bilingual):
    rows = mixing.mix(bilingual, weights={"de": 0.5, "en": 0.5}).collect()
    assert len(rows) == 200
    assert totals(rows, lambda r: r.rate)["de"] == pytest.approx(0.5, abs=0.01)
    assert totals(rows, lambda r: r.copies)["de"] == pytest.approx(0.5, abs=0.05)
    assert all(r.rate >= 0 and r.rate - 1 < r.copies < r.rate + 1 for r in rows)


def test_an_unwanted_domain_goes_unless_no_document_may(bilingual):
    used = {r.doc_id: r.copies for r in mixing.mix(bilingual, weights={"en": 1.0}).collect()}
    assert {i for i, copies in used.items() if copies} == {i for i in range(200) if i % 4}
    assert all(r.copies >= 1 for r in mixing.mix(bilingual, weights={"en": 1.0}, least_rate=1.0).collect())


def test_rates_are_the_nearest_that_meet_the_weights(bilingual):
    """Without a limit in the way, they equal the least change of all rates that meets the targets."""
    rows = mixing.mix(bilingual, weights={"de": 0.4, "en": 0.6}).collect()
    tokens, shares = np.array([r.tokens for r in rows]), np.array([[r.shares["de"], r.shares["en"]] for r in rows])
    a = tokens[:, None] * shares
    now, weights = a.sum(axis=0), np.array([0.4, 0.6])
    targets = weights * (now / weights).max()
    want = 1 - shares @ np.linalg.solve(a.T @ shares, now - targets)
    assert [r.rate for r in rows] == pytest.approx(want.tolist(), abs=0.01)


def test_a_very_small_domain_meets_its_weight(spark, caplog):
    rows = [(i, varied(GERMAN if i % 100 == 0 else ENGLISH, i), "de" if i % 100 == 0 else "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    with caplog.at_level("INFO", "shoplens.llm.mixing"):
        assert totals(mixing.mix(docs, weights={"de": 0.5, "en": 0.5}).collect(), lambda r: r.rate)["de"] == pytest.approx(0.5, abs=0.01)
    assert [r.levelname for r in caplog.records] == ["INFO", "INFO"]
    caplog.clear()
    mixing.mix(docs, weights={"de": 1.0}, least_rate=1.0)
    assert "WARNING" in [r.levelname for r in caplog.records]


def test_a_text_in_two_languages_belongs_to_both(spark, bilingual):
    half = spark.createDataFrame([(1, f"{varied(ENGLISH, 1, 50)} {varied(GERMAN, 2, 50)}")], "doc_id long, text string")
    member = half.select(mixing.memberships(half, mixing.fit_domains(bilingual, "lang")).alias("m")).first().m
    assert member.tokens == 100 and member.shares == pytest.approx([0.5, 0.5], abs=0.05)


def test_awkward_texts_are_kept(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "'x' lang", "7 rate")
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(r.rate == 1 and r.copies == 1 for r in rows)
    assert mixing.mix(no_docs).collect() == []
    unknown = mixing.mix(odd_docs.selectExpr("*", "cast(null as string) lang")).collect()
    assert len(unknown) == docs.count() and all(r.rate == 1 and r.copies == 1 for r in unknown)
