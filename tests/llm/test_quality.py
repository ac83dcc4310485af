"""Quality rules and classifier against plain Python, and on texts that were not learned."""

from __future__ import annotations

import re
from collections import Counter

from shoplens.llm import quality_classifier, quality_rules
from tests.llm.conftest import ENGLISH, GERMAN, varied


def counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def labelled(spark, n: int = 240):
    """Good prose and symbol-ridden junk in turn; made up for the test."""
    texts = [varied((ENGLISH, GERMAN)[i % 3 == 0], i, 60) for i in range(n)]
    rows = [(i, t if i % 2 else " ".join(w.upper() + "!!*" for w in t.split()), i % 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_counts_equal_plain_python(spark, odd_docs):
    rules = quality_rules.fit(odd_docs, odd_docs)
    for row in quality_rules.judge(odd_docs, rules).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts(row.text or "")
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)


def test_rules_keep_what_reads_like_the_trusted_set(spark):
    docs = labelled(spark)
    trusted = quality_rules.trusted_texts(docs, docs.where("quality = 1 and doc_id < 120"))
    judged = quality_rules.judge(docs, quality_rules.fit(docs, trusted)).where("doc_id >= 120 and not base_failed").collect()
    assert judged and all(r.kept == (r.quality == 1) for r in judged)


def test_every_trusted_text_counts(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "if(id % 3000 = 7, 'żółw', 'fox') text")
    trusted = quality_rules.trusted_texts(docs, docs)
    assert trusted.count() == 30_000
    assert (quality_rules.ngram_counts(trusted) == quality_rules.ngram_counts(docs)).all()
    assert abs(quality_rules.fit(docs, trusted).threshold + quality_rules.MARGIN) < 1e-9


def test_rules_without_rows_or_trusted_texts(no_docs, odd_docs):
    rules = quality_rules.fit(odd_docs, no_docs)
    assert quality_rules.judge(no_docs, rules).collect() == []
    assert quality_rules.judge(odd_docs, rules).count() == odd_docs.count()


def test_classifier_on_held_out_texts(spark):
    docs = labelled(spark)
    weights = quality_classifier.fit(docs, docs.where("doc_id < 160").select("doc_id", "quality"))
    scored = docs.where("doc_id >= 160").withColumn("score", quality_classifier.score_of(docs, weights)).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in scored)


def test_classifier_scores_awkward_texts(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, None), (4, 1), (6, 0), (None, 1)], "doc_id long, quality int")
    weights = quality_classifier.fit(odd_docs, labels)
    scores = odd_docs.select(quality_classifier.score_of(odd_docs, weights).alias("s")).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.s <= 1 for r in scores)
    assert not quality_classifier.fit(no_docs, labels).any()
