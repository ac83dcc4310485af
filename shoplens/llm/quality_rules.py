"""Keep documents that read like a trusted set.

Two multinomials over hashed byte n-grams are counted: one over all documents,
one over trusted ones. A document's score is the log-likelihood ratio of its
n-grams between the two, divided by their number, so that long and short texts
compare. The threshold lies a little below what nearly all trusted documents reach;
whatever scores less goes, and nothing is drawn at random.

The scores come with plain counts (words, symbols, repeated lines and passages)
and a base rule on them that catches texts too short or too repetitive to use.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.samples import listed
from shoplens.llm.words import SEPARATOR, Texts, byte_ngrams, mix, ngrams, span_hashes, sums_by_text, text_of, text_slices

NGRAM_BYTES = 3
BUCKETS = 1 << 16
TRUSTED_LOSS = 0.005
RANK_ACCURACY = 100_000  # the threshold's rank among the trusted scores is right to one in so many
MARGIN = 0.02
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True


class Rules(NamedTuple):
    """``ratios``: log-likelihood ratio per bucket; ``threshold``: the least score to keep."""

    ratios: np.ndarray
    threshold: float


def ngram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each bucket of byte n-grams occurs in all texts (one number per bucket)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                total += np.bincount(byte_ngrams(texts, NGRAM_BYTES, BUCKETS)[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    counted = docs.select(text_col).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # at most BUCKETS rows
    total = np.zeros(BUCKETS)
    total[found["bucket"]] = found["n"]
    return total


def likelihood_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's probability in the trusted set and the corpus, both smoothed by the same prior."""
    prior = (corpus + 1) / (corpus.sum() + BUCKETS)
    p, q = ((counts + BUCKETS * prior) / (counts.sum() + BUCKETS) for counts in (trusted, corpus))
    return np.log(p / q)


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a text."""
    return mix(hashes + mix(text.astype(np.uint64)))


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, per text."""
    starts, ends, bounds = texts.spans(_NEWLINE)
    words, _, _ = texts.spans()
    worded = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    text = text_of(bounds)[worded]
    lines = span_hashes(texts.data, starts[worded], ends[worded])
    _, first = np.unique(_within(text, lines), return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words inside three-word windows that occur twice or more in their text, per text."""
    windows, run_bounds = ngrams(words, bounds, 3)
    text = text_of(run_bounds)
    own = _within(text, windows)
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice) + (bounds[:-1] - run_bounds[:-1])[text[twice]]
    inside = np.zeros(len(words) + 1, bool)
    for k in range(3):
        inside[at + k] = True
    return sums_by_text(inside[:-1].astype(np.int64), bounds)


def judge(docs: DataFrame, rules: Rules, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Add counts, ``base_failed``, ``kept`` and ``score`` to every row of ``docs``.

    ``base_failed`` tells that the text has under ``min_words`` words or that over
    half of them repeat earlier passages. ``kept`` is false for those and for
    scores below the threshold. A NULL text counts as '': no words, score 0.
    Repeated rows are judged alike; columns with the new names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shared = docs.sparkSession.sparkContext.broadcast(rules.ratios)

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in names)}, score: double>")
    def measure(column: pa.Array) -> pa.Array:
        parts = [[np.zeros(0, np.int64)] * len(names) + [np.zeros(0)]]
        for texts in text_slices(column):
            words, bounds = texts.words()
            grams, gram_bounds = byte_ngrams(texts, NGRAM_BYTES, BUCKETS)
            parts.append([
                np.diff(bounds),
                texts.count(~SEPARATOR[texts.data] & ((texts.data & 0xC0) != 0x80)),
                texts.count(_SYMBOL[texts.data]),
                _repeated_lines(texts),
                _repeated_words(words, bounds),
                sums_by_text(shared.value[grams], gram_bounds) / np.maximum(np.diff(gram_bounds), 1),
            ])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], [*names, "score"])

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        docs.withColumn("_measured", measure(F.coalesce(F.col(text_col), F.lit(""))))
        .withColumns({name: F.col(f"_measured.{name}") for name in [*names, "score"]})
        .drop("_measured")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= rules.threshold))
    )


def trusted_texts(docs: DataFrame, trusted: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """All documents whose key is in ``trusted``."""
    return listed(docs, trusted, key_col)


def fit(docs: DataFrame, trusted: DataFrame, text_col: str = "text") -> Rules:
    """Ratios from the whole corpus ``docs`` and all ``trusted`` texts, and the threshold from the latter.

    All but ``TRUSTED_LOSS`` of the trusted texts lie above the threshold by
    ``MARGIN``. Both are aggregates, so either table may be of any size. Without
    trusted texts, every score is 0 and passes.
    """
    ratios = likelihood_ratios(ngram_counts(trusted, text_col), ngram_counts(docs, text_col))
    scores = judge(trusted, Rules(ratios, 0.0), text_col)
    lowest = scores.agg(F.percentile_approx("score", TRUSTED_LOSS, RANK_ACCURACY)).first()[0]
    return Rules(ratios, 0.0 if lowest is None else lowest - MARGIN)
