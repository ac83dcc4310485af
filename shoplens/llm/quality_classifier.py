"""Quality scores from a logistic regression on hashed word n-grams.

A document becomes a sparse vector: the square roots of the shares of its words
and word pairs, hashed into a fixed number of buckets. A word said twice in a
row counts as one special pair whatever the word is, since stuttering text is
junk in any language. Weights are learned online with follow-the-regularised-
leader updates, whose step sizes adapt to how often a bucket was seen, and a
score is the sparse dot product with them, put through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.samples import bounded_sample
from shoplens.llm.words import Texts, ngrams, text_of, text_slices

BUCKETS = 1 << 18
TRAIN_ROWS = 8_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.0, 0.0
THRESHOLD = 0.3

_SAME_AGAIN = np.uint64(1)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of the vectors' entries, by text and bucket."""
    words, bounds = texts.words()
    pairs, pair_bounds = ngrams(words, bounds, 2)
    first = np.arange(len(pairs)) + np.repeat(bounds[:-1] - pair_bounds[:-1], np.diff(pair_bounds))
    pairs = np.where(words[first] == words[first + 1], _SAME_AGAIN, pairs) if len(pairs) else pairs
    buckets = (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)
    entries, times = np.unique(np.concatenate([text_of(bounds), text_of(pair_bounds)]) * BUCKETS + buckets, return_counts=True)
    text = entries // BUCKETS
    total = np.diff(bounds) + np.diff(pair_bounds)
    return text, entries % BUCKETS, np.sqrt(times / total[text])


def train(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights per bucket, the last one the bias, from (buckets, values, 0 or 1) of every training text."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at) -> np.ndarray:
        size = np.maximum(np.abs(z[at]) - L1, 0)
        return -np.sign(z[at]) * size / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    shuffle = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in shuffle.permutation(len(rows)):
            buckets, values, label = rows[row]
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(slice(None))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    class_col: str = "quality",
    rows: int = TRAIN_ROWS,
) -> np.ndarray:
    """Learn from about ``rows`` labelled documents at most (all, where there are fewer).

    ``class_col`` of ``labels`` is 0 or 1; NULLs are left out. Vectors are made
    where the texts are; those of the bounded sample meet in one task, which
    learns from them in a fixed order. No labelled text gives weights 0.
    """
    sample = F.broadcast(bounded_sample(labels, key_col, class_col, rows).select(F.col(key_col).alias("key"), F.col(class_col).alias("label")))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                text, buckets, values = features(texts)
                ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                rows = batch.slice(texts.first, len(texts)).drop_columns(["text"])
                for name, part in (("buckets", pa.array(buckets.astype(np.int32))), ("parts", pa.array(values.astype(np.float32)))):
                    rows = rows.append_column(name, pa.ListArray.from_arrays(pa.array(ends), part))
                yield rows

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for label, buckets, parts in zip(*(batch[name] for name in ("label", "buckets", "parts")), strict=True):
                rows.append((buckets.values.to_numpy(), parts.values.to_numpy(), label.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(train(rows))], ["weight"])

    key_type = docs.schema[key_col].dataType.simpleString()
    vectors_of_sample = (
        docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
        .join(sample, "key")
        .select("key", F.col("label").cast("int"), "text")
        .mapInArrow(vectors, f"key {key_type}, label int, buckets array<int>, parts array<float>")
    )
    learned = vectors_of_sample.repartition(1).sortWithinPartitions("key", F.hash("buckets")).mapInArrow(learn, "weight double")
    return learned.toPandas()["weight"].to_numpy()


def score_of(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> Column:
    """A text's score: 0 to 1, higher where class 1 is likelier.

    NULL and empty texts have no n-grams; their score is that of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def dot(column: pa.Array) -> pa.Array:
        w, scores = shared.value, [np.zeros(0)]
        for texts in text_slices(column):
            text, buckets, values = features(texts)
            scores.append(1 / (1 + np.exp(-np.bincount(text, w[buckets] * values, minlength=len(texts)) - w[-1])))
        return pa.array(np.concatenate(scores))

    return dot(F.coalesce(F.col(text_col), F.lit("")))
