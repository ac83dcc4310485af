"""Language identification with a string kernel.

Two texts are as alike as the runs of one to three bytes that occur in both:
the blended-spectrum presence kernel, |A and B| / sqrt(|A| |B|). Instead of
comparing with every training text, Nystroem's method compares with a few
landmarks. On those similarities one ridge regression per language tells it
from all others. A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import saved
from shoplens.llm.samples import bounded_sample
from shoplens.llm.words import Texts, byte_ngrams, text_of, text_slices

BUCKETS = 1 << 13
MAX_RUN_BYTES = 3
TRAIN_ROWS = 4_096
LANDMARKS = 256
RIDGE = 1e-3
UNKNOWN = "und"
ROWS_AT_ONCE = 256


class Model(NamedTuple):
    """``landmarks``: presence vectors as rows; ``weights``: one column per language."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: Texts) -> np.ndarray:
    """A unit vector per text: equal entries where a run of bytes occurs (by bucket), else 0."""
    found = np.zeros((len(texts), BUCKETS), np.float32)
    for n in range(1, MAX_RUN_BYTES + 1):
        buckets, bounds = byte_ngrams(texts, n, BUCKETS)
        found[text_of(bounds), buckets] = 1
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def _prepared(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """Lower-case letters and marks with one blank between words: digits and signs tell nothing of the language.

    A text without a letter becomes ''; marks alone, as emoji carry them, are none.
    """
    letters = F.when(F.col(text_col).rlike(r"\p{L}"), F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{M}]+", " "))
    return docs.select(*keep, F.coalesce(letters, F.lit("")).alias("text"))


def fit(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows: int = TRAIN_ROWS,
    landmarks: int = LANDMARKS,
) -> Model:
    """Learn from about ``rows`` of the rows with a known language (all, where there are fewer).

    The sample's similarities to the landmarks are computed in tasks and summed
    up to the normal equations there, so the driver solves a system as large as
    the number of landmarks. Texts without a letter teach nothing and are left
    out. Without any text to learn from, the model knows no language.
    """
    sample = bounded_sample(docs, key_col, lang_col, rows).select(F.col(key_col).alias("_key"), F.col(lang_col).alias("_lang"))
    chosen = docs.select(F.col(key_col).alias("_key"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_key")
    # The sample is read several times, so its texts are picked and cleaned once.
    labelled = saved(_prepared(chosen, "_text", F.col("_key"), F.col("_lang").alias("lang")).where("text <> ''"), "languages-sample")
    languages = tuple(sorted(r.lang for r in labelled.select("lang").distinct().collect()))
    if not languages:
        return Model((), np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0), np.float32))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, vectors in _vectors(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in vectors])], ["vector"])

    # Vectors of one size leave the tasks, not texts of any length.
    chosen_marks = labelled.orderBy(F.xxhash64("_key"), "_key").limit(landmarks).select("text").mapInArrow(present, "vector binary")
    marks = np.stack([np.frombuffer(row.vector, np.float32) for row in chosen_marks.collect()])

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.zeros((len(marks), len(marks))), np.zeros((len(marks), len(languages)))
        for batch in batches:
            truth = np.array([[1.0 if lang == x else -1.0 for x in languages] for lang in batch["lang"].to_pylist()])
            for at, vectors in _vectors(batch["text"]):
                likeness = (vectors @ marks.T).astype(np.float64)
                left += likeness.T @ likeness
                right += likeness.T @ truth[at : at + len(vectors)]
        yield pa.RecordBatch.from_arrays([pa.array([left.ravel()]), pa.array([right.ravel()])], ["left", "right"])

    sums = labelled.select("lang", "text").repartition(8).mapInArrow(equations, "left array<double>, right array<double>").toPandas()
    left, right = np.sum(sums["left"].tolist(), axis=0).reshape(len(marks), -1), np.sum(sums["right"].tolist(), axis=0).reshape(len(marks), -1)
    ridge = RIDGE * rows * (marks @ marks.T + 1e-3 * np.eye(len(marks)))
    return Model(languages, marks, np.linalg.solve(left + ridge, right).astype(np.float32))


def _vectors(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(column), ROWS_AT_ONCE):
        for texts in text_slices(column.slice(at, ROWS_AT_ONCE)):
            yield at + texts.first, presence(texts)


def predict(docs: DataFrame, model: Model, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key_col``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text
    where the model knows no language. Repeated rows
    get the same answer; other columns are left out. Equal scores give the
    language that comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    key_type = docs.schema[key_col].dataType.simpleString()

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, marks, weights = shared.value
        for batch in batches:
            for at, vectors in _vectors(batch["text"]):
                told = vectors @ marks.T @ weights if languages else np.full((len(vectors), 1), -1.0)
                best = told.argmax(axis=1)
                sure = np.clip((told[np.arange(len(told)), best] + 1) / 2, 0, 1).astype(np.float64)
                empty = np.array([not languages or text == "" for text in batch["text"].slice(at, len(told)).to_pylist()])
                names = [UNKNOWN if e else languages[b] for e, b in zip(empty, best, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(at, len(told)), pa.array(names), pa.array(np.where(empty, 0.0, sure))], ["key", "lang_pred", "score"]
                )

    rows = _prepared(docs, text_col, F.col(key_col).alias("key"))
    return rows.mapInArrow(classify, f"key {key_type}, lang_pred string, score double").withColumnRenamed("key", key_col)
