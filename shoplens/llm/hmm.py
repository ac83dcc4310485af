"""Text probability under a hidden Markov language model.

Tokens are a text's words (A-Z in lower case) and one end mark. A chain of
hidden states, which settles on things like the language and the manner of a
text, produces a class for every token; the class then gives the word by its
share of the class's count in the training texts. Frequent words are classes of
their own and all others share classes by hash, so the chain stays small while
the vocabulary grows with the corpus.

Training is the Baum-Welch algorithm: tasks run the forward and backward passes
over their texts and only the summed counts come together. Scores use the scaled
forward recursion, which is exact for texts of any length. A plain unigram model
over the same counts is scored beside it for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import mix, text_of, text_slices
from shoplens.session import work_path

STATES = 8
OWN_CLASSES = 2048  # the end mark and the most frequent words
SHARED_CLASSES = 2048
CLASSES = OWN_CLASSES + SHARED_CLASSES
SLOTS = 1 << 20  # of the table of frequent words that every task holds
SMOOTH = 0.1
SEGMENT_TOKENS = 256  # training sees long texts as runs of so many tokens
FOLDS = 64
# Folds of the training texts that each round learns from: the first few over and over, then twice as many each time.
ROUNDS = [range(0, 1)] * 10 + [range(1, 2), range(2, 4), range(4, 8), range(8, 16), range(16, 32), range(32, 64)]
MEMORY = 0.5  # weight of the earlier rounds' counts

END = np.uint64(0)


class Vocabulary(NamedTuple):
    """Counts of the training texts.

    ``path`` has the table (word, n) of all words; ``tokens`` and ``types`` are
    their total and number. ``keys``, ``counts`` and ``classes`` form the table
    of frequent words by slot; ``class_size`` is the smoothed count per class.
    """

    path: str
    tokens: int
    types: int
    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_size: np.ndarray


class Chain(NamedTuple):
    """Probabilities of the first state, of the next state (rows: from), and of a class by state (rows: class)."""

    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the tokens of some rows, where each row's tokens begin, and the first row."""
    for texts in text_slices(column):
        words, bounds = texts.lower().words()
        yield texts.first, np.insert(words | np.uint64(1), bounds[1:], END), bounds + np.arange(len(bounds))


def count_words(docs: DataFrame, text_col: str = "text") -> Vocabulary:
    """Count every token of ``docs`` and keep the counts as a table in the session's shared folder."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in _tokens(batch.column(0)):
                words, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    spark = docs.sparkSession
    path = work_path(spark, "word-counts")
    docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    table = spark.read.parquet(path)

    # One row per shared class: its words' total and number.
    shared = F.pmod(F.shiftrightunsigned("word", 1), F.lit(SHARED_CLASSES)).alias("shared")
    classes = table.groupBy(shared).agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    size = np.full(CLASSES, SMOOTH)
    size[OWN_CLASSES + classes["shared"].to_numpy(int)] += classes["n"] + SMOOTH * classes["types"]

    # The least count (as a power of 2, in quarters) that no more than half as many words as slots reach.
    level = F.floor(4 * F.log2("n"))
    levels = table.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    fitting = levels["level"][levels["count"].cumsum() <= SLOTS // 2]
    is_frequent = (F.col("word") == int(END)) | (level >= (int(fitting.min()) if len(fitting) else 1 << 30))
    frequent = table.where(is_frequent).toPandas()
    order = np.lexsort([frequent["word"], -frequent["n"], frequent["word"] != int(END)])  # the end mark, then by count
    words, n = frequent["word"].to_numpy()[order].view(np.uint64), frequent["n"].to_numpy(float)[order]
    _, first = np.unique(_slots(words), return_index=True)  # of words that share a slot the first has it
    first.sort()
    words, n = words[first], n[first]

    class_of = _shared_class(words)
    own = min(len(words), OWN_CLASSES)
    np.subtract.at(size, class_of[:own], n[:own] + SMOOTH)
    class_of[:own] = np.arange(own)
    size[:own] = n[:own] + SMOOTH
    keys, counts, slot_class = np.full(SLOTS, ~END), np.zeros(SLOTS), np.zeros(SLOTS, np.int16)
    at = _slots(words)
    keys[at], counts[at], slot_class[at] = words, n, class_of
    return Vocabulary(path, int(classes["n"].sum()), int(classes["types"].sum()), keys, counts, slot_class, size)


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(20)).astype(np.int64) % SLOTS


def _shared_class(words: np.ndarray) -> np.ndarray:
    return OWN_CLASSES + ((words >> np.uint64(1)) % np.uint64(SHARED_CLASSES)).astype(np.int64)


def _look_up(tokens: np.ndarray, keys: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot and class of every token, and whether the slot is its own."""
    slots = _slots(tokens)
    frequent = keys[slots] == tokens
    return slots, np.where(frequent, classes[slots], _shared_class(tokens)), frequent


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many of them have a first, second, ... token."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")


def forward(chain: Chain, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each sequence ``classes[start:start + length]``."""
    order, active = _steps(lengths)
    starts, total = starts[order], np.zeros(len(order))
    state = np.repeat(chain.first[None], len(order), axis=0)
    for t, n in enumerate(active):
        state = (state[:n] @ chain.step if t else state[:n]) * chain.emit[classes[starts[:n] + t]]
        scale = state.sum(axis=1)
        total[:n] += np.log(scale)
        state /= scale[:, None]
    result = np.zeros(len(order))
    result[order] = total
    return result


def expected_counts(chain: Chain, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Chain:
    """How often the sequences are expected to start in, move between and emit from the states."""
    order, active = _steps(lengths)
    starts = starts[order]
    seen = [classes[starts[:n] + t] for t, n in enumerate(active)]
    states, scales = [], []
    for t, n in enumerate(active):
        state = (states[-1][:n] @ chain.step if t else np.repeat(chain.first[None], n, axis=0)) * chain.emit[seen[t]]
        scales.append(state.sum(axis=1, keepdims=True))
        states.append(state / scales[-1])
    first, step, shares = np.zeros(STATES), np.zeros((STATES, STATES)), []
    later = np.ones((0, STATES))
    for t in range(len(active) - 1, -1, -1):
        ahead = np.ones((active[t], STATES))  # the probability of what follows, by state
        if len(later):
            ahead[: len(later)] = later @ chain.step.T
            step += states[t][: len(later)].T @ later
        share = states[t] * ahead
        shares.append(share)
        later = chain.emit[seen[t]] * ahead / scales[t]
    if len(active):
        first = shares[-1].sum(axis=0)
    flat, shares = np.concatenate([*seen[::-1], np.zeros(0, np.int64)]), np.concatenate([*shares, np.zeros((0, STATES))])
    emit = np.stack([np.bincount(flat, shares[:, s], minlength=CLASSES) for s in range(STATES)], axis=1)
    return Chain(first, step * chain.step, emit)


def _estimate(counts: Chain, class_size: np.ndarray) -> Chain:
    """Probabilities from counts; every class keeps a little of its overall share in every state."""
    emit = counts.emit + 10 * (class_size / class_size.sum())[:, None]
    step, first = counts.step + 0.1, counts.first + 0.1
    return Chain(first / first.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def train(docs: DataFrame, vocabulary: Vocabulary, key_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Baum-Welch over all of ``docs``: after a start on a small share, each round learns from new texts."""
    spark = docs.sparkSession
    draw = np.random.default_rng(0)
    emit = (vocabulary.class_size / vocabulary.class_size.sum())[:, None] * draw.uniform(0.5, 1.5, (CLASSES, STATES))
    chain = Chain(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / STATES) + 0.98 * np.eye(STATES), emit / emit.sum(axis=0))
    table = spark.sparkContext.broadcast((vocabulary.keys, vocabulary.classes))
    fold = F.pmod(F.xxhash64(key_col, F.lit("fold")), F.lit(FOLDS))
    total = Chain(0.0, 0.0, 0.0)
    for folds in ROUNDS:
        now = tuple(chain)

        def count(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            sums = [0.0, 0.0, 0.0]
            for batch in batches:
                for _, tokens, bounds in _tokens(batch.column(0)):
                    _, classes, _ = _look_up(tokens, *table.value)
                    starts = np.concatenate([np.arange(a, b, SEGMENT_TOKENS) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
                    lengths = np.diff(np.append(starts, len(tokens)))
                    sums = [a + b for a, b in zip(sums, expected_counts(Chain(*now), classes, starts, lengths), strict=True)]
            flat = np.concatenate([np.ravel(s) for s in sums])
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(flat[at])], ["at", "n"])

        part = docs.where(fold.between(folds.start, folds.stop - 1)).select(text_col)
        found = part.mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()  # one row per parameter
        flat = np.zeros(STATES + STATES**2 + CLASSES * STATES)
        flat[found["at"]] = found["n"]
        new = flat[:STATES], flat[STATES : STATES + STATES**2].reshape(STATES, STATES), flat[STATES + STATES**2 :].reshape(CLASSES, STATES)
        total = Chain(*(MEMORY * a + b for a, b in zip(total, new, strict=True)))
        chain = _estimate(total, vocabulary.class_size)
    return chain


def score(docs: DataFrame, vocabulary: Vocabulary, chain: Chain, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every row of ``docs``.

    Returns ``key_col``, ``n_tokens``, ``n_known`` (tokens that training saw),
    ``train_tokens``, ``base_score`` (the unigram model) and ``score`` (the
    chain). A NULL text reads as '', which is just the end mark. Repeated rows
    stay; other columns are left out.

    Frequent words are looked up within the task. The rest, each once a text,
    meet their counts in a join by word and are summed by row.
    """
    spark = docs.sparkSession
    size, base_size = vocabulary.class_size, vocabulary.tokens + SMOOTH * (vocabulary.types + 1)
    shared = spark.sparkContext.broadcast((vocabulary.keys, vocabulary.counts, vocabulary.classes, np.log10(size), tuple(chain)))
    key_type = docs.schema[key_col].dataType.simpleString()

    def table(batch, at, words, times, n_tokens=0, known=0, inside=0.0, chained=0.0) -> pa.RecordBatch:
        filled = lambda value, kind: pa.array(np.broadcast_to(value, len(at)).astype(kind))
        columns = [filled(times, "i4"), filled(n_tokens, "i8"), filled(known, "i8"), filled(inside, "f8"), filled(chained, "f8")]
        chosen = [batch[name].take(pa.array(at)) for name in ("key", "row")]
        return pa.RecordBatch.from_arrays(
            [*chosen, pa.array(words.view(np.int64)), *columns], ["key", "row", "word", "n", "n_tokens", "known", "inside", "chained"]
        )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, slot_classes, log_size, model = shared.value
        log_counts = np.log10(counts + SMOOTH)
        model = Chain(*(np.asarray(part, np.float32) for part in model))
        for batch in batches:
            parts = []
            for first, tokens, bounds in _tokens(batch["text"]):
                slots, classes, frequent = _look_up(tokens, keys, slot_classes)
                text = text_of(bounds)
                inside = np.where(frequent, log_counts[slots], 0.0)
                rare = np.flatnonzero(~frequent)
                own = mix(tokens[rare] + mix(text[rare].astype(np.uint64)))
                _, at, times = np.unique(own, return_index=True, return_counts=True)
                sums = (np.bincount(text, values, len(bounds) - 1) for values in (frequent, inside, log_size[classes]))
                parts.append((classes.astype(np.int16), np.diff(bounds), *sums))
                yield table(batch, first + text[rare[at]], tokens[rare[at]], times)
            classes, lengths, known, inside, class_sizes = (np.concatenate(p) for p in zip(*parts, strict=True))
            chained = forward(model, classes, np.cumsum(lengths) - lengths, lengths) / np.log(10)
            every = np.arange(len(batch))
            nowhere = mix(every.astype(np.uint64) + np.uint64(1)) & ~np.uint64(1)  # spread out, and equal to no word
            yield table(batch, every, nowhere, 0 * every, lengths, known, inside, chained - class_sizes)

    # Two kinds of rows: one per text with its sums, and one per text and rare word.
    rows = docs.select(F.col(key_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = rows.withColumn("row", F.hash("text")).mapInArrow(
        measure, f"key {key_type}, row int, word long, n int, n_tokens long, known long, inside double, chained double"
    )
    rare = F.col("n") * F.log10(F.coalesce("seen", F.lit(0)) + SMOOTH)
    summed = (
        measured.join(spark.read.parquet(vocabulary.path).withColumnRenamed("n", "seen"), "word", "left")
        .groupBy("key", "row")
        .agg(
            F.sum((F.col("n") == 0).cast("long")).alias("copies"),  # of the same row
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("known") + F.when(F.col("seen") > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("inside") + rare).alias("words"),
            F.sum("chained").alias("chained"),
        )
    )
    each = lambda name: F.col(name) / F.col("copies")
    return summed.select(
        F.col("key").alias(key_col),
        each("n_tokens").cast("long").alias("n_tokens"),
        each("n_known").cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (each("words") - each("n_tokens") * math.log10(base_size)).alias("base_score"),
        (each("words") + each("chained")).alias("score"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
