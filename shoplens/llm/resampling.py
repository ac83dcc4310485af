"""Draw documents so that the sample resembles a target collection.

Features are runs of one to three consecutive words, hashed to buckets by the CRC-32
of their text. A bucket's gain compares how common it is in the target texts and
in the corpus, and a document's weight is the sum of its features' gains. Adding
random noise of the right kind to the weights and taking the highest draws without
replacement in proportion to them. The noise is a hash of the key, so that a
repeated run draws the same documents.

No feature's text is ever built. Each batch is scanned once, word by word, for the
CRC of everything up to each word's end. A CRC is linear over bits: that of a run is
the one at its end, less the one at its start moved on by the run's length, so
any run costs two lookups, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Texts, sums_by_text, text_slices
from shoplens.operators.numbering import number_within

LONGEST_RUN = 3
BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
UNIT = 1_000  # gains and noise are whole thousandths of a natural logarithm

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD_BYTES else 32 for b in range(256))


def _moved(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The CRCs after the shift that a 4 x 256 table (byte place, byte) holds."""
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def _shift_tables() -> np.ndarray:
    """Tables that move a CRC on by 0 to 255 bytes, then by 0 to 255 times 256 bytes, and so on (4 x 256 x 4 x 256)."""
    tables = np.zeros((4, 256, 4, 256), np.uint32)
    tables[:, 0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    one = tables[0, 0]
    for _ in range(8):  # a zero bit at a time
        one = (one >> 1) ^ np.where(one & 1, np.uint32(0xEDB88320), np.uint32(0))
    for place in range(4):
        for n in range(1, 256):
            tables[place, n] = _moved(tables[place, n - 1], one)
        one = _moved(tables[place, 255], one)
    return tables


_SHIFTS = _shift_tables()


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What is left of each prefix's CRC in that of a text longer by ``lengths`` bytes."""
    for place in range(4):
        digit = lengths >> (8 * place) & 255
        if place and not digit.any():
            continue
        at = digit << 10
        flat = _SHIFTS[place].ravel()
        crcs = flat[at + (crcs & 255)] ^ flat[at + 256 + (crcs >> 8 & 255)] ^ flat[at + 512 + (crcs >> 16 & 255)] ^ flat[at + 768 + (crcs >> 24)]
    return crcs


def run_buckets(texts: Texts, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For runs of 1, 2, ... ``longest`` words: the bucket of every run and where each text's runs begin; then words per text.

    Words are runs of letters and digits (A-Z count as a-z) and of characters beyond ASCII.
    """
    data, ends = texts.data.tobytes().translate(_NORMAL), texts.offsets.tolist()
    by_text = [data[a:b].split() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    words = [word for found in by_text for word in found]
    counts = np.array([len(found) for found in by_text], np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    # The words of all texts, each after a blank, make one long text: what lies before a run cancels out.
    up_to = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    end = np.cumsum(sizes + 1)
    start = end - sizes
    before = shift(up_to[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    runs = []
    for n in range(1, longest + 1):
        per_text = np.maximum(counts - n + 1, 0)
        run_bounds = np.concatenate([[0], np.cumsum(per_text)])
        first = np.arange(run_bounds[-1]) + np.repeat(bounds[:-1] - run_bounds[:-1], per_text)
        last = first + n - 1
        crcs = up_to[last + 1] ^ shift(before[first], end[last] - start[first])
        runs.append(((crcs % np.uint32(buckets)).astype(np.int64), run_bounds))
    return runs, counts


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                for found, _ in run_buckets(texts)[0]:
                    total += np.bincount(found, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    counted = docs.select(text_col).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow()  # at most BUCKETS rows
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more common each bucket is in the target than in the corpus, as a logarithm in thousandths."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(UNIT * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key_col``, ``n_words``, ``n_features`` and ``weight`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    key_type = docs.schema[key_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                runs, words = run_buckets(texts)
                features = sum(np.diff(bounds) for _, bounds in runs)
                weight = sum(sums_by_text(shared.value[found], bounds) for found, bounds in runs)
                keys = batch["key"].slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([keys, pa.array(words), pa.array(features), pa.array(weight)], ["key", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(measure, f"key {key_type}, n_words long, n_features long, weight long").withColumnRenamed("key", key_col)


def resample(
    docs: DataFrame,
    target: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``key_col``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the texts with at least ``least_words`` words, ``percent`` per cent (rounded
    down) are drawn: those with the highest scores, ranked from 1, ties to the smaller key.
    ``rank`` is NULL for all others. A NULL text reads as '' and has weight 0. Rows
    that repeat take part one by one, with equal scores; a NULL key is hashed as ''
    and comes after others in a tie. An empty ``target`` or ``docs`` is no error.
    Other columns are left out, so their names can't clash.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-UNIT * F.log(-F.log((draw.cast("double") + 0.5) / (1 << 32))))
    scored = weigh(docs, gain, key_col, text_col).withColumn("score", F.col("weight") + noise)
    # The rows that can't be drawn come last, so that one numbering serves all.
    usable = F.col("n_words") >= least_words
    ranked = number_within(scored, [], [usable.desc(), F.desc("score"), F.col(key_col).asc_nulls_last()], "rank", start=1)
    drawn = ranked.where(usable).count() * percent // 100
    return ranked.select(key_col, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
