"""Rows chosen by key: bounded samples for fitting classifiers, and documents listed in another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import saved

GRAIN = 1 << 30
SENT_KEYS = 1_000_000  # keys, up to which they are sent to the documents; beyond it the documents move


def bounded_sample(labels: DataFrame, key_col: str, class_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows with a key and a class, or all where there are no more.

    Rows are chosen by a hash of the key, so the same ones come back however the
    table is partitioned, and classes keep their shares. Repeated rows count
    once. The result is small enough to broadcast.
    """
    known = labels.select(key_col, class_col).dropna().dropDuplicates([key_col])
    share = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64(key_col, F.lit("sample")), F.lit(GRAIN)) < int(GRAIN * share))


def listed(docs: DataFrame, keys: DataFrame, key_col: str = "doc_id", how: str = "left_semi") -> DataFrame:
    """The documents whose key is in ``keys``; with ``how="left_anti"``, all others.

    Texts are much larger than keys, so up to ``SENT_KEYS`` keys go to the tasks that
    read the texts. Where there are more, texts and keys meet in a shuffle. That
    result is saved, as the texts may be read more than once.
    """
    keys = saved(keys.select(key_col).dropna().distinct(), "keys")
    if keys.count() <= SENT_KEYS:
        return docs.join(F.broadcast(keys), key_col, how)
    return saved(docs.join(keys, key_col, how), "listed")
