"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import step_flag
from shoplens.schemas import FUNNEL_STEPS, STEP_FLAGS


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per non-null order id; re-exported copies of an order are identical."""
    return orders.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop exact repeats of rows (all columns equal, NULLs equal).

    Equal rows are brought together before any are compared. As few are repeats, comparing within
    each part of the input first would drop hardly any, yet hold the whole part in memory.
    """
    return rows.repartition(*rows.columns).distinct()


def step_flags() -> list[Column]:
    """Per-group 0/1 flags: did some row reach each of the four funnel steps."""
    return [F.max(step_flag(step)).alias(flag) for step, flag in zip(FUNNEL_STEPS, STEP_FLAGS)]


def purchase_flag() -> Column:
    """1 when some row of the group is an exact 'purchase' event, else 0."""
    return F.max(step_flag("purchase"))


def single_row(parts: dict[str, DataFrame], columns: list[Column]) -> DataFrame:
    """Combine several one-row-per-kind inputs into one output row without a join.

    Each input is tagged with its kind and the union is aggregated once; the
    ``columns`` refer to the tag column ``_kind`` to pick their input.
    """
    tagged = None
    for kind, frame in parts.items():
        frame = frame.withColumn("_kind", F.lit(kind))
        tagged = frame if tagged is None else tagged.unionByName(frame, allowMissingColumns=True)
    return tagged.agg(*columns)


def of_kind(kind: str, column: str) -> Column:
    """The value of ``column`` on rows of one kind in a ``single_row`` union, else NULL."""
    return F.when(F.col("_kind") == F.lit(kind), F.col(column))


def left_join_non_null(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Left outer equi-join where a NULL key never matches, without a NULL hot spot.

    Spark hashes every NULL key to the same shuffle partition, so a large NULL
    group would land in one task. The join therefore adds a salt to the key:
    0 on right rows and on left rows with complete keys, a hash of the whole
    row on left rows with a NULL key. Such rows spread over all
    partitions and still match nothing, and the left table is scanned once.
    """
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    salt = F.when(any_null, F.xxhash64(*[F.col(c) for c in left.columns])).otherwise(F.lit(0).cast("long"))
    salted_left = left.withColumn("_join_salt", salt)
    # Written as an expression, not a literal, so that the salt stays part of the
    # equi-join key (a literal would be folded into a filter and leave the NULL
    # keys on one partition); it is 0 on every right row that can match.
    salted_right = right.withColumn("_join_salt", F.when(any_null, F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    return salted_left.join(salted_right, [*keys, "_join_salt"], how).drop("_join_salt")


def per_session(events: DataFrame, text: list[str], flags: dict[str, Column]) -> DataFrame:
    """Per session: the greatest value of each ``text`` column and the max of each flag.

    Spark aggregates a string ``max`` by sorting, so the rows are first reduced
    by hashing to one row per (session, text values) with the flag maxima, and
    only that much smaller table is sorted for the string maxima. NULL session
    ids form one session.
    """
    if flags:
        reduced = events.groupBy("session_id", *text).agg(*[F.max(c).alias(n) for n, c in flags.items()])
    else:
        reduced = events.select("session_id", *text).distinct()
    return reduced.groupBy("session_id").agg(
        *[F.max(c).alias(c) for c in text], *[F.max(n).alias(n) for n in flags]
    )


def session_step_flags() -> dict[str, Column]:
    """The four funnel-step flags as (name, 0/1 column) pairs."""
    return {flag: step_flag(step) for step, flag in zip(FUNNEL_STEPS, STEP_FLAGS)}
