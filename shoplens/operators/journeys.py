"""How buyers get to a purchase: the marketing channels of their sessions, and the steps within sessions."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import ratio, step_flag, utc_date
from shoplens.operators.curate import repaired_source
from shoplens.schemas import EVENT_TYPES
from shoplens.session import shared_dir

ATTRIBUTION_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("last_touch_sales", T.LongType()),
    T.StructField("removal_effect", T.DoubleType()),
    T.StructField("credit", T.DoubleType()),
])


def session_channels(events: DataFrame) -> DataFrame:
    """Per session its ``user_id``, ``start``, ``channel`` and whether it holds a purchase (``sale``).

    The channel is the repaired traffic source of the earliest event that has one,
    'unknown' where none has. Sessions without a user or without any time are left out.
    """
    # One row per session, user and source first: what is left to sort for the string maxima is small.
    reduced = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id", repaired_source().alias("source"))
        .agg(F.min("event_ts").alias("first"), F.max(step_flag("purchase")).alias("sale"))
    )
    sourced = F.when(F.col("source").isNotNull() & F.col("first").isNotNull(), F.struct("first", "source"))
    return (
        reduced.groupBy("session_id")
        .agg(F.max("user_id").alias("user_id"), F.min("first").alias("start"), F.min(sourced)["source"].alias("source"), F.max("sale").alias("sale"))
        .where(F.col("user_id").isNotNull() & F.col("start").isNotNull())
        .select("session_id", "user_id", "start", F.coalesce("source", F.lit("unknown")).alias("channel"), (F.col("sale") == 1).alias("sale"))
    )


def channel_steps(sessions: DataFrame) -> DataFrame:
    """How often users go from one place to the next: ``source`` (NULL: a journey begins), ``target`` (NULL: it ends), ``sale`` and ``n``.

    A user's sessions in order of time form journeys that end with a sale or the
    user's last session. Each day's sessions are put in order apart from other days',
    and a day's last session is handed on to the user's next day, so an account with
    very many sessions is spread over tasks.
    """
    dated = sessions.withColumn("day", utc_date("start"))
    this = F.struct("start", "session_id", "channel", "sale")
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = (
        dated.groupBy("user_id", "day").agg(F.max(this).alias("_last"))
        .select("user_id", "day", F.lag("_last").over(by_day).alias("_earlier"), F.lead("day").over(by_day).isNull().alias("_final"))
    )
    order = Window.partitionBy("user_id", "day").orderBy("start", "session_id")
    placed = dated.join(days, ["user_id", "day"]).select(
        "channel",
        "sale",
        F.coalesce(F.lag(this).over(order), "_earlier").alias("before"),
        (F.col("_final") & F.lead("session_id").over(order).isNull()).alias("last"),
    )
    arrives = F.struct(F.when(~F.col("before.sale"), F.col("before.channel")).alias("source"), F.col("channel").alias("target"), F.lit(False).alias("sale"))
    leaves = F.when(F.col("sale") | F.col("last"), F.struct(F.col("channel").alias("source"), F.lit(None).cast("string").alias("target"), "sale"))
    steps = placed.select(F.explode(F.array_compact(F.array(arrives, leaves))).alias("s"))
    return steps.groupBy("s.source", "s.target", "s.sale").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(steps: list[tuple[str | None, str | None, bool, int]], channels: list[str]) -> np.ndarray:
    """By how much (0 to 1) the chance of a sale falls if a channel always led nowhere.

    The steps are those of a Markov chain from the start of a journey over channels to
    its end. With the expected visits to each place, the chance to ever meet a channel
    follows, and all sales after that are lost.
    """
    places = {None: 0} | {channel: i for i, channel in enumerate(channels, 1)}
    moves, sales = np.zeros((len(places), len(places))), np.zeros(len(places))
    leaving = np.zeros(len(places))
    for source, target, sale, n in steps:
        leaving[places[source]] += n
        if target is not None:
            moves[places[source], places[target]] += n
        elif sale:
            sales[places[source]] += n
    visits = np.linalg.inv(np.eye(len(places)) - moves / leaving[:, None])
    chance = visits @ (sales / leaving)
    return visits[0, 1:] / np.diag(visits)[1:] * chance[1:] / chance[0]


def channel_attribution(events: DataFrame) -> DataFrame:
    """Share all sales among the channels of the sessions before them, not just the last one.

    Each channel's ``credit`` is in proportion to its removal effect, and credits add up to
    all sales; both are NULL without any sale. Only counts by pair of channels
    leave the executors, which are few: channels are the shop's own labels.
    """
    sessions = session_channels(events)
    counts = sessions.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("sale").alias("sales")).orderBy("channel").collect()
    sales = sum(row.sales for row in counts)
    effects = credits = [None] * len(counts)
    if sales:
        steps = [tuple(row) for row in channel_steps(sessions).collect()]
        found = removal_effects(steps, [row.channel for row in counts])
        effects, credits = found.tolist(), (sales * found / found.sum()).tolist()
    rows = [(row.channel, row.sessions, row.sales, effect, credit) for row, effect, credit in zip(counts, effects, credits, strict=True)]
    return events.sparkSession.createDataFrame(rows, ATTRIBUTION_SCHEMA)


LETTERS = "abcde"  # one per event type, in funnel order


def _needed(path: str, longest: int) -> str:
    """The path without the steps that no pattern of up to ``longest`` steps needs.

    A step is needed if some short pattern, matched as early as possible, ends there.
    The shortest such pattern is one step longer than the shortest that ends
    at or after the previous step of the same type.
    """
    kept, shortest, before = [], [0], {}
    for step in path:
        length = 1 + min(shortest[before.get(step, 0) :])
        if length <= longest:
            kept.append(step)
            shortest.append(length)
            before[step] = len(kept)
    return "".join(kept)


def session_paths(events: DataFrame, min_share: float) -> DataFrame:
    """``path`` (a letter per step, in order of time) and ``n``, the sessions that have it.

    A pattern longer than all but ``min_share`` of the paths can't be frequent, so
    steps that only longer ones need are left out. That is done hour by hour, then for
    the whole session: a session that never ends comes down to a short path.
    Whole rows move once, to the task of their session and hour, which also drops the repeated ones.
    """
    letter = F.translate(F.array_position(F.array(*map(F.lit, EVENT_TYPES)), F.col("event_type")).cast("string"), "12345", LETTERS)
    rows = events.where(F.col("session_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("event_type").isin(*EVENT_TYPES))
    steps = (
        rows.withColumn("hour", F.date_trunc("hour", "event_ts"))
        .repartition("session_id", "hour")
        .distinct()
        .select("session_id", "hour", F.struct("event_ts", letter.alias("steps")).alias("part"))
    )
    # The length that so many of the sessions reach. Repeated rows can only make it longer, which leaves out fewer steps.
    lengths = rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    longest = lengths.agg(F.expr(f"percentile_disc({min_share}) WITHIN GROUP (ORDER BY n DESC)")).first()[0] or 0

    @F.arrow_udf("string")
    def shortened(paths: pa.Array) -> pa.Array:
        return pa.array([path if len(path) <= longest else _needed(path, longest) for path in paths.to_pylist()], pa.string())

    def joined(parts: DataFrame, *by: str) -> DataFrame:
        path = F.concat_ws("", F.transform(F.array_sort(F.collect_list("part")), lambda part: part["steps"]))
        return parts.groupBy(*by).agg(path.alias("path")).withColumn("path", shortened("path"))

    hours = joined(steps, "session_id", "hour").select("session_id", F.struct("hour", F.col("path").alias("steps")).alias("part"))
    return joined(hours, "session_id").groupBy("path").agg(F.count(F.lit(1)).alias("n"))


def frequent_session_paths(events: DataFrame, min_share: float = 0.05) -> DataFrame:
    """All sequences of steps that at least ``min_share`` of the sessions went through, other steps in between allowed.

    Patterns grow by one step at a time. Each has a table of what follows its earliest
    match, with equal remainders counted together, so a longer pattern is looked for
    only where the shorter one was found.
    """
    shared_dir(events.sparkSession)
    rest = session_paths(events, min_share).select(F.lit(None).cast("string").alias("pattern"), F.col("path").alias("rest"), "n").checkpoint()
    every = rest.agg(F.sum("n")).first()[0] or 0
    least = max(1, math.ceil(Fraction(str(min_share)) * every))
    steps = F.array(*[F.struct(F.lit(name).alias("step"), F.lit(letter).alias("letter")) for name, letter in zip(EVENT_TYPES, LETTERS, strict=True)])
    result = events.sparkSession.createDataFrame([], "pattern string, steps int, sessions long")
    for length in count(1):
        rest = (
            rest.select("*", F.inline(steps))
            .withColumn("at", F.expr("locate(letter, rest)"))
            .where("at > 0")
            .groupBy(F.concat_ws(" > ", "pattern", "step").alias("pattern"), F.expr("substring(rest, at + 1)").alias("rest"))
            .agg(F.sum("n").alias("n"))
            .withColumn("sessions", F.sum("n").over(Window.partitionBy("pattern")))
            .where(F.col("sessions") >= least)
            .checkpoint()
        )
        if rest.isEmpty():
            break
        result = result.unionAll(rest.select("pattern", F.lit(length), "sessions").distinct())
        rest = rest.drop("sessions")
    return result.withColumn("share", ratio("sessions", F.lit(every)))


# Reference SQL (DuckDB), over views named after the tables.
FREQUENT_SESSION_PATHS_SQL = """
WITH RECURSIVE types(name, letter) AS (VALUES ('page_view', 'a'), ('product_view', 'b'), ('add_to_cart', 'c'), ('checkout', 'd'), ('purchase', 'e')),
     e AS (SELECT DISTINCT * FROM shop_events WHERE session_id IS NOT NULL AND event_ts IS NOT NULL),
     s AS (SELECT session_id, string_agg(letter, '' ORDER BY event_ts, letter) AS path FROM e JOIN types ON event_type = name GROUP BY session_id),
     t AS (SELECT count(*) AS every FROM s),
     p AS (SELECT '' AS pattern, 0 AS steps, path AS rest, 0::BIGINT AS sessions FROM s
           UNION ALL
           SELECT * FROM (SELECT p.pattern || CASE WHEN p.steps = 0 THEN '' ELSE ' > ' END || name AS pattern, p.steps + 1 AS steps,
                                 substr(rest, instr(rest, letter) + 1) AS rest,
                                 count(*) OVER (PARTITION BY p.pattern, letter) AS sessions
                          FROM p, types WHERE instr(rest, letter) > 0) WHERE sessions * 20 >= (SELECT every FROM t))
SELECT pattern, steps, sessions, ((20000 * sessions + every) // (2 * every)) / 10000.0 AS share
FROM (SELECT DISTINCT pattern, steps, sessions FROM p WHERE steps > 0), t
"""
