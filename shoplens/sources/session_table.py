"""A saved table of sessions with their orders that grows with every batch of new rows.

A run writes what its batch adds to the sessions that it touches, and nothing else: all
columns are sums, minima or maxima, so the parts merge into the whole. Rows sent
again must not count twice. Each run therefore also saves a short key of every row that
it counted, by day, and leaves out rows whose key an earlier run saved for that day. What
the sessions need of the row stands beside its key, so the run reads it from there.

Under ``root`` there are the folders ``changes`` (parts of sessions), ``events`` and
``orders`` (counted rows and their keys), all by run, and ``runs``. A run counts from the moment
that its line stands in ``runs``, which is written last. One that failed before leaves
files that nobody reads, and can be repeated. Only one run may write at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import money
from shoplens.operators.common import distinct_orders, distinct_rows
from shoplens.schemas import EVENT_COLUMNS, FUNNEL_STEPS
from shoplens.sources.tables import read_if_there

_RUNS = T.StructType([T.StructField("run", T.StringType()), T.StructField("run_no", T.LongType()), T.StructField("merges_earlier", T.BooleanType())])
_CHANGES = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("step_no", T.IntegerType()),
    T.StructField("orders", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
    T.StructField("run", T.StringType()),
])


def _keys_schema(day: str, key_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("row_key", key_type), T.StructField("run", T.StringType()), T.StructField(day, T.DateType())])


def _row_key(columns: tuple[str, ...]) -> Column:
    """128 bits that tell whole rows apart, NULLs included."""
    told = [*map(F.col, columns), *[F.col(c).isNull() for c in columns]]
    return F.struct(F.xxhash64(F.lit(1), *told).alias("a"), F.xxhash64(F.lit(2), *told).alias("b"))


def _new_rows(rows: DataFrame, key: Column, columns: list[str], day: str, path: str, run: str, runs: list[str]) -> DataFrame:
    """``columns`` of the distinct ``rows`` that no earlier run counted, as saved with their keys for ``run``."""
    spark = rows.sparkSession
    # Rows with equal keys are equal, so it does no harm to compare these columns too.
    keyed = distinct_rows(rows.select(key.alias("row_key"), *columns, day))
    schema = _keys_schema(day, keyed.schema["row_key"].dataType)
    # As literals, the batch's first and last day let Spark skip the folders of all others.
    low, high = rows.agg(F.min(day), F.max(day)).first()
    near = F.col(day).isNull() if low is None else F.col(day).isNull() | F.col(day).between(low, high)
    known = read_if_there(spark, path, schema).where(F.col("run").isin(runs) & near)
    new = keyed.join(known, "row_key", "left_anti").withColumn("run", F.lit(run))
    new.write.mode("append").partitionBy("run", day).parquet(path)
    return read_if_there(spark, path, new.schema).where((F.col("run") == run) & near).select(*columns)


def _merged(changes: DataFrame) -> DataFrame:
    return changes.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.max("step_no").alias("step_no"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def _runs(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """All finished runs, and those whose changes are to be read: the last that merged earlier ones, and all since."""
    done = read_if_there(spark, f"{root}/runs", _RUNS).orderBy("run_no").collect()  # one row a run
    merged = max((row.run_no for row in done if row.merges_earlier), default=0)
    return [row.run for row in done], [row.run for row in done if row.run_no >= merged]


def _finish(spark: SparkSession, root: str, changes: DataFrame, run: str, run_no: int, merges_earlier: bool) -> None:
    changes.withColumn("run", F.lit(run)).select(*_CHANGES.names).write.mode("append").partitionBy("run").parquet(f"{root}/changes")
    spark.createDataFrame([(run, run_no, merges_earlier)], _RUNS).coalesce(1).write.mode("append").parquet(f"{root}/runs")


def update_sessions(root: str, events: DataFrame, orders: DataFrame) -> None:
    """Add a batch of event and order rows to the table under ``root``.

    Batches may come in any order, overlap or be sent again. Event rows are the same if
    all their columns are, orders if their id is. Rows without a session are left out.
    """
    spark = events.sparkSession
    runs, _ = _runs(spark, root)
    run = uuid.uuid4().hex
    with_session = F.col("session_id").isNotNull()
    new_events = _new_rows(events.where(with_session), _row_key(EVENT_COLUMNS), ["session_id", "user_id", "event_ts", "event_type"], "event_date", f"{root}/events", run, runs)
    new_orders = _new_rows(distinct_orders(orders.where(with_session)), F.col("order_id"), ["session_id", "revenue"], "order_date", f"{root}/orders", run, runs)
    step = F.array_position(F.array(*map(F.lit, FUNNEL_STEPS)), F.col("event_type")).cast("int")
    parts = new_events.select(
        "session_id", "user_id", F.col("event_ts").alias("session_start"), F.col("event_ts").alias("session_end"), F.lit(1).cast("long").alias("events"), step.alias("step_no")
    ).unionByName(
        new_orders.select("session_id", F.lit(1).cast("long").alias("orders"), money("revenue").alias("revenue")), allowMissingColumns=True
    )
    _finish(spark, root, _merged(parts), run, len(runs) + 1, False)


def merge_runs(spark: SparkSession, root: str) -> None:
    """Save the sessions as one part, so that readers needn't merge those of all runs so far."""
    runs, current = _runs(spark, root)
    changes = read_if_there(spark, f"{root}/changes", _CHANGES).where(F.col("run").isin(current))
    _finish(spark, root, _merged(changes), uuid.uuid4().hex, len(runs) + 1, True)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per session of the events so far: its user, times, furthest funnel step, orders and revenue.

    Orders whose session has no events yet count once those come.
    """
    changes = read_if_there(spark, f"{root}/changes", _CHANGES).where(F.col("run").isin(_runs(spark, root)[1]))
    return _merged(changes).where("events > 0").select(
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        "events",
        F.when(F.col("step_no") > 0, F.element_at(F.array(*map(F.lit, FUNNEL_STEPS)), F.greatest("step_no", F.lit(1)))).alias("last_step"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.col("revenue").cast("double").alias("revenue_usd"),
    )


# Reference SQL (DuckDB) for the table once all rows have come, over views named after the tables.
UPDATE_SESSION_TABLE_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_events WHERE session_id IS NOT NULL),
     s AS (SELECT session_id, max(user_id) AS user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
                  max(CASE event_type WHEN 'product_view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'checkout' THEN 3 WHEN 'purchase' THEN 4 END) AS step
           FROM e GROUP BY session_id),
     o AS (SELECT session_id, count(*) AS orders, sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd
           FROM (SELECT DISTINCT order_id, session_id, revenue FROM shop_orders) GROUP BY session_id)
SELECT session_id, user_id, session_start, session_end, events, ['product_view', 'add_to_cart', 'checkout', 'purchase'][step] AS last_step,
       coalesce(orders, 0) AS orders, revenue_usd FROM s LEFT JOIN o USING (session_id)
"""
