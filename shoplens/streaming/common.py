"""Stream sources and the batch-partitioned tables behind the running reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.schemas import EVENTS_SCHEMA, ORDERS_SCHEMA
from shoplens.session import use_utc
from shoplens.sources.tables import read_if_there

BATCH = "batch_id"


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` that match ``file_glob``.

    ``folder`` may also be a single Parquet file. Spark takes a plain path for the
    root of partition folders, which a file can't be, so it gets a pattern that
    matches this path only.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = folder.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", **kw) -> DataFrame:
    """Arriving event rows with the declared 11-column schema."""
    return table_stream(spark, folder, EVENTS_SCHEMA, file_glob, **kw)


def order_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", **kw) -> DataFrame:
    """Arriving order rows with the declared 11-column schema."""
    return table_stream(spark, folder, ORDERS_SCHEMA, file_glob, **kw)


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing a replayed batch's rows."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType, snapshot: str | None = None) -> DataFrame:
    """All batches written to ``path``, with their ``batch_id``.

    With a ``snapshot`` of ``compact_batches`` only later batches are read beside
    it: the id is a partition column, so the folders of older ones are skipped.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    rows = read_if_there(spark, path, full)
    if snapshot is None:
        return rows
    merged = spark.read.schema(full).parquet(snapshot)
    last = merged.agg(F.max(BATCH)).first()[0]
    return merged.unionByName(rows if last is None else rows.where(F.col(BATCH) > last))


def compact_batches(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame],
    snapshot: str,
    previous: str | None = None,
) -> None:
    """Write the merged rows of all batches so far to the new folder ``snapshot``.

    ``previous`` is the snapshot to build on, if any. Readers that pass the
    snapshot then meet one row per key and the few batches since, however long
    the stream has run.
    """
    rows = read_batches(spark, path, schema, previous)
    last = rows.agg(F.max(BATCH)).first()[0]
    merged = merge(rows.where(F.col(BATCH) <= last) if last is not None else rows)
    merged.select(*schema.names).withColumn(BATCH, F.lit(last).cast("long")).write.mode("errorifexists").parquet(snapshot)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has consumed all its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
