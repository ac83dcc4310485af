"""Gapless positions within groups, computed without funnelling a group into one task.

``number_by_time`` is for rows in time order: each group is cut into slices of
time, and a row's position is the size of the earlier slices plus its place in
its own. ``number_within`` takes any order, or no groups at all, at the price of
a written copy of the rows.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a single hot key (a monitoring account, a runaway session) serialises the
whole job. Here the rows are instead range-partitioned on the full sort key, so
a hot key is spread over many partitions. Each row's position is then

    rows of its key in earlier partitions + its offset inside its partition run

The per-partition run sizes form a table of at most (partitions x keys-per-
partition) rows, whose running sum per key spans at most ``partitions`` rows.
Partition and row ids are only stable within one computation, and the
numbering reads them twice (once for the run sizes, once for the rows), so the
tagged rows are materialised once with a reliable checkpoint in the shared
folder (``spark.checkpoint.dir``). Both reads then see the same ids, and a lost
executor is recovered from the checkpoint rather than by recomputing ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir

_PART = "_range_part"
_ROW = "_range_row"
_FIRST = "_run_first"
_SIZE = "_run_size"
_BEFORE = "_run_before"


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    start: int = 0,
    partitions: int | None = None,
    group_min: str | None = None,
) -> DataFrame:
    """Add ``name``: position of each row inside its ``keys`` group in ``order``.

    ``keys`` may be empty for one global numbering. NULL keys form one group.
    Positions start at ``start`` and have no gaps; rows tied on every ``order``
    column take consecutive positions in an unspecified order. With
    ``group_min`` the least value of that column in the row's group is added as
    ``<group_min>_group_min``, taken from the small run table instead of a
    second aggregation over all rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    columns = df.columns

    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    shared_dir(spark)
    # Persist first so that writing the checkpoint does not sort the rows again.
    staged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = staged.checkpoint(eager=True)
    staged.unpersist()
    extra = [F.min(group_min).alias("_run_min")] if group_min else []
    runs = tagged.groupBy(_PART, *keys).agg(
        F.min(_ROW).alias(_FIRST), F.count(F.lit(1)).alias(_SIZE), *extra
    )
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn(_BEFORE, F.coalesce(F.sum(_SIZE).over(earlier), F.lit(0)))
    min_name = f"{group_min}_group_min" if group_min else None
    if group_min:
        runs = runs.withColumn(min_name, F.min("_run_min").over(Window.partitionBy(*keys)))

    runs = runs.select(
        F.col(_PART).alias("_r" + _PART),
        *[F.col(k).alias("_r_" + k) for k in keys],
        _FIRST,
        _BEFORE,
        *([min_name] if group_min else []),
    )
    if not keys:
        # One run per partition: the table has exactly `n` rows.
        runs = F.broadcast(runs)
    cond = [tagged[_PART] == runs["_r" + _PART]] + [
        tagged[k].eqNullSafe(runs["_r_" + k]) for k in keys
    ]
    position = F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST) + F.lit(start)
    return tagged.join(runs, cond, "inner").select(
        *columns, position.alias(name), *([min_name] if group_min else [])
    )


def number_by_time(
    df: DataFrame,
    key: str,
    time: str,
    order: Sequence[Column],
    name: str,
    start: int = 0,
    slice_seconds: int = 3600,
    group_min: str | None = None,
) -> DataFrame:
    """Add ``name``: position of each row inside its non-NULL ``key`` in time order, NULL times last.

    ``order`` must begin with ``time``. Rows of a key are numbered per slice of
    ``slice_seconds``, so a key with very many rows is spread over tasks, and the
    sizes of its earlier slices are added from a table with one row per key and
    slice. ``group_min`` names an added column with the key's least ``time``.
    """
    after_all = F.lit((1 << 62)).cast("long")
    sliced = df.where(F.col(key).isNotNull()).withColumn(
        "_slice", F.coalesce(F.floor(F.unix_seconds(time) / slice_seconds), after_all)
    )
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min(time).alias("_least"))
    sizes = sizes.select(
        key, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.min("_least").over(whole).alias("_least")
    )
    position = F.col("_before") + F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order)) - 1 + start
    numbered = sliced.join(sizes, [key, "_slice"]).withColumn(name, position)
    return numbered.select(*df.columns, name, *([F.col("_least").alias(group_min)] if group_min else []))
