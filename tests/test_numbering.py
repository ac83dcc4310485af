"""Range-partitioned numbering equals a per-group window, also with one hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.numbering import number_within


def test_hot_group_is_numbered_like_a_window(spark):
    # Made-up rows: key 'hot' holds most of them, key NULL a few, plus small groups and ties.
    base = spark.range(0, 20_000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot"))
        .when(F.col("id") % 10 == 7, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"),
        (F.col("id") % 997).alias("t"),
        F.col("id"),
    )
    order = [F.asc("t"), F.asc("id")]
    got = number_within(base, ["key"], order, "pos", start=0, partitions=7)
    want = base.withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy(*order)) - 1)
    assert got.count() == base.count()
    assert got.exceptAll(want).count() == 0


def test_global_numbering_is_gapless(spark):
    df = spark.range(0, 5_000).select((F.col("id") * 7919 % 5_000).alias("v"))
    got = number_within(df, [], [F.asc("v")], "n", start=1, partitions=5)
    rows = got.orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, 5_001))
    assert [r.v for r in rows] == sorted(r.v for r in rows)


def test_random_groups_and_partition_counts(spark):
    import random

    rng = random.Random(11)
    # Made-up rows: skewed keys, NULL keys, many ties on the order column.
    rows = [(rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 20), i) for i in range(3_000)]
    df = spark.createDataFrame(rows, "key string, t int, id long")
    want = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy("key").orderBy("t", "id"))
    )
    for partitions in (1, 3, 16):
        got = number_within(df, ["key"], [F.asc("t"), F.asc("id")], "pos", start=1, partitions=partitions)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, partitions
