"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_path


SPREAD = 64  # parts in which the neighbours of a node are dealt to tasks


def saved(table: DataFrame, name: str) -> DataFrame:
    """The table written to the session's shared folder and read again, which ends its lineage."""
    spark = table.sparkSession
    path = work_path(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes. Each node first hands its larger
    neighbours, then its smaller ones, to the least node it knows, so every
    component shrinks to a star within a few rounds, also where it is a long
    chain. Both steps are a minimum by node and a join; no component or
    neighbourhood is gathered in one place: a node with very many neighbours has them
    dealt over ``SPREAD`` tasks, in the minimum and in the join.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("least", F.col("a")).alias("b"))

        smaller = _with_least(larger)
        edges = smaller.select(F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"))
        edges = saved(edges.distinct(), "links")

        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _with_least(pairs: DataFrame) -> DataFrame:
    """Add ``least``, the least ``b`` that goes with ``a``, to all pairs."""
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int"))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("least"))
    least = parts.groupBy("a").agg(F.min("least").alias("least"), F.collect_set("part").alias("parts"))
    return dealt.join(least.select("a", "least", F.explode("parts").alias("part")), ["a", "part"]).select("a", "b", "least")
