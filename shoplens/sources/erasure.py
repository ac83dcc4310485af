"""Erasing users from the lake's tables.

The tables are catalog tables, partitioned by day. A day with rows to erase is written
anew without them, to a folder of its own, and the catalog is then pointed at that folder; all
other days stay untouched. Every day changes in one step, so readers find it whole at any time.
A run that fails can be repeated: days that it finished have nothing left to erase.

The former folders of such days no longer belong to a table, but still hold the erased
rows. Nothing is deleted here: ``replaced_folders`` lists what to delete from the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.lake import ID_COLUMNS, PARTITION_COLUMNS, TABLE_SCHEMAS, create_database
from shoplens.sources.tables import read_if_there

ID_STARTS = {"session_id": "s_", "event_id": "e_"}  # followed by the user's id and another _
REPORT_SCHEMA = "table_name string, day date, rows_erased bigint, rows_left bigint, folders array<string>"
FEW_USERS = 200_000  # so many ids take a few MB, which every executor can hold
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def declare_by_day(frames: dict[str, DataFrame], database: str, root: str) -> None:
    """Write events and orders below ``root``, one folder a day, as the tables of ``database``."""
    for table, rows in frames.items():
        day = PARTITION_COLUMNS[table]
        create_database(rows.sparkSession, database)
        spread = rows.repartitionByRange(F.asc_nulls_first(day), F.asc_nulls_first(ID_COLUMNS[table]))
        spread.write.partitionBy(day).option("path", f"{root}/{table}").saveAsTable(f"{database}.{table}")


def _named_in(column: str, parts: int) -> Column:
    """The user whom an id names, if users' ids have so many parts between underscores."""
    rest = F.substring(column, 3, 1 << 30)
    fits = F.col(column).startswith(ID_STARTS[column]) & (F.size(F.split(rest, "_")) > parts)
    return F.when(fits, F.substring_index(rest, "_", parts))


def _marked(rows: DataFrame, users: DataFrame, parts: list[int]) -> DataFrame:
    """Add ``erase``: whether the row belongs to one of the users.

    The users are joined once for each place that can name them.
    """
    named = [F.col("user_id"), *(_named_in(column, n) for column in ID_STARTS if column in rows.columns for n in parts)]
    kept = rows.columns
    for no, name in enumerate(named):
        found = users.select(F.col("user_id").alias(f"_user{no}"))
        rows = rows.withColumn(f"_named{no}", name).join(found, F.col(f"_named{no}") == F.col(f"_user{no}"), "left")
    return rows.select(*kept, reduce(Column.__or__, [F.col(f"_user{no}").isNotNull() for no in range(len(named))]).alias("erase"))


def _folder() -> Column:
    return F.regexp_replace("_metadata.file_path", "/[^/]*$", "")


def erase_users(database: str, users: DataFrame, root: str) -> DataFrame:
    """Erase the users in column ``user_id`` of ``users`` from the tables ``events`` and ``orders`` of ``database``.

    A row is a user's if it has that ``user_id``, or a session or event id made from it, as rows
    without a user do. Other rows stay as they are, repeated ones included. NULL and repeated users
    in the list change nothing. The list must not be read from the tables themselves.
    New files go below ``root``. Returns the rows erased and left for every day that a table had.
    """
    spark, run = users.sparkSession, f"{root}/{uuid.uuid4().hex}"
    users = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    sizes = users.groupBy(F.size(F.split("user_id", "_")).alias("n")).agg(F.count(F.lit(1)).alias("users")).collect()
    parts = [row.n for row in sizes]
    if sum(row.users for row in sizes) <= FEW_USERS:
        users = F.broadcast(users)  # the tables' rows then stay where they are
    for table in TABLE_SCHEMAS:
        _erase_from(spark, database, table, users, parts, run)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{run}/report").drop("folders")


def _erase_from(spark: SparkSession, database: str, table: str, users: DataFrame, parts: list[int], run: str) -> None:
    day, name = PARTITION_COLUMNS[table], f"{database}.{table}"
    marked = _marked(spark.table(name).withColumn("_folder", _folder()), users, parts)
    report = marked.groupBy(F.lit(table).alias("table_name"), F.col(day).alias("day")).agg(
        F.count_if("erase").alias("rows_erased"), F.count_if(~F.col("erase")).alias("rows_left"), F.collect_set("_folder").alias("folders")
    )
    report.write.mode("append").parquet(f"{run}/report")
    done = spark.read.schema(REPORT_SCHEMA).parquet(f"{run}/report").where((F.col("table_name") == table) & (F.col("rows_erased") > 0))
    days = {row.day: row.rows_left for row in done.collect()}  # one row a day
    if not days:
        return
    # Days as literals, so that Spark reads no other day's folder.
    touched = F.col(day).isin([d for d in days if d]) | (F.col(day).isNull() if None in days else F.lit(False))
    kept = _marked(spark.table(name).where(touched), users, parts).where(~F.col("erase")).drop("erase")
    kept.hint("rebalance", day).write.partitionBy(day).parquet(f"{run}/{table}")
    for date, left in days.items():
        _replace_day(spark, name, day, date, f"{run}/{table}" if left else None)
    spark.catalog.refreshTable(name)


def _replace_day(spark: SparkSession, name: str, column: str, date: dt.date | None, folder: str | None) -> None:
    """Point a table's day at its folder in ``folder``, or take a day without rows out of the table."""
    day = f"PARTITION ({column} = {f"DATE '{date}'" if date else 'NULL'})"
    if folder:
        spark.sql(f"ALTER TABLE {name} {day} SET LOCATION '{folder}/{column}={date or _NO_DAY}'")
    else:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {day}")


def replaced_folders(spark: SparkSession, database: str, root: str) -> DataFrame:
    """``folder`` of every day that runs below ``root`` replaced: no table reads it any more, so it can be deleted."""
    reports = read_if_there(spark, f"{root}/*/report", spark.createDataFrame([], REPORT_SCHEMA).schema)
    former = reports.where("rows_erased > 0").select(F.explode("folders").alias("folder")).distinct()
    used = reduce(DataFrame.unionAll, [spark.table(f"{database}.{table}").select(_folder().alias("folder")) for table in TABLE_SCHEMAS])
    return former.join(used.distinct(), "folder", "left_anti")
