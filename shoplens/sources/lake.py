"""Publishing to the lake, declaring its tables, and exporting results for BI tools.

Layout: ``<root>/<prefix>/<format>/<table>/`` with one folder per table and
format, so a Parquet scan never meets a CSV file. Every write replaces the
folder it owns (``mode="overwrite"``), which makes reruns safe. Executors
write straight to the destination; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import EVENTS_SCHEMA, ORDERS_SCHEMA
from shoplens.sources.files import (
    CSV_DATE_FORMAT,
    CSV_FILES,
    CSV_OPTIONS,
    CSV_TIMESTAMP_FORMAT,
    read_csv_table,
    read_parquet_table,
)

DEFAULT_PREFIX = "data-analytics-demo"
DEFAULT_DATABASE = "analytics_demo"
TABLE_SCHEMAS = {"events": EVENTS_SCHEMA, "orders": ORDERS_SCHEMA}
PARTITION_COLUMNS = {"events": "event_date", "orders": "order_date"}
ID_COLUMNS = {"events": "event_id", "orders": "order_id"}

# A gzipped file is read by one task, so longer tables go to several files.
ROWS_PER_GZIP_FILE = 2_000_000


def _join(*parts: str) -> str:
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts))


def write_csv(df: DataFrame, path: str, partition_by: str | None = None, gzip: bool = False) -> None:
    """Replace ``path`` with CSV files in the lake's dialect, one header per file."""
    writer = (
        df.write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")})
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", CSV_DATE_FORMAT)
    )
    if gzip:
        writer = writer.option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_GZIP_FILE)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace ``path`` with Parquet files."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def _read_back(spark: SparkSession, path: str, fmt: str, table: str) -> DataFrame:
    schema = TABLE_SCHEMAS[table]
    if fmt == "parquet":
        return read_parquet_table(spark, path, schema)
    return read_csv_table(spark, path, schema).select(*schema.names)


def table_folder(root: str, fmt: str, table: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Folder of one table in one format: ``<root>/<prefix>/<fmt>/<table>``."""
    return _join(root, prefix, fmt, table)


def publish_lake(
    events: DataFrame | None,
    orders: DataFrame | None,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    parquet: bool = True,
    partition_by_date: bool = False,
    gzip_csv: bool = True,
) -> DataFrame:
    """Write events and orders to the lake: CSV always, Parquet for both or neither.

    The CSV files are gzipped, as plain text takes several times the room;
    ``gzip_csv=False`` leaves them plain for tools that can't read ``.csv.gz``.
    Fails before writing anything if either table is missing. Returns one row
    per table and format written, with the number of rows found when the
    written folder is read back with its schema.
    """
    if events is None or orders is None:
        missing = [n for n, df in (("events", events), ("orders", orders)) if df is None]
        raise ValueError(f"cannot publish: missing input table(s) {', '.join(missing)}")
    spark = events.sparkSession
    formats = ["csv"] + (["parquet"] if parquet else [])
    counts = None
    for table, df in (("events", events), ("orders", orders)):
        df = df.select(*TABLE_SCHEMAS[table].names)
        part = PARTITION_COLUMNS[table] if partition_by_date else None
        if part:
            # Range-partition on (date, id): each task writes few date folders, and a
            # very large date is split over several tasks instead of one.
            df = df.repartitionByRange(F.col(part).asc_nulls_first(), F.col(ID_COLUMNS[table]).asc_nulls_first())
        for fmt in formats:
            path = table_folder(root, fmt, table, prefix)
            if fmt == "csv":
                write_csv(df, path, part, gzip_csv)
            else:
                write_parquet(df, path, part)
            written = _read_back(spark, path, fmt, table).agg(
                F.lit(table).alias("table_name"),
                F.lit(fmt).alias("format"),
                F.count(F.lit(1)).alias("row_count"),
            )
            counts = written if counts is None else counts.unionByName(written)
    return counts


def table_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named table, counted on the executors."""
    counts = None
    for name, df in frames.items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def create_database(spark: SparkSession, name: str = "analytics_demo") -> None:
    """Create the catalog database ``name`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def register_tables(
    spark: SparkSession, root: str, fmt: str = "parquet", database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Create ``database`` if absent and declare external tables over ``<root>/events`` and ``<root>/orders``.

    Parquet tables are named ``events`` and ``orders``; CSV tables
    ``events_csv`` and ``orders_csv`` and keep every column as text. No data is
    copied. Repeating the call changes nothing; a table declared over another
    folder is pointed at this one. Returns each table's row count as counted by
    name.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}")
    create_database(spark, database)
    rows = None
    for table, schema in TABLE_SCHEMAS.items():
        name = table if fmt == "parquet" else f"{table}_csv"
        qualified = f"{_quote(database)}.{_quote(name)}"
        location = _join(root, table)
        if fmt == "parquet":
            columns, using, options = schema, "parquet", "pathGlobFilter '*.parquet'"
        else:
            columns, using = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]), "csv"
            options = (
                f"header 'true', sep ',', quote '\"', escape '\\\\', pathGlobFilter '{CSV_FILES}', "
                "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'"
            )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl_columns(columns)}) "
            f"USING {using} OPTIONS ({options}) LOCATION '{location}'"
        )
        if fmt == "csv":  # a table declared when only plain files were published would miss gzipped ones
            spark.sql(f"ALTER TABLE {qualified} SET SERDEPROPERTIES ('pathGlobFilter' = '{CSV_FILES}')")
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == "Location")
        found = [r.data_type for r in current.collect()]
        if found and found[0].rstrip("/").removeprefix("file:") != location.rstrip("/").removeprefix("file:"):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {qualified}")
        counted = spark.table(f"{database}.{name}").agg(
            F.lit(database).alias("database"),
            F.lit(name).alias("table_name"),
            F.lit(fmt).alias("format"),
            F.count(F.lit(1)).alias("row_count"),
        )
        rows = counted if rows is None else rows.unionByName(counted)
    return rows


def _plain(column: Column, data_type: T.DataType) -> Column:
    """Numbers as plain decimal text (no exponent), so any BI tool reads them."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # The shortest text that reads back as the same number; only beyond 1e22 or below 1e-20 it keeps an exponent.
        text, size = column.cast("string"), F.abs(column)
        plain = F.when((size >= 1) & (size < 1e22), text.try_cast("decimal(38,15)")).when(size >= 1e-20, text.try_cast("decimal(38,37)"))
        trimmed = F.regexp_replace(plain.cast("string"), r"\.?0+$", "")
        return F.when(text.contains("E") & plain.isNotNull(), trimmed).otherwise(F.regexp_replace(text, r"\.0$", ""))
    return column


def export_result(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Save an aggregated result as one CSV data file with a header, sorted by ``key``.

    Replaces any earlier export at ``path``. The whole result goes through one
    task, so this is for aggregated results only. Returns the written file
    read back with the result's schema.
    """
    spark = df.sparkSession
    schema = df.schema
    shaped = df.select(*[_plain(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    single = shaped.repartition(1)
    if key:
        single = single.sortWithinPartitions(*[F.asc_nulls_last(k) for k in key])
    write_csv(single, path)
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", CSV_DATE_FORMAT)
        .schema(schema)
        .csv(path)
    )
