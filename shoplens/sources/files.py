"""Readers of lake folders in Parquet or CSV, always with the declared schemas.

A lake folder may hold copies of a table in several formats side by side, so
each reader only lists the files of its own format (``pathGlobFilter``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.csvtext import parse_date
from shoplens.schemas import EVENTS_SCHEMA, ORDERS_SCHEMA, as_text_schema
from shoplens.session import use_utc

# Write and read format of times in CSV: microseconds and a UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
CSV_DATE_FORMAT = "yyyy-MM-dd"

# CSV files of a folder, plain or compressed with gzip.
CSV_FILES = "*.{csv,csv.gz}"

# The lake's CSV dialect: comma, double quotes, backslash escapes, one header line.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "mode": "PERMISSIVE",
}


def _date_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.DateType)]


def _stored_date_as_timestamp(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Date columns that the files store as timestamps (read from the file footers)."""
    try:
        stored = spark.read.option("pathGlobFilter", "*.parquet").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # an empty folder has no footer to read
            return []
        raise
    kinds = {f.name: f.dataType for f in stored.fields}
    return [
        name
        for name in _date_columns(schema)
        if isinstance(kinds.get(name), (T.TimestampType, T.TimestampNTZType))
    ]


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of the Parquet files of a folder (other formats in it are ignored).

    Dates stored as midnight timestamps are read as timestamps and turned into
    their UTC date; the result always has exactly the declared schema.
    """
    use_utc(spark)
    as_ts = _stored_date_as_timestamp(spark, path, schema)
    scan_schema = T.StructType(
        [T.StructField(f.name, T.TimestampType()) if f.name in as_ts else f for f in schema.fields]
    )
    df = spark.read.option("pathGlobFilter", "*.parquet").schema(scan_schema).parquet(path)
    return df.select(*[F.to_date(F.col(c)).alias(c) if c in as_ts else F.col(c) for c in schema.names])


def read_events_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The typed 11-column events table from a folder of Parquet files."""
    return read_parquet_table(spark, path, EVENTS_SCHEMA)


def read_orders_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The typed 11-column orders table from a folder of Parquet files."""
    return read_parquet_table(spark, path, ORDERS_SCHEMA)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType, escape: str = "\\") -> DataFrame:
    """All-text scan of the CSV files of a folder, plain or gzipped, in the lake's dialect.

    ``escape`` is the character that escapes a quote inside a quoted field; use
    ``'"'`` for files that double their quotes instead.
    """
    options = dict(CSV_OPTIONS, escape=escape)
    return (
        spark.read.options(**options)
        .option("pathGlobFilter", CSV_FILES)
        .schema(as_text_schema(schema))
        .csv(path)
    )


def normalize_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to the declared types.

    Timestamps may carry a space or 'T', a fraction and an offset, and are
    converted to UTC; dates may be written with a midnight time. Text that
    does not parse stops the job with its column and value: files that may hold
    such text go through ``shoplens.sources.landing``, which sets bad lines
    aside. An empty table keeps the full schema.
    """

    def strict(text: Column, value: Column, name: str) -> Column:
        message = F.concat(F.lit(f"{name} can't be read from '"), text, F.lit("'"))
        return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value).alias(name)

    use_utc(spark=df.sparkSession)
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            out.append(strict(c, parse_date(c)[0], field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(c)
        else:
            out.append(strict(c, c.try_cast(field.dataType), field.name))
    return df.select(*out)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, escape: str = "\\") -> DataFrame:
    """Typed table from a folder of CSV files: text scan, then ``normalize_types``."""
    return normalize_types(read_csv_text(spark, path, schema, escape), schema)


def read_events_csv(spark: SparkSession, path: str, escape: str = "\\") -> DataFrame:
    """The typed events table from a folder of CSV files."""
    return read_csv_table(spark, path, EVENTS_SCHEMA, escape)


def read_orders_csv(spark: SparkSession, path: str, escape: str = "\\") -> DataFrame:
    """The typed orders table from a folder of CSV files."""
    return read_csv_table(spark, path, ORDERS_SCHEMA, escape)
