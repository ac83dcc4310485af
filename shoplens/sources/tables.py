"""Access to the lake's curated tables by name.

A lake folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``
(a file or a folder of part files). Each table is read with its declared
schema, so a change of the stored layout fails loudly instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.schemas import ARRIVALS_SCHEMA, CSV_LINES_SCHEMA, EVENTS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA
from shoplens.session import table_path, use_utc

EVENTS = "shop_events"
ORDERS = "shop_orders"
PRODUCTS = "product_catalog"
CSV_LINES = "csv_lines"
ARRIVALS = "shop_arrivals"

SCHEMAS = {
    EVENTS: EVENTS_SCHEMA,
    ORDERS: ORDERS_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    CSV_LINES: CSV_LINES_SCHEMA,
    ARRIVALS: ARRIVALS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one lake table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The clickstream events table of a lake folder."""
    return read_table(spark, folder, EVENTS)


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table of a lake folder."""
    return read_table(spark, folder, ORDERS)


def products(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue of a lake folder."""
    return read_table(spark, folder, PRODUCTS)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the landing CSV files of a lake folder."""
    return read_table(spark, folder, CSV_LINES)


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The receipt log of a lake folder."""
    return read_table(spark, folder, ARRIVALS)


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; until something is written there, it is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
