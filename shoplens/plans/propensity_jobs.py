"""The purchase propensity job over a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import propensity
from shoplens.sources import tables


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every session of the folder's events by its chance of ending in a purchase."""
    return propensity.purchase_propensity(tables.events(spark, folder))
