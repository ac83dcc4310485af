"""All jobs by name, for the command line and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import jobs, lake_jobs, propensity_jobs, streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every public ``job(spark, folder)`` of the plans modules, by name."""
    found: dict[str, Job] = {}
    for module in (jobs, lake_jobs, streaming_jobs, propensity_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "folder"] and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return found
