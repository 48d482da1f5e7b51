"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scansift.queries import (
    csv_jobs,
    features,
    feed,
    fitted_models,
    mining,
    ports,
    profiles,
    stored_models,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    csv_jobs,
    profiles,
    ports,
    mining,
    features,
    stored_models,
    fitted_models,
    feed,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the query modules that take ``(spark, sf_dir[, output])``."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_parameter_names(function)
        in (["spark", "sf_dir"], ["spark", "sf_dir", "output"])
    }


def accepts_output_folder(query: Query) -> bool:
    """Return whether the query accepts an ``output`` directory for artifacts."""
    return "output" in _get_parameter_names(query)


def get_query_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
