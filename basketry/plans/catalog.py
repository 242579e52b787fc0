"""Registry of the built-in queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketry.plans import (
    associations,
    baskets,
    estimates,
    files,
    insights,
    maintenance,
    mining,
    ready_baskets,
    reports,
    streams,
    warehouse,
    watchlists,
)
from basketry.settings import OUTPUT_DIR
from basketry.sources.files import require_paths_absent

_MODULES = (
    files,
    reports,
    maintenance,
    baskets,
    mining,
    ready_baskets,
    watchlists,
    warehouse,
    associations,
    insights,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return each query's name and the first line of its docstring."""
    return "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )


def write_query(spark: SparkSession, name: str, folder: str, output_path: str) -> None:
    """Run a query on the tables in ``folder`` and write its result as Parquet.

    Side outputs (reports, models, quarantined lines) go to ``<output_path>-files`` by default.
    """
    require_paths_absent(spark, output_path)
    original_output_dir = spark.conf.get(OUTPUT_DIR, "")
    spark.conf.set(
        OUTPUT_DIR, original_output_dir or f"{output_path.rstrip('/')}-files"
    )
    try:
        QUERIES[name](spark, folder).write.parquet(output_path)
    finally:
        spark.conf.set(OUTPUT_DIR, original_output_dir)
