"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoremill.queries import (
    cleaning,
    deliveries,
    exploration,
    features,
    runs,
    scoring,
    streams,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        deliveries,
        exploration,
        cleaning,
        features,
        training,
        runs,
        scoring,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named query on the input tables in ``data_dir``."""
    if name not in QUERIES:
        raise ValueError(f"Unknown query {name!r}; choose from {', '.join(QUERIES)}.")
    return QUERIES[name](spark, data_dir)
