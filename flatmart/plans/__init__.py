"""Named queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A data directory contains one `NAME.parquet` per table. Queries that run a job give it a new output
directory in the shared scratch space and return what it wrote. Where a query can be expressed in
SQL, `sql/NAME.sql` holds the DuckDB equivalent that the tests compare it against. Those statements
detect NaN by string comparison, because DuckDB evaluates `isnan` from Parquet statistics, which
exclude NaN.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from flatmart.plans import (
    deliveries,
    evaluation,
    features,
    market,
    profiling,
    streams,
    warehouse,
)

_MODULES = (deliveries, profiling, warehouse, market, features, evaluation, streams)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent SQL statement of each query that has one, keyed by query name."""
    sql_files = sorted(
        (files(__name__) / "sql").iterdir(), key=lambda entry: entry.name
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }
