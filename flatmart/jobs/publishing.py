"""Helpers for writing a job's output tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.storage import input_folders, require_safe_overwrite
from flatmart.sources.tables import write_table


def publish(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "csv"
) -> dict[str, DataFrame]:
    """Overwrite `folder/NAME` with each table concurrently and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = {
        name: partial(write_table, table, f"{folder}/{name}", file_format)
        for name, table in tables.items()
    }
    return run_concurrently(spark, writes)


def validate_no_input_overwrite(
    folder: str, names: Iterable[str], inputs: Iterable[DataFrame]
) -> None:
    """Raise `ValueError` if publishing these names in `folder` would replace an input's files."""
    first_df, *other_dfs = inputs
    input_paths = input_folders(first_df).union(*map(input_folders, other_dfs))
    for name in names:
        require_safe_overwrite(first_df.sparkSession, f"{folder}/{name}", input_paths)
