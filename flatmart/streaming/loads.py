"""Parquet tables that are loaded incrementally.

Each load is written to its own `load=ID` partitions, which are nested under monthly partitions in
large tables. Existing files are never rewritten, and incomplete files from a failed load can never
be committed by a later one. Partitions only control layout; all columns are stored in the files.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flatmart.operators.reshaping import create_literal_df
from flatmart.runtime.storage import input_folders, list_folder, require_safe_overwrite

_PERIOD = "period"


def append_load(
    rows: DataFrame,
    path: str,
    period: Column | None = None,
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Append `rows` to the table at `path`, partitioned by the integer `period` if given.

    `derived_columns` are computed in the write tasks, so they are not shuffled.
    """
    # Dynamic overwrite stages files per job. The load ID is new, so no existing data is replaced.
    _write_partitioned(rows, path, period, "dynamic", derived_columns or {})


def write_as_one_load(rows: DataFrame, path: str, period: Column | None = None) -> None:
    """Overwrite the table at `path` with a single load. `rows` must not be read from that path."""
    require_safe_overwrite(rows.sparkSession, path, input_folders(rows))
    _write_partitioned(rows, path, period, "static", {})


def read_loads(
    spark: SparkSession,
    path: str,
    schema: StructType,
    periods: Iterable[int] | None = None,
) -> DataFrame:
    """Read all loads using `schema`, or return an empty DataFrame if there are none.

    If `periods` is given, other period partitions are pruned without listing their files. Files
    outside any period partition, such as those that predate the first load, are always included.
    """
    names = [name for name in list_folder(spark, path) if name[0] not in "._"]
    paths = [path] if names else []
    if periods is not None:
        targets = {f"{_PERIOD}={period}" for period in periods}
        selected = (
            name
            for name in names
            if name in targets or not name.startswith(f"{_PERIOD}=")
        )
        paths = [f"{path}/{name}" for name in selected]
    if not paths:
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _write_partitioned(
    rows: DataFrame,
    path: str,
    period: Column | None,
    overwrite_mode: str,
    derived_columns: Mapping[str, Column],
) -> None:
    load_id = lit(f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid4().hex}")
    partition_columns = {} if period is None else {_PERIOD: period}
    rebalanced_df = rows.withColumns(partition_columns).hint(
        "rebalance", *partition_columns
    )
    output_df = rebalanced_df.withColumns({**derived_columns, "load": load_id})
    writer = output_df.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, mode="overwrite", partitionBy=[*partition_columns, "load"])
