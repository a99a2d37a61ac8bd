"""Small versioned tables that can be replaced atomically during concurrent reads.

Versions rotate through a fixed set of `slot=N` directories. A version is visible only once its
commit marker exists, so readers never see a missing or partial table, even if the writer fails.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flatmart.runtime.storage import create_marker, list_folder
from flatmart.sources.tables import write_table
from flatmart.streaming.arrivals import FileStream

# Three slots let an in-flight read continue while the next version is written and published.
_NUM_SLOTS = 3
_VERSION_MARKER_PREFIX = "_version-"


def publish_version(df: DataFrame, path: str) -> None:
    """Publish `df` as the current version of the table at `path`."""
    version = current_version(df.sparkSession, path) + 1
    write_table(df, _version_path(path, version), "parquet")
    create_marker(
        df.sparkSession,
        f"{_version_path(path, version)}/{_VERSION_MARKER_PREFIX}{version}",
    )


def current_version(spark: SparkSession, path: str) -> int:
    """Return the latest published version number at `path`, or 0 if there is none."""
    names = (
        name
        for slot in range(_NUM_SLOTS)
        for name in list_folder(spark, _version_path(path, slot))
    )
    markers = (name for name in names if name.startswith(_VERSION_MARKER_PREFIX))
    return max(
        (int(name.removeprefix(_VERSION_MARKER_PREFIX)) for name in markers), default=0
    )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the table at `path`."""
    version = current_version(spark, path)
    if not version:
        raise ValueError(f"Nothing has been published at {path} yet")
    return spark.read.parquet(_version_path(path, version))


def maintain_running_totals(
    stream: FileStream,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    finalize: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> DataStreamWriter:
    """Aggregate each micro-batch, merge it into the running totals and publish them at `output`.

    The totals alternate between two checkpoint subdirectories, so a replayed batch always starts
    from the same state as its original attempt.
    """

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals = aggregate(batch_df)
        if batch_id > 0:
            previous_totals = batch_df.sparkSession.read.parquet(
                f"{checkpoint}/totals/{(batch_id - 1) % 2}"
            )
            totals = merge(totals, previous_totals)
        saved_totals = write_table(
            totals, f"{checkpoint}/totals/{batch_id % 2}", "parquet"
        )
        publish_version(finalize(saved_totals), output)

    return stream.for_each_batch(update_totals, checkpoint)


def _version_path(path: str, version: int) -> str:
    return f"{path}/slot={version % _NUM_SLOTS}"
