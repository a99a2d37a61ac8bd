"""Incrementally load a star schema from incoming extracts.

The cost of a load scales with the data it affects. Facts are partitioned by time ID, so a load
reads only its own months, and the next available IDs are persisted to avoid scanning for them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from flatmart.operators.reshaping import create_literal_df
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import scratch_scope
from flatmart.runtime.storage import require_safe_overwrite
from flatmart.schemas import RESALE_FACT
from flatmart.streaming.arrivals import FileStream
from flatmart.streaming.loads import append_load, read_loads, write_as_one_load
from flatmart.streaming.versions import current_version, publish_version, read_current
from flatmart.warehouse.merge import compute_incremental_inserts, get_next_ids
from flatmart.warehouse.star import DIMENSIONS, SCHEMAS, TIME, Star

# Stored in a hidden directory of the fact table, so rebuilding the star in place clears it.
_NEXT_IDS_PATH = "resale/_free_ids"


def grow_star(sales: FileStream, root: str, checkpoint: str) -> DataStreamWriter:
    """Stream new facts and dimension members into the star at `root`. Existing IDs never change."""
    return sales.for_each_batch(
        lambda batch_df, _batch_id: append_to_star(batch_df, root), checkpoint
    )


def append_to_star(sales: DataFrame, root: str) -> None:
    """Insert new facts and dimension members from `sales` into the star at `root`.

    Safe to retry after a failure.
    """
    spark = sales.sparkSession
    with scratch_scope(spark):
        next_ids = _free_ids(spark, root)
        dimensions = {
            dim.name: _read_table(spark, root, dim.name) for dim in DIMENSIONS
        }
        read_facts = partial(read_loads, spark, f"{root}/resale", RESALE_FACT)
        inserts = compute_incremental_inserts(dimensions, read_facts, next_ids, sales)

        # Reserve IDs before writing rows, so a failure can leave gaps but never cause collisions.
        new_next_ids = get_next_ids(inserts)
        _save_next_ids(
            spark,
            root,
            {key: max(next_ids[key], new_next_ids[key]) for key in new_next_ids},
        )
        # Write dimensions before facts, so a failure cannot leave orphaned foreign keys.
        append_tasks = {
            dim.name: partial(append_load, inserts.members(dim), f"{root}/{dim.name}")
            for dim in DIMENSIONS
        }
        run_concurrently(spark, append_tasks)
        append_load(inserts.resale, f"{root}/resale", _period())


def read_grown_star(spark: SparkSession, root: str) -> Star:
    """Read the star schema maintained by `grow_star`."""
    return Star(**{name: _read_table(spark, root, name) for name in SCHEMAS})


def compact_star(spark: SparkSession, root: str, output: str) -> None:
    """Compact a Parquet star into one load per table at `output`, preserving all rows and IDs.

    The source tables are not modified, so an interrupted compaction is safe to retry. The stream
    can then resume against `output` with the same checkpoint.
    """
    require_safe_overwrite(spark, root, [output])
    periods = {"resale": _period()}
    copy_tasks = {
        name: partial(write_as_one_load, df, f"{output}/{name}", periods.get(name))
        for name, df in read_grown_star(spark, root).tables().items()
    }
    run_concurrently(spark, copy_tasks)


def _read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_loads(spark, f"{root}/{name}", SCHEMAS[name])


def _period() -> Column:
    return col(TIME.key)


def _free_ids(spark: SparkSession, root: str) -> dict[str, int]:
    """Return the persisted next IDs, using a one-time scan for a star written by another job."""
    if current_version(spark, f"{root}/{_NEXT_IDS_PATH}"):
        return read_current(spark, f"{root}/{_NEXT_IDS_PATH}").first().asDict()
    return get_next_ids(read_grown_star(spark, root))


def _save_next_ids(spark: SparkSession, root: str, ids: dict[str, int]) -> None:
    schema = ", ".join(f"{key} bigint" for key in ids)
    publish_version(
        create_literal_df(spark, [tuple(ids.values())], schema),
        f"{root}/{_NEXT_IDS_PATH}",
    )
