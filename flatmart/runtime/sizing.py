"""Partitioning and join heuristics based on table and cluster size."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from flatmart.runtime.scratch import materialize

# Target and maximum number of rows per task for aggregations and sorts.
ROWS_PER_TASK = 400_000
MAX_ROWS_PER_TASK = 1_250_000

# A table up to this size on disk fits in a single task even after decompression.
SMALL_TABLE_BYTES = 16 << 20

# Spark streams shuffle writes up to this many partitions. Above it, tasks buffer and spill rows.
_UNBUFFERED_PARTITIONS = 200


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of `df` is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_single_task(df: DataFrame) -> bool:
    """Check whether `df` fits in a single task, based on Spark's size estimate."""
    return _estimated_bytes(df) <= SMALL_TABLE_BYTES


def exceeds_task_capacity(row_count: float) -> bool:
    """Check whether `row_count` exceeds the per-task row limit."""
    return row_count > MAX_ROWS_PER_TASK


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and stays within the per-task row limit."""
    cores = spark.sparkContext.defaultParallelism
    target_tasks = cores * ceil(row_count / (cores * ROWS_PER_TASK))
    return max(
        cores,
        min(target_tasks, _UNBUFFERED_PARTITIONS),
        ceil(row_count / MAX_ROWS_PER_TASK),
    )


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Prepare an aggregate, whose size estimate is unreliable, for a join with a large table.

    Unless it is already broadcastable, materialize it so the join is planned from its actual size.
    """
    return df if fits_broadcast(df) else materialize(df)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Ensure `df` has at least one partition per core, ahead of expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
