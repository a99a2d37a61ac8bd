"""Materialise intermediate tables (ids, keys and edges) between an operator's steps."""

from pyspark.sql import DataFrame

from flatmart.runtime.scratch import materialize
from flatmart.runtime.sizing import shuffle_partitions

_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def store(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that is much smaller than the corpus, avoiding small files.

    Shuffle partitions are sized for the corpus. If they outnumber the cores and AQE partition
    coalescing is disabled, the result is repartitioned to one file per core.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    aqe_coalesces = all(
        spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_SETTINGS
    )
    output_df = (
        df
        if aqe_coalesces or shuffle_partitions(spark) <= num_cores
        else df.repartition(num_cores)
    )
    return materialize(output_df)
