"""Deduplicate streaming sales against the target table, however late duplicates arrive.

The target table serves as the deduplication state, so batch replays are idempotent. Streaming
`dropDuplicates` would keep a second copy of the table in the state store indefinitely, and would
shuffle all duplicates of a row to one task.

Each batch scans only the stored sale hash column in the partitions for its months, then reads
full rows only from files with a matching hash.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit
from pyspark.sql.streaming import DataStreamWriter

from flatmart.functions.calendar import calendar_parts
from flatmart.functions.columns import hash_columns
from flatmart.operators.duplicates import find_new_rows, find_candidate_matches
from flatmart.operators.validation import conform_to_schema
from flatmart.runtime.storage import require_safe_overwrite
from flatmart.schemas import RAW_SALES
from flatmart.streaming.arrivals import FileStream
from flatmart.streaming.loads import append_load, read_loads, write_as_one_load

SALE_HASH = "sale_hash"


def append_when_first_seen(
    sales: FileStream, output: str, checkpoint: str
) -> DataStreamWriter:
    """Append each distinct sale in the stream to the table at `output` exactly once."""

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_sales(find_new_sales(batch_df, output), output)

    return sales.for_each_batch(append_batch, checkpoint)


def find_new_sales(sales: DataFrame, path: str) -> DataFrame:
    """Return distinct `sales` not in the table at `path`, comparing only `RAW_SALES` columns."""
    sales = conform_to_schema(sales, RAW_SALES)
    return find_new_rows(sales, read_candidate_matches(sales, path))


def append_sales(sales: DataFrame, path: str) -> None:
    """Append `sales`, including any extra columns, to the table at `path`."""
    append_load(sales, path, _month_key(), _hash_column())


def read_candidate_matches(sales: DataFrame, path: str) -> DataFrame:
    """Read the files of the table at `path` that may contain any of `sales`."""
    hashed_df = _with_sale_hash(sales)
    # Valid months have four-digit years, which bounds the size of the collected list.
    months, row_count = sales.agg(collect_set(_month_key()), count("*")).first()
    existing_df = read_loads(sales.sparkSession, path, hashed_df.schema, months)
    if not existing_df.inputFiles():
        return existing_df

    file_path = col("_metadata.file_path")
    existing_hashes = existing_df.select(SALE_HASH, file_path)
    incoming_hashes = hashed_df.select(SALE_HASH).distinct()
    matches = find_candidate_matches(existing_hashes, incoming_hashes, row_count).join(
        incoming_hashes, SALE_HASH, "left_semi"
    )
    # Files written without hashes cannot be skipped and need a full comparison.
    candidates = matches.union(existing_hashes.where(col(SALE_HASH).isNull()))
    (candidate_files,) = candidates.agg(collect_set("file_path")).first()
    return existing_df.where(file_path.isin(candidate_files))


def compact_sales(spark: SparkSession, path: str, output: str) -> None:
    """Compact a sales or alerts table into a single load at `output`, with few files per month.

    The source table is not modified, so an interrupted compaction is safe to retry. The stream can
    then resume against `output` with the same checkpoint.
    """
    require_safe_overwrite(spark, path, [output])
    source_df = spark.read.parquet(path, recursiveFileLookup=True)
    write_as_one_load(_with_sale_hash(source_df), output, _month_key())


def _with_sale_hash(sales: DataFrame) -> DataFrame:
    return sales.withColumns(_hash_column())


def _hash_column() -> dict[str, Column]:
    return {SALE_HASH: hash_columns(RAW_SALES.names)}


def _month_key() -> Column:
    """Return the sale month as an integer such as 202001, or 0 if it cannot be parsed."""
    date_parts = calendar_parts(col("month"))
    return coalesce(100 * date_parts["year"] + date_parts["month_num"], lit(0))
