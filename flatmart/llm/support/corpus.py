"""Helpers for selecting id and text columns and filtering rows by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, make_valid_utf8

from flatmart.functions.columns import column
from flatmart.llm.support.tables import store

# Maximum number of 8-byte keys to broadcast, which avoids shuffling the text.
MAX_BROADCAST_KEYS = 2_000_000


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def select_with_id(df: DataFrame, id_col: str, **columns: Column) -> DataFrame:
    """Select `id_col` as a bigint `id` plus the given columns, dropping rows with a null id."""
    aliased = (col.alias(name) for name, col in columns.items())
    return df.select(column(id_col).cast("bigint").alias("id"), *aliased).dropna(
        subset="id"
    )


def semi_join_keys(df: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose integer `join_key` is in the single-column `keys_df`."""
    return _filter_by_keys(df, join_key, keys_df, "left_semi")


def anti_join_keys(df: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose integer `join_key` is null or not in the single-column `keys_df`."""
    return _filter_by_keys(df, join_key, keys_df, "left_anti")


def _filter_by_keys(
    df: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    key_alias = "_" * max(map(len, df.columns)) + "key"
    lookup_df = store(keys_df.toDF(key_alias))
    if lookup_df.count() <= MAX_BROADCAST_KEYS:
        lookup_df = broadcast(lookup_df)
    return df.join(lookup_df, join_key == F.col(key_alias), how)
