"""Schema validation and casting, so that jobs fail fast on invalid input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flatmart.functions.columns import column


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df`, or raise a `ValueError` listing all missing columns (case-sensitive)."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The table lacks required columns: {', '.join(missing)}")
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, in order, and cast them to its types."""
    typed_cols = [
        column(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    return require_columns(df, schema.names).select(typed_cols)


def cast_columns(df: DataFrame, columns: Iterable[str], data_type: str) -> DataFrame:
    """Cast `columns` to `data_type`; values that cannot be cast become null."""
    return df.withColumns({name: column(name).try_cast(data_type) for name in columns})
