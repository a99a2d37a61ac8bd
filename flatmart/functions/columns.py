"""Helpers for building expressions from column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, replace, xxhash64


def quoted(name: str) -> str:
    """Quote `name` as an identifier so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def hash_columns(columns: Iterable[Column | str]) -> Column:
    """Compute a 64-bit hash of the columns.

    Spark's hashes skip nulls, so null flags are included to distinguish (a, null) from (null, a).
    """
    values = [column(col) if isinstance(col, str) else col for col in columns]
    return xxhash64(*values, *(value.isNull() for value in values))


def text_sort_key(column_names: Iterable[str]) -> Column:
    """Build a composite sort key from string columns, ordering each by code point, nulls first."""
    # These markers sort before all other characters, and in the order listed here.
    null_marker = lit("\0\0")
    terminator = lit("\0\1")
    escaped_nul = lit("\0\2")
    values = (replace(column(name), lit("\0"), escaped_nul) for name in column_names)
    return concat(
        *(coalesce(concat(value, terminator), null_marker) for value in values)
    )
