"""Expressions for parsing numbers from strings.

Spark's casts also accept padding, exponents and literals such as "NaN", so the string format is
validated before casting.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    split,
    when,
)

_INTEGER = r"[+-]?[0-9]++"
_PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def lenient_int(text: Column, allow_padding: bool = False) -> Column:
    """Parse a string as a 32-bit integer, returning null if invalid or out of range."""
    padding = r"\s*+" if allow_padding else ""
    return when(text.rlike(rf"\A{padding}{_INTEGER}{padding}\z"), text.try_cast("int"))


def is_plain_number(text: Column) -> Column:
    """Return true for a string of digits with an optional minus sign and fractional part."""
    return text.rlike(_PLAIN_NUMBER)


def number_before_unit(text: Column, unit: str) -> Column:
    """Extract the first integer followed by `unit`, or 0 if it is absent or overflows 32 bits."""
    digits = regexp_extract(text, rf"(?<![0-9])([0-9]++)\s*+{re.escape(unit)}", 1)
    return coalesce(concat(lit("0"), digits).try_cast("int"), lit(0))


def split_item(text: Column, separator: str, index: int) -> Column:
    """Split on `separator` and return the item at zero-based `index`, or null if out of bounds."""
    return get(split(text, re.escape(separator)), index)
