"""Ratio and rounding expressions. Division by zero yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, try_divide


def is_number(value: Column) -> Column:
    """Return true if the value is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def round_amount(value: Column, scale: int = 2) -> Column:
    """Round a value for reporting using HALF_UP (ties away from zero)."""
    return F.round(value, scale)


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`."""
    return try_divide(100 * part, total)


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `value`."""
    return percent_of(value - previous, previous)


def absolute_pct_error(label: Column, prediction: Column) -> Column:
    """Return the absolute percentage error of `prediction` relative to `label`."""
    return 100 * F.abs(try_divide(label - prediction, label))
