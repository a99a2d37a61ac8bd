"""Expressions for parsing `yyyy-MM` month strings."""

from pyspark.sql import Column
from pyspark.sql.functions import month, quarter, when, year

_MONTH = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"


def parse_month(text: Column) -> Column:
    """Parse a strict `yyyy-MM` string to the first day of the month, or null if invalid."""
    return when(text.rlike(_MONTH), text.try_cast("date"))


def calendar_parts(text: Column) -> dict[str, Column]:
    """Extract `year`, `month_num` and `quarter` from a month string."""
    date = parse_month(text)
    return {"year": year(date), "month_num": month(date), "quarter": quarter(date)}
