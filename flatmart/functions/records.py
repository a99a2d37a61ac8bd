"""Strict CSV line parsing.

`from_csv` repairs malformed quoting and pads short lines, but validation needs to detect both.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_record(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields, or return null if quoting is malformed.

    A field may be enclosed in double quotes, within which commas are literal and quotes are
    escaped by doubling. A quote anywhere else makes the line malformed.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
