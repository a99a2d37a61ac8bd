"""Helpers for building test DataFrames and comparing results."""

import csv
import io
import math
import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatmart.runtime.scratch import ensure_checkpoint_folder
from flatmart.schemas import RAW_SALES, RESALE_FACT
from flatmart.warehouse.star import DIMENSIONS, SCHEMAS, Star

_DEFAULT_SALE = {
    "month": "2020-01",
    "town": "NORTH",
    "flat_type": "3 ROOM",
    "block": "1",
    "street_name": "MAIN ROAD",
    "storey_range": "01 TO 03",
    "floor_area_sqm": 50.0,
    "flat_model": "Plain",
    "lease_commence_date": 1990,
    "remaining_lease": "69 years",
    "resale_price": 100.0,
}

NULL_SALE = (None,) * len(RAW_SALES)


def make_sale(**changes) -> tuple:
    """Return a raw sales row with default values, overriding the given columns."""
    assert changes.keys() <= _DEFAULT_SALE.keys()
    return tuple((_DEFAULT_SALE | changes).values())


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from `rows`, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_sales_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, RAW_SALES)


def make_star(
    spark: SparkSession, sales: Iterable[tuple], orphans: Iterable[tuple] = ()
) -> Star:
    """Build a star with one fact row per sale, plus `orphans`. Ids follow order of appearance."""
    records = [dict(zip(RAW_SALES.names, row)) for row in sales]
    tables = {}
    for dimension in DIMENSIONS:
        ids: dict[tuple, int] = {}
        for record in records:
            member = tuple(record[name] for name in dimension.natural_key)
            record[dimension.key] = ids.setdefault(member, len(ids) + 1)
        tables[dimension.name] = [
            (member_id, *member) for member, member_id in ids.items()
        ]
    tables["time"] = [
        (time_id, month, *parse_month(month)) for time_id, month in tables["time"]
    ]
    tables["resale"] = [
        (transaction_id, *(record[name] for name in RESALE_FACT.names[1:]))
        for transaction_id, record in enumerate(records, start=1)
    ] + list(orphans)
    return Star(
        **{name: table(spark, rows, SCHEMAS[name]) for name, rows in tables.items()}
    )


def parse_month(month: str | None) -> tuple:
    """Parse a month string into year, month number and quarter, all None if it is invalid."""
    try:
        first_day = date.fromisoformat(f"{month}-01")
    except ValueError:
        return None, None, None
    return first_day.year, first_day.month, (first_day.month + 2) // 3


def make_random_sales(count: int, seed: int = 0) -> list[tuple]:
    """Generate random low-cardinality sales with duplicates, shared members and edge cases."""
    choice = random.Random(seed).choice
    rows = [
        make_sale(
            month=choice(["2019-12", "2020-01", "2020-04", "2019-13", "pending", None]),
            town=choice(["NORTH", "NORTH", "north", "NORTH ", "ÖST", "", None]),
            block=choice(["9", "10", None]),
            street_name=choice(["MAIN ROAD", 'THE "BEND", EAST', "TWO\nLINES"]),
            floor_area_sqm=choice([50.0, 69.9, 0.0, None]),
            remaining_lease=choice(["69 years", "70", None]),
            resale_price=choice([100.0, 250.5, None]),
        )
        for _ in range(count)
    ]
    return [*rows, *rows[: count // 10], NULL_SALE, NULL_SALE]


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type: str,
) -> list:
    """Evaluate a column expression for each value and return the results."""
    df = table(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression(df.value)).collect()]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = Counter(
        df.select(spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], ordered=False
):
    """Assert that the rows match, including duplicates, with a 1e-9 tolerance for doubles."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def nulls_first(row: tuple) -> tuple:
    """Return a sort key that matches Spark's ascending, nulls-first ordering."""
    return tuple((value is not None, value) for value in row)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan of `df`, which AQE may change during execution."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


def list_checkpoints(spark: SparkSession) -> set[Path]:
    """Return the directories of the session's current reliable checkpoints."""
    return set(Path(urlparse(ensure_checkpoint_folder(spark)).path).glob("rdd-*"))


def read_report(report_dir: Path) -> list[dict[str, str]]:
    """Read the rows from a directory of CSV files with headers, preserving write order."""
    parts = sorted(report_dir.glob("*.csv"))
    return [
        row for part in parts for row in csv.DictReader(io.StringIO(part.read_text()))
    ]


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> list[str]:
    rounded = [
        f"{value:.9g}" if isinstance(value, int | float) else repr(value)
        for value in row
    ]
    return [*rounded, repr(row)]


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, tuple | list) and isinstance(wanted, tuple | list):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
