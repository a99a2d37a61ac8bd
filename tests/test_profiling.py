"""Tests for schema-agnostic table profiling and the error bounds of approximate statistics."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from flatmart.jobs.profile import profile_table
from flatmart.operators import profiling
from flatmart.operators.validation import require_columns
from flatmart.plans import named_queries
from flatmart.warehouse.star import DIMENSIONS
from tests.helpers import (
    assert_rows_equal,
    connect_duckdb,
    read_report,
    collect_rows,
    table,
)

NAN = float("nan")
DAY = date(2024, 2, 29)


@pytest.fixture(scope="module")
def stays(spark):
    rows = [
        ("a", 1, DAY),
        ("a", 1, DAY),
        ("", 3, None),
        ("NULL", None, DAY),
        (None, None, None),
    ]
    stays_df = table(spark, rows, "hotel string, nights int, day date")
    return stays_df.toDF("hotel name", "stay.nights", "day")


def assert_quartiles_within_bound(summary, values: list[float]):
    values = sorted(values)
    assert (summary.min_value, summary.max_value) == (values[0], values[-1])
    rank_tolerance = 0.001 * len(values) + 1
    for probability, quartile in zip(
        (0.25, 0.5, 0.75), (summary.q1, summary.median, summary.q3)
    ):
        min_rank = bisect_left(values, quartile) + 1
        max_rank = bisect_right(values, quartile)
        assert min_rank <= max_rank, f"{quartile} does not occur"
        assert (
            min_rank - rank_tolerance
            <= probability * len(values)
            <= max_rank + rank_tolerance
        )


def test_null_counts_exclude_nan_and_empty_strings(spark):
    df = table(
        spark, [(1.0, ""), (NAN, " "), (None, "NULL")], "amount double, text string"
    )
    assert_rows_equal(profiling.null_counts(df), [("amount", 1), ("text", 0)])
    assert_rows_equal(profiling.null_counts(df.limit(0)), [("amount", 0), ("text", 0)])


def test_schema_report(stays):
    expected = [
        ("hotel name", 1, "string", False, 5, 3),
        ("stay.nights", 2, "int", True, 5, 3),
        ("day", 3, "date", False, 5, 3),
    ]
    assert_rows_equal(profiling.schema_report(stays), expected)


def test_numeric_summaries_are_null_where_undefined(spark):
    df = table(
        spark, [("1", 4, None), ("2", None, None)], "text string, one int, none double"
    )
    expected = [("one", 1, 4.0, None, 4.0, 4.0), ("none", 0, None, None, None, None)]
    assert_rows_equal(profiling.describe_numeric(df), expected)
    assert_rows_equal(profiling.describe_numeric(df.select("text")), [])


def test_quartiles_are_not_interpolated(spark):
    df = table(
        spark, [(value, None) for value in (4, 2, None, 3, 1)], "some int, none int"
    )
    assert_rows_equal(
        profiling.five_number_summary(df, df.columns),
        [("some", 4, 1, 1.0, 1.0, 2.0, 3.0, 4.0), ("none", 0, 5, *[None] * 5)],
    )
    exact_df = profiling.exact_five_number_summary(df, df.columns)
    assert_rows_equal(exact_df, [("some", 4, 1.0, 1.0, 2.0, 3.0, 4.0)])


def test_quartiles_stay_within_error_bound_after_sketch_compression(spark):
    squares_df = spark.range(0, 1_000_000, numPartitions=20).select(
        F.pow("id", 2).alias("square")
    )
    summary = profiling.five_number_summary(squares_df, ["square"]).first()
    assert_quartiles_within_bound(summary, [float(n * n) for n in range(1_000_000)])


def test_approx_dimension_sizes_are_within_five_percent(spark, messy_dir):
    sales = connect_duckdb(messy_dir).table("raw_resales")
    columns = {"resale": sales.columns} | {
        dim.name: dim.natural_key for dim in DIMENSIONS
    }
    estimates = collect_rows(
        named_queries()["approx_dimension_sizes"](spark, messy_dir)
    )
    assert sorted(name for name, _, _ in estimates) == sorted(columns)
    for name, estimate, input_rows in estimates:
        assert estimate == pytest.approx(
            len(sales.select(*columns[name]).distinct()), rel=0.05
        )
        assert input_rows == len(sales)


def test_profile_counts_values_after_deduplication(stays, tmp_path):
    reports = profile_table(stays, str(tmp_path))

    shape = {"rows": 5, "columns": 3, "distinct_rows": 4, "duplicate_rows": 1}
    null_counts = {"hotel name": 1, "stay.nights": 2, "day": 2}
    nights_stats = {"count": 2, "mean": 2, "stddev": 2**0.5, "min": 1, "max": 3}
    expected = [
        *(("shape", None, item, value) for item, value in shape.items()),
        *(("nulls_before", name, None, count) for name, count in null_counts.items()),
        *(("nulls_after", name, None, count) for name, count in null_counts.items()),
        *(("frequency", "hotel name", item, 1) for item in ("a", "", "NULL", None)),
        *(
            ("describe", "stay.nights", item, value)
            for item, value in nights_stats.items()
        ),
    ]
    assert_rows_equal(reports["figures"], expected)
    assert_rows_equal(reports["duplicates"], [("a", 1, DAY)] * 2)
    assert_rows_equal(reports["preview"], collect_rows(stays))
    assert {path.name for path in tmp_path.iterdir()} == set(reports)


def test_profile_sorts_frequencies_descending_per_column(spark, tmp_path):
    rows = [(f"town {n % 29 % 11}", f"type {n % 7 % 4}", n) for n in range(200)]
    profile_table(table(spark, rows, "town string, kind string, id int"), str(tmp_path))
    report_rows = read_report(tmp_path / "figures")
    frequencies = (row for row in report_rows if row["section"] == "frequency")
    counts = [(row["column_name"], -float(row["value"])) for row in frequencies]
    assert len(counts) == 15 and counts == sorted(counts)


def test_require_columns_reports_all_missing_columns(stays):
    with pytest.raises(ValueError, match="lacks required columns: Day, price$"):
        require_columns(stays, ["day", "Day", "price"])
