"""Tests for delivery file validation and ingestion. The malformed lines are synthetic."""

import pytest

from flatmart.jobs.ingest import ingest_deliveries
from flatmart.schemas import DELIVERED_LINES, RAW_SALES
from flatmart.sources.deliveries import infer_types, missing_columns, read_lines
from tests.helpers import NULL_SALE, assert_rows_equal, make_sale, settings, table

HEADER = ",".join(RAW_SALES.names)


def make_csv_line(**overrides) -> str:
    return ",".join(map(str, make_sale(**overrides)))


def delivery(spark, **files: list[str | None]):
    """Build a DataFrame of numbered lines for the given files; `None` marks a missing line."""
    rows = [
        (file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    return table(spark, rows, DELIVERED_LINES)


def test_every_line_is_either_loaded_or_quarantined(spark, tmp_path, either_join):
    valid_lines = {
        make_csv_line(): make_sale(),
        make_csv_line(street_name='"A, ""B"""', town=" x "): make_sale(
            street_name='A, "B"', town=" x "
        ),
        make_csv_line(month="pending", resale_price='"-0.5"'): make_sale(
            month="pending", resale_price=-0.5
        ),
        ",,,,,,,,,," + '""': NULL_SALE,
    }
    invalid_lines = {
        "": "1 fields instead of 11",
        make_csv_line() + ",": "12 fields instead of 11",
        make_csv_line(town='"open'): "malformed quoting",
        HEADER: "unreadable floor_area_sqm",
        make_csv_line(lease_commence_date=1988.5): "unreadable lease_commence_date",
        make_csv_line(lease_commence_date=2**31): "unreadable lease_commence_date",
        make_csv_line(resale_price='"450,000"'): "unreadable resale_price",
        make_csv_line(resale_price="1e5"): "unreadable resale_price",
    }
    lines_df = delivery(
        spark,
        good=[HEADER, *valid_lines],
        bad=[HEADER, *invalid_lines],
        renamed=[HEADER.title(), make_csv_line()],
        headless=[None, make_csv_line()],
    )
    result = ingest_deliveries(lines_df, str(tmp_path))

    assert_rows_equal(
        result["sales"],
        [("good", n, *row) for n, row in enumerate(valid_lines.values(), 2)],
    )
    expected = [
        *(
            ("bad", n, reason, text)
            for n, (text, reason) in enumerate(invalid_lines.items(), start=2)
        ),
        ("renamed", 1, "file refused: unexpected header", HEADER.title()),
        ("renamed", 2, "file refused: unexpected header", make_csv_line()),
        ("headless", 2, "file refused: no header", make_csv_line()),
    ]
    assert_rows_equal(result["quarantine"], expected)
    price_errors_df = result["reasons"].where("reason = 'unreadable resale_price'")
    assert_rows_equal(price_errors_df, [("bad", "unreadable resale_price", 2, 8)])


def test_clean_load_clears_previous_quarantine(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        ingest_deliveries(
            delivery(spark, old=[HEADER, make_csv_line(), "broken"]), str(tmp_path)
        )
        result = ingest_deliveries(
            delivery(spark, new=[HEADER, make_csv_line()]), str(tmp_path)
        )
    assert_rows_equal(result["sales"], [("new", 2, *make_sale())])
    assert_rows_equal(result["quarantine"], [])


def test_infers_narrowest_type_for_each_column(spark):
    lines_df = delivery(
        spark,
        full=[
            'small,large,huge,"deci,mal",text,blank',
            "1,1,1,1,1,",
            f'"-{2**31}",{2**31},{2**63},0.5,2020-01,""',
            "too,short",
            '"open,x,x,x,x,x',
        ],
        header_only=["a"],
        blank_header=["", "1"],
        headless=[None, "1"],
    )
    expected = [
        ("full", 1, "small", "int", 2),
        ("full", 2, "large", "bigint", 2),
        ("full", 3, "huge", "double", 2),
        ("full", 4, "deci,mal", "double", 2),
        ("full", 5, "text", "string", 2),
        ("full", 6, "blank", "string", 0),
        ("header_only", 1, "a", "string", 0),
    ]
    assert_rows_equal(infer_types(lines_df), expected)


def test_missing_columns_are_reported_per_file_or_in_one_error(spark):
    lines_df = delivery(
        spark, fine=['x,"b",a,a'], renamed=["A,b"], headless=[None, "a,b"]
    )
    expected = [("renamed", "a"), ("headless", "a"), ("headless", "b")]
    assert_rows_equal(missing_columns(lines_df, ["a", "b"]), expected)
    assert_rows_equal(
        missing_columns(lines_df.where("file_name = 'fine'"), ["a", "b"], fail=True), []
    )
    with pytest.raises(
        ValueError, match=r"a \(in 2 of the files.*b \(in 1 of the files"
    ):
        missing_columns(lines_df, ["a", "b"], fail=True)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" * (n % 4) for n in range(1, 1500)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        numbered_lines = read_lines(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [
            (path.rpartition("/")[2], line_no, text)
            for path, line_no, text in numbered_lines
        ],
        [
            (name, n, text)
            for name, lines in files.items()
            for n, text in enumerate(lines, 1)
        ],
    )
