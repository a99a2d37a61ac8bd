"""Tests for column expressions on typical, boundary and malformed inputs."""

import csv
import io
import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from flatmart.functions import housing
from flatmart.functions.bands import band_by_edges
from flatmart.functions.calendar import calendar_parts, parse_month
from flatmart.functions.columns import column, hash_columns, text_sort_key
from flatmart.functions.numbers import (
    absolute_pct_error,
    is_number,
    percent_change,
    round_amount,
)
from flatmart.functions.records import split_record
from flatmart.functions.text import is_plain_number, lenient_int
from tests.helpers import (
    assert_rows_equal,
    evaluate_expression,
    nulls_first,
    collect_rows,
    table,
)


def check(spark, expression, cases: dict, data_type: str = "string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_parse_month_requires_exact_format(spark):
    malformed = [
        "2019-13",
        "2019-00",
        "2019-1",
        "03/2019",
        "2019-03-01",
        " 2019-03",
        "2019-03\n",
    ]
    cases = {"2019-03": date(2019, 3, 1), "2024-12": date(2024, 12, 1)}
    check(
        spark, parse_month, cases | dict.fromkeys([*malformed, "２０１９-03", "", None])
    )


def test_calendar_parts(spark):
    cases = {
        "2017-01": [2017, 1, 1],
        "2024-06": [2024, 6, 2],
        "pending": [None, None, None],
    }
    check(spark, lambda text: array(*calendar_parts(text).values()), cases)


def test_remaining_lease_months(spark):
    cases = {
        "61 years 04 months": 736,
        "62 years 01 month": 745,
        "61years 4months": 736,
        "70 years": 840,
        "1 year 1 month": 13,
        "736 months": 736,
        "61.5 years": 60,
        "61 Years 04 Months": 0,
        "70": 0,
        "2147483647 years": 12 * 2147483647,
        "2147483648 years 03 months": 3,
        "": 0,
        None: 0,
    }
    check(spark, housing.remaining_lease_months, cases)


def test_remaining_lease_months_matches_python_regex(spark):
    def extract_quantity(unit: str, text: str) -> int:
        match = re.search(rf"([0-9]+)\s*{unit}", text)
        return int(match[1]) if match and int(match[1]) < 2**31 else 0

    choices = random.Random(1).choices
    tokens = ["61 years ", "04 month", "7", "00", " ", "\t", "year", "months", ".", "-"]
    texts = {
        "".join(choices(tokens, k=length)) for length in range(1, 7) for _ in range(200)
    }
    cases = {
        text: 12 * extract_quantity("year", text) + extract_quantity("month", text)
        for text in texts
    }
    check(spark, housing.remaining_lease_months, cases)


def test_leading_lease_years(spark):
    invalid_cases = dict.fromkeys(
        [" 61 years", "61years", "61.5 years", "99999999999 years", None]
    )
    cases = {"61 years 04 months": 61, "70": 70, "61 Years": 61} | invalid_cases
    check(spark, housing.leading_lease_years, cases)


def test_storey_bounds_and_midpoint(spark):
    cases = {
        "10 TO 12": [10, 12, 11.0],
        "01 TO 04": [1, 4, 2.5],
        "12 TO 10": [12, 10, 11.0],
        " 1 TO +3 ": [1, 3, 2.0],
        "01 TO 03 TO 99": [1, 3, 2.0],
        "2147483647 TO 2147483647": [2147483647] * 3,
        "7": [7, None, None],
        "G TO 02": [None, 2, None],
        "1.5 TO 02": [None, 2, None],
        "01 to 03": [None] * 3,
        None: [None] * 3,
    }

    def parse_storey_range(text):
        return array(*housing.storey_bounds(text), housing.storey_midpoint(text))

    check(spark, parse_storey_range, cases)


def test_area_band_lower_bound_is_inclusive(spark):
    small, seventies, eighties, large = housing.AREA_LABELS
    cases = {0.0: small, 69.9: small, 70.0: seventies, 79.9: seventies, 80.0: eighties}
    check(spark, housing.area_band, cases | {90.0: large, None: large}, "double")


def test_lease_bands(spark):
    cases = {
        "90": "1",
        "89 years": "2",
        "70": "2",
        "69": "3",
        "50": "3",
        "49": "4",
        None: "4",
    }
    check(spark, lambda text: housing.lease_band(text).substr(1, 1), cases)


def test_floor_and_storey_price_bands_differ_on_floors_13_to_15_and_null(spark):
    cases = {
        "04 TO 06": ["Low Floor", "low"],
        "10 TO 12": ["Mid Floor", "mid"],
        "13 TO 15": ["High Floor", "mid"],
        "01 to 03": ["High Floor", "high"],
        None: ["High Floor", None],
    }
    band_fns = (housing.floor_band, housing.storey_price_band)
    check(spark, lambda text: array(*(band_fn(text) for band_fn in band_fns)), cases)


@pytest.mark.parametrize(("edges", "labels"), [((2, 1), "abc"), ((1, 2), "ab")])
def test_band_by_edges_rejects_invalid_edges_or_labels(spark, edges, labels):
    with pytest.raises(ValueError, match="ascending edges"):
        band_by_edges(col("value"), edges, labels)


def test_numeric_strings_are_parsed_strictly(spark):
    malformed = ["1e3", "NaN", "0x10", "1d", " 7", "7.", "450,000", ""]
    check(
        spark,
        lenient_int,
        {"007": 7, "-3": -3, "2147483648": None} | dict.fromkeys(malformed),
    )
    check(
        spark,
        is_plain_number,
        {"-7.50": True, "+7": False} | dict.fromkeys(malformed, False),
    )


def test_rounds_half_away_from_zero(spark):
    check(
        spark,
        round_amount,
        {1.005: 1.01, -1.005: -1.01, 2.674: 2.67, None: None},
        "double",
    )


def test_ratios_return_null_on_division_by_zero(spark):
    df = table(spark, [(110.0, 100.0), (-50.0, 0.0), (0.0, 5.0)], "a double, b double")
    ratios_df = df.select(percent_change(df.a, df.b), absolute_pct_error(df.a, df.b))
    assert_rows_equal(
        ratios_df, [(10.0, 100 / 11), (None, 100.0), (-100.0, None)], ordered=True
    )


def test_is_number_is_false_for_nan_and_null(spark):
    assert evaluate_expression(
        spark, is_number, [0.0, float("nan"), None], "double"
    ) == [True, False, False]


def test_split_record_enforces_csv_quoting(spark):
    cases = {
        "a, b ,": ["a", " b ", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        "": [""],
    }
    check(
        spark,
        split_record,
        cases | dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"a"",b']),
    )


def test_split_record_round_trips_csv_writer_output(spark):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('a,"\\ é😀', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(500)
    ]
    records.append(['",' * 50_000, *["x"] * 20_000])
    assert (
        evaluate_expression(spark, split_record, map(to_csv_line, records), "string")
        == records
    )


def test_column_escapes_dots_and_backticks(spark):
    df = table(spark, [(1, 2)], "a int, b int").toDF("a.b", "c `d`")
    assert collect_rows(df.select(column("c `d`"), column("a.b"))) == [(2, 1)]


def test_hash_columns_distinguishes_null_positions(spark):
    df = table(
        spark, [("a", None), (None, "a"), (None, None), ("", "a")], "x string, y string"
    )
    assert df.select(hash_columns(["x", "y"])).distinct().count() == 4


def test_text_sort_key_preserves_multi_column_ordering(spark):
    texts = [
        None,
        "",
        "\0",
        "\0\0",
        "\0\1",
        "\1",
        "\2",
        "a",
        "a\0",
        "a\0b",
        "a\1",
        "ab",
        "\uffff",
    ]
    pairs = list(product([*texts, "😀"], repeat=2))
    keyed_df = table(spark, pairs, "x string, y string").withColumn(
        "key", text_sort_key(["x", "y"])
    )
    assert collect_rows(keyed_df.orderBy("key").drop("key")) == sorted(
        pairs, key=nulls_first
    )
    assert keyed_df.select("key").distinct().count() == len(pairs)
