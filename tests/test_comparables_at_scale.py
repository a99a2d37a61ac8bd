"""Test that comparables valuation uses one shuffle without skew and is correct with hot keys."""

import pytest

from flatmart.market.comparables import value_by_comparables
from flatmart.operators.joins import find_hot_keys
from flatmart.plans import equivalent_sql, market
from tests.helpers import (
    assert_rows_equal,
    connect_duckdb,
    make_sale,
    make_sales_df,
    make_random_sales,
)


def make_street_sales(n_sales: int, n_streets: int) -> list[tuple]:
    return [
        make_sale(
            month=f"{2018 + n % 37 // 12}-{n % 37 % 12 + 1:02}",
            street_name=f"STREET {n % n_streets} OF {n_streets}",
            resale_price=float(n % 401),
        )
        for n in range(n_sales)
    ]


def test_deduplication_and_valuation_share_one_shuffle(spark, written_plans):
    value_by_comparables(
        make_sales_df(spark, make_street_sales(300, 10) * 2), drop_repeats=True
    )
    assert written_plans[0].count("Exchange") == 1
    assert "HashAggregate" in written_plans[0] and "Window" in written_plans[0]


@pytest.mark.parametrize("busy_street", ["BUSY ROAD", None])
def test_valuation_with_hot_keys_matches_reference_sql(spark, tmp_path, busy_street):
    hot_rows = [(*row[:4], busy_street, *row[5:]) for row in make_street_sales(3000, 1)]
    sales_df = make_sales_df(
        spark,
        [
            *hot_rows,
            *hot_rows[:500],
            *make_street_sales(600, 30) * 2,
            *make_random_sales(300),
        ],
    )
    sales_df.write.parquet(f"{tmp_path}/raw_resales.parquet")
    assert find_hot_keys(sales_df, ["town", "flat_type", "street_name"])
    expected = connect_duckdb(str(tmp_path)).sql(
        equivalent_sql()["comparable_sales_job"]
    )
    assert_rows_equal(
        market.comparable_sales_job(spark, str(tmp_path)), expected.fetchall()
    )
