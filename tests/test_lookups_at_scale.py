"""Test that the address lookup runs first, minimizing the width of shuffled rows."""

import re

from flatmart.warehouse.build import lookup_keys
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    make_sale,
    make_sales_df,
    make_star,
)


def test_address_lookup_precedes_other_dimension_joins(spark):
    matched_sale = make_sale(block=None)
    unmatched_sale = make_sale(block="")
    keyed_df = lookup_keys(
        make_sales_df(spark, [matched_sale, unmatched_sale]),
        make_star(spark, [matched_sale]),
    )
    *_, first_join_key = re.findall(
        r"Join \[coalesce\((\w+)#", get_physical_plan(keyed_df)
    )
    assert first_join_key == "town"
    assert_rows_equal(
        keyed_df, [(*matched_sale, 1, 1, 1, 1), (*unmatched_sale, 1, None, 1, 1)]
    )
