"""Test that restatement matches old and new prices in one shuffle, even with skewed sale keys."""

from flatmart.warehouse.restatement import restate, sales_with_changes
from tests.helpers import assert_rows_equal, make_sale, make_sales_df, make_star


def test_skewed_and_regular_keys_are_restated_consistently(spark, written_plans):
    stored = [make_sale(block="COPIED"), make_sale(block="MANY PRICES"), make_sale()]
    duplicated = make_sale(block="COPIED", resale_price=7.0)
    repriced = make_sale(resale_price=8.0)
    added = [make_sale(block="MANY PRICES", resale_price=n + 0.5) for n in range(3000)]
    extract_df = make_sales_df(spark, [*[duplicated] * 3000, *added, repriced])

    expected = [
        ("corrected", 1, 100.0, *duplicated),
        ("withdrawn", 2, 100.0, *stored[1]),
        ("corrected", 3, 100.0, *repriced),
        *(("added", None, None, *row) for row in added),
    ]
    assert_rows_equal(
        sales_with_changes(*restate(make_star(spark, stored), extract_df)), expected
    )
    (matching_plan,) = (plan for plan in written_plans if "Window" in plan)
    regular_plan, skewed_plan = matching_plan.split("Join", 1)
    assert regular_plan.count("Exchange") == 1
    assert "Window" not in skewed_plan
