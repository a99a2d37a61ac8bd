"""Test that loads do not shuffle columns that can be derived after the shuffle."""

from flatmart.streaming.sales import SALE_HASH, append_sales, find_new_sales
from tests.helpers import assert_rows_equal, make_sale, make_sales_df


def test_hash_and_load_name_are_added_after_shuffle(spark, tmp_path, written_plans):
    path = str(tmp_path / "sales")
    append_sales(make_sales_df(spark, [make_sale()]), path)
    post_shuffle_plan, pre_shuffle_plan = written_plans[0].split("Exchange")
    for column_ref in (f"{SALE_HASH}#", "load#"):
        assert column_ref in post_shuffle_plan and column_ref not in pre_shuffle_plan
    assert_rows_equal(
        find_new_sales(make_sales_df(spark, [make_sale(), make_sale(town="")]), path),
        [make_sale(town="")],
    )
