"""Test that the drift report shuffles the sales from each input only once."""

from flatmart.jobs.drift import report_drift
from tests.helpers import make_sale, make_sales_df, make_star


def test_profile_and_comparison_reuse_deduplicated_sales(
    spark, tmp_path, written_plans
):
    extract_df = make_sales_df(spark, [make_sale(), make_sale(), make_sale(block="2")])
    distributions_df = report_drift(
        extract_df, make_star(spark, [make_sale()]), str(tmp_path)
    )
    assert distributions_df.where("column_name = 'town'").first().extract_count == 2
    (comparison_plan,) = (plan for plan in written_plans if "column_shift" in plan)
    assert "_groupingexpression" not in comparison_plan
