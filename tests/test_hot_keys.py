"""Test correctness and partition balance under skew, with a third of all sales at one address."""

from dataclasses import replace

import pytest

from flatmart.market.anomalies import sale_versus_peer_group
from flatmart.market.totals import Market
from flatmart.warehouse.build import lookup_keys
from tests.helpers import (
    assert_rows_equal,
    largest_partition_share,
    collect_rows,
    make_sale,
    make_sales_df,
    settings,
    make_star,
)

SALES = [
    (
        make_sale()
        if n % 3 == 0
        else make_sale(
            town=f"TOWN {n % 200}",
            remaining_lease=f"{n % 100} years",
            resale_price=float(n),
        )
    )
    for n in range(15_000)
]

# Disable automatic broadcast joins and AQE skew join handling.
PLAIN_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}

OPERATIONS = {
    "denormalize": lambda star, sales_df: star.denormalize(),
    "lookup": lambda star, sales_df: lookup_keys(sales_df, star),
    "peers": lambda star, sales_df: sale_versus_peer_group(Market(star)),
}


@pytest.mark.parametrize("operation", OPERATIONS.values(), ids=OPERATIONS)
def test_hot_address_key_is_spread_across_partitions(spark, operation):
    star = make_star(spark, SALES)
    star = replace(star, resale=star.resale.repartition(16))
    sales_df = make_sales_df(spark, SALES).repartition(16)
    broadcast_rows = collect_rows(operation(star, sales_df))

    with settings(spark, PLAIN_SHUFFLE_CONF):
        shuffled_df = operation(star, sales_df)
        assert_rows_equal(shuffled_df, broadcast_rows)
        assert largest_partition_share(shuffled_df) < 0.25
    assert len(broadcast_rows) == len(SALES)
