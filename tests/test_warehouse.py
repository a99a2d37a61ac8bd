"""Tests for building, merging and auditing the star schema."""

from dataclasses import replace

import pytest

from flatmart.jobs.warehouse import (
    build_warehouse,
    merge_into_warehouse,
    repair_warehouse,
    restate_warehouse,
)
from flatmart.plans.warehouse import star_incremental_load
from flatmart.schemas import DIM_TIME, RAW_SALES
from flatmart.warehouse.audit import audit_star
from flatmart.warehouse.build import build_dimension, lookup_keys
from flatmart.warehouse.merge import compute_star_inserts
from flatmart.warehouse.restatement import sales_with_changes
from flatmart.warehouse.star import TIME, Star, read_star
from tests.helpers import (
    NULL_SALE,
    assert_rows_equal,
    parse_month,
    connect_duckdb,
    collect_rows,
    make_sale,
    make_sales_df,
    make_star,
    table,
    make_random_sales,
)


def denormalize_sales(star: Star):
    return star.denormalize().select(RAW_SALES.names)


def with_duplicate_month(spark, star: Star) -> Star:
    return replace(
        star, time=star.time.union(table(spark, [(0, "2020-01", 2020, 1, 1)], DIM_TIME))
    )


def test_written_star_denormalizes_to_distinct_sales(spark, tmp_path, either_join):
    rows = make_random_sales(400)
    distinct_rows = set(rows)
    results = build_warehouse(make_sales_df(spark, rows), str(tmp_path))

    assert_rows_equal(
        denormalize_sales(read_star(spark, str(tmp_path), "csv")), distinct_rows
    )
    assert_rows_equal(
        results["repeats"],
        [(len(rows), len(rows) - len(distinct_rows), len(distinct_rows), 0)],
    )
    assert_rows_equal(
        results["nulls"],
        zip(RAW_SALES.names, (values.count(None) for values in zip(*rows))),
    )
    assert {("resale", len(distinct_rows), 6), ("time", 6, 5)} < set(
        collect_rows(results["sizes"])
    )


def test_time_ids_follow_month_order_without_filling_gaps(spark):
    months = [None, "03/2019", "2017-01", "2017-03", "2019-13", "2024-06", "pending"]
    sales_df = make_sales_df(
        spark, [make_sale(month=month) for month in reversed(months * 2)]
    )
    expected = [
        (time_id, month, *parse_month(month)) for time_id, month in enumerate(months, 1)
    ]
    assert_rows_equal(build_dimension(sales_df, TIME), expected)


def test_key_lookup_does_not_drop_or_duplicate_sales(spark, either_join):
    star = with_duplicate_month(
        spark, make_star(spark, [make_sale(), make_sale(block=None)])
    )
    keys_by_sale = {
        make_sale(): (0, 1, 1, 1),
        make_sale(block=None): (0, 2, 1, 1),
        make_sale(block="", floor_area_sqm=50.5): (0, None, None, 1),
        NULL_SALE: (None,) * 4,
    }
    keyed_df = lookup_keys(make_sales_df(spark, [*keys_by_sale, *keys_by_sale]), star)
    assert_rows_equal(keyed_df, [row + keys for row, keys in keys_by_sale.items()] * 2)


def test_merge_inserts_only_new_rows_and_preserves_existing_rows(
    spark, tmp_path, either_join
):
    stored_rows = make_random_sales(12)
    incoming_rows = make_random_sales(200)
    # The first new month would reuse this orphan's time_id if key assignment ignored fact rows.
    orphan = (500, len({row[0] for row in stored_rows}) + 1, 1, 1, 1, 9.0)
    stored_star = make_star(spark, stored_rows, orphans=[orphan])
    incoming_df = make_sales_df(spark, [*incoming_rows, make_sale(month="2031-11")])

    merged_star = merge_into_warehouse(stored_star, incoming_df, str(tmp_path))

    new_rows = set(collect_rows(incoming_df)) - set(stored_rows)
    assert_rows_equal(denormalize_sales(merged_star), [*stored_rows, *new_rows])
    for name, stored_df in stored_star.tables().items():
        assert set(collect_rows(stored_df)) <= set(
            collect_rows(merged_star.tables()[name])
        )
    new_ids_df = merged_star.resale.where("transaction_id > 500").select(
        "transaction_id"
    )
    assert new_ids_df.distinct().count() == len(new_rows)
    assert_rows_equal(
        merged_star.time.where("year > 2030").drop("time_id"),
        [("2031-11", 2031, 11, 4)],
    )
    assert all(
        df.isEmpty()
        for df in compute_star_inserts(merged_star, incoming_df).tables().values()
    )


@pytest.mark.parametrize("listed_months", [1, 1000])
def test_merge_skips_sale_stored_under_duplicate_dimension_row(
    spark, monkeypatch, listed_months
):
    monkeypatch.setattr("flatmart.warehouse.merge.MAX_LISTED_MONTHS", listed_months)
    stored_rows = [make_sale(), make_sale(month=None), make_sale(month="2020-02")]
    star = with_duplicate_month(spark, make_star(spark, stored_rows))
    inserts = compute_star_inserts(
        star, make_sales_df(spark, [*stored_rows, make_sale(resale_price=7.0)])
    )
    assert_rows_equal(inserts.resale, [(4, 0, 1, 1, 1, 7.0)])


@pytest.mark.parametrize(
    ("price_type", "bound"), [("int", 99), ("bigint", 1), ("decimal", 99)]
)
def test_merge_skips_stored_sales_when_price_type_differs(
    spark, either_join, monkeypatch, price_type, bound
):
    monkeypatch.setattr(
        "flatmart.operators.duplicates.MAX_BROADCAST_FINGERPRINTS", bound
    )
    rows = [make_sale(resale_price=1000.0 * n) for n in range(20)]
    incoming_df = make_sales_df(spark, rows)
    incoming_df = incoming_df.withColumn(
        "resale_price", incoming_df.resale_price.cast(price_type)
    )
    assert compute_star_inserts(make_star(spark, rows), incoming_df).resale.isEmpty()


def test_merge_rejects_overwriting_its_input(spark, tmp_path):
    root = str(tmp_path / "the star")
    for name, df in make_star(spark, [make_sale()]).tables().items():
        df.write.parquet(f"{root}/{name}")
    with pytest.raises(ValueError, match="would replace"):
        merge_into_warehouse(
            read_star(spark, root, "parquet"), make_sales_df(spark, []), root
        )


def test_incremental_load_merges_extract_into_stored_star(spark, messy_dir):
    conn = connect_duckdb(messy_dir)
    columns = ", ".join(RAW_SALES.names)
    stored_rows = conn.sql(f"""
        SELECT transaction_id, {columns}
        FROM resale_fact JOIN dim_time USING (time_id) JOIN dim_location USING (location_id)
                         JOIN dim_flat USING (flat_id) JOIN dim_lease USING (lease_id)
    """).fetchall()
    extract_rows = set(conn.table("raw_resales").fetchall())
    [(max_id,)] = conn.sql("SELECT max(transaction_id) FROM resale_fact").fetchall()

    merged_df = star_incremental_load(spark, messy_dir)

    assert_rows_equal(merged_df.where("not is_new").drop("is_new"), stored_rows)
    inserted_by_id = {
        row[0]: row[2:] for row in collect_rows(merged_df.where("is_new"))
    }
    assert_rows_equal(
        inserted_by_id.values(), extract_rows - {row[1:] for row in stored_rows}
    )
    assert min(inserted_by_id) > max_id


def test_restatement_updates_deletes_and_inserts_idempotently(
    spark, tmp_path, either_join
):
    unchanged = make_sale()
    corrected = make_sale(block=None, resale_price=None)
    ambiguous = make_sale(block="TWICE")
    out_of_scope = make_sale(month="2019-01")
    # A new location would reuse this orphan's location_id if key assignment ignored fact rows.
    orphan = (50, 1, 4, 1, 1, 9.0)
    stored_star = make_star(
        spark, [unchanged, corrected, ambiguous, ambiguous, out_of_scope], [orphan]
    )
    stored_star = with_duplicate_month(spark, stored_star)
    repriced = make_sale(block=None, resale_price=7.0)
    added = [
        make_sale(block="TWICE", resale_price=8.0),
        make_sale(town="NEW", month="2030-01"),
    ]
    invalid_month_rows = [make_sale(month="2019-13"), NULL_SALE]
    extract_df = make_sales_df(
        spark, [unchanged, repriced, *added, *invalid_month_rows] * 2
    )

    outputs = restate_warehouse(stored_star, extract_df, str(tmp_path / "first"))

    restated_star = read_star(spark, str(tmp_path / "first"), "parquet")
    expected = [
        ("unchanged", 1, 100.0, *unchanged),
        ("corrected", 2, None, *repriced),
        *(
            ("withdrawn", transaction_id, 100.0, *ambiguous)
            for transaction_id in (3, 4)
        ),
        ("unchanged", 5, 100.0, *out_of_scope),
        *(("added", None, None, *row) for row in added),
    ]
    assert_rows_equal(sales_with_changes(restated_star, outputs["changes"]), expected)
    assert_rows_equal(outputs["quarantine"].drop("reason"), invalid_month_rows)
    assert {orphan, (2, 1, 2, 1, 1, 7.0)} < set(collect_rows(restated_star.resale))
    assert sorted(row[0] for row in collect_rows(restated_star.resale)) == [
        1,
        2,
        5,
        50,
        51,
        52,
    ]

    rerun_outputs = restate_warehouse(
        restated_star, extract_df, str(tmp_path / "second")
    )
    assert rerun_outputs["changes"].isEmpty()
    for name, df in restated_star.tables().items():
        assert_rows_equal(rerun_outputs[name], collect_rows(df))
    with pytest.raises(ValueError, match="would replace"):
        restate_warehouse(restated_star, extract_df, str(tmp_path / "first"))


def test_repair_deduplicates_dimensions_and_matched_sales(spark, tmp_path):
    quarantine_reasons = {
        (1, 1, 1, 2, 1, 5.0): "multiplied",
        (2, 1, 99, 1, 1, None): "orphan",
    }
    star = with_duplicate_month(
        spark,
        make_star(spark, [make_sale(), make_sale(flat_type=None)], quarantine_reasons),
    )
    star = replace(
        star, lease=star.lease.union(table(spark, [(7, None, None)], star.lease.schema))
    )

    outputs = repair_warehouse(star, str(tmp_path / "first"), "csv")

    repaired_star = read_star(spark, str(tmp_path / "first"), "csv")
    assert_rows_equal(
        repaired_star.resale, [(1, 0, 1, 1, 1, 100.0), (2, 0, 1, 2, 1, 100.0)]
    )
    assert_rows_equal(repaired_star.time, [(0, "2020-01", 2020, 1, 1)])
    assert_rows_equal(repaired_star.lease, collect_rows(star.lease))
    assert_rows_equal(
        outputs["quarantine"],
        [(*row, reason) for row, reason in quarantine_reasons.items()],
    )

    rerun_outputs = repair_warehouse(repaired_star, str(tmp_path / "second"))
    assert rerun_outputs["quarantine"].isEmpty()
    for name, df in repaired_star.tables().items():
        assert_rows_equal(rerun_outputs[name].select(df.columns), collect_rows(df))


def test_audit_counts_orphans_unused_members_and_conflicts(spark):
    conflicting_fact = (1, 1, 1, 2, 1, 5.0)
    orphan_facts = [(n, 1, 99, 1, 1, None) for n in (8, 9)]
    star = make_star(
        spark,
        [make_sale(), make_sale(flat_type="4 ROOM")],
        [conflicting_fact, *orphan_facts],
    )
    expected = [
        ("dim_time", 2, 0, 0, 1, 0),
        ("dim_location", 1, 2, 1, 0, 0),
        ("dim_flat", 2, 0, 0, 0, 1),
        ("dim_lease", 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(audit_star(with_duplicate_month(spark, star)), expected)


def test_sql_binds_parameters_as_literals(spark):
    star = make_star(spark, [make_sale(town="O'HARA"), make_sale()])
    statement = (
        "SELECT transaction_id FROM resale NATURAL JOIN location WHERE town = :town"
    )
    assert_rows_equal(star.sql(statement, town="O'HARA"), [(1,)])
