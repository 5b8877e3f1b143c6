"""Tests for physical plan properties that determine performance on large tables."""

from __future__ import annotations

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.support import to_multiset, get_final_plan
from tillstone.operators.changes import filter_to_value_range
from tillstone.plans.catalog import queries as catalog
from tillstone.plans.shop import loading, reports
from tillstone.plans.shop import queries as shop
from tillstone.plans.shop.lookups import LAYOUTS
from tillstone.plans.shop.schema import read_incoming_table, read_stored
from tillstone.plans.store import queries as store
from tillstone.plans.store import sales
from tillstone.session import fallback_settings
from tillstone.sources.database import Database


@pytest.fixture(autouse=True)
def full_scan_details(spark):
    with fallback_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (shop.joined_in_year, "GreaterThanOrEqual(join_date,2024-01-01)"),
        (shop.state_cohort, "EqualTo(state,Maharashtra)"),
        (shop.live_orders, "LessThanOrEqual(order_date,2024-08-25)"),
        (shop.costly_products, "GreaterThan(unit_price,2000.00)"),
        (shop.delivered_revenue, "EqualTo(status,Delivered)"),
        (catalog.high_discount, "GreaterThan(discount,80.0)"),
    ],
)
def test_filters_are_pushed_down_to_parquet(spark, small_dir, query, pushed):
    assert pushed in get_final_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    ("query", "widest_scan"),
    [
        (shop.order_customers, 4),
        (catalog.price_list, 6),
        (store.highest_order_value, 2),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, widest_scan):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", get_final_plan(query(spark, small_dir))
    )
    assert max(scan.count(":") for scan in scans) == widest_scan


def test_batch_key_range_is_pushed_down_to_history_scan(spark, small_dir):
    existing_df = read_stored(spark, small_dir, "orders")
    filtered_df = filter_to_value_range(
        existing_df, spark.range(7, 10).toDF("order_id"), "order_id"
    )
    assert (
        "GreaterThanOrEqual(order_id,7),LessThanOrEqual(order_id,9)"
        in get_final_plan(filtered_df)
    )


def test_csv_records_are_parsed_once_without_shuffle(spark, small_dir):
    plan = get_final_plan(
        catalog.csv_scan(spark, small_dir).filter("rating > 4 AND discount > 10")
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        store.lines_above_average,
        store.line_numbers,
        store.top_products,
        shop.transaction_precheck,
    ],
)
def test_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_dir, as_if_large, query
):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_final_plan(query(spark, small_dir))
    )


def test_top_n_queries_limit_each_partition_before_merging(spark, small_dir):
    assert "TakeOrderedAndProject(limit=3" in get_final_plan(
        store.top_ranked(spark, small_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(store.top_products(spark, small_dir)),
    )


def test_customer_totals_scan_extract_twice_without_salting(
    spark, small_dir, as_if_large
):
    plan = get_final_plan(store.customer_totals(spark, small_dir))
    assert plan.count("FileScan") == 2
    assert "_lane" not in plan


def test_highest_line_deduplicates_only_after_joins(spark, small_dir, as_if_large):
    plan = get_final_plan(store.highest_line(spark, small_dir))
    after_joins, before_joins = re.split(r"\w+Join", plan, maxsplit=1)
    dedup_pattern = r"Aggregate\(keys?=\[[^]]*ship_mode"
    assert re.search(dedup_pattern, after_joins)
    assert not re.search(dedup_pattern, before_joins)


@pytest.mark.parametrize(
    ("job", "rankings"), [(store.report_run, 1), (shop.database_load, 0)]
)
def test_jobs_do_not_repeat_key_sampling_or_ranking(
    spark, small_dir, as_if_large, job, rankings
):
    df_class = type(spark.range(0))
    with (
        patch.object(
            df_class, "toArrow", autospec=True, side_effect=df_class.toArrow
        ) as mock_to_arrow,
        patch.object(sales, "global_rank", wraps=sales.global_rank) as mock_global_rank,
    ):
        job(spark, small_dir)
    plan_hashes = [call.args[0].semanticHash() for call in mock_to_arrow.call_args_list]
    assert len(plan_hashes) == len(set(plan_hashes)) <= 8
    assert mock_global_rank.call_count == rankings


def test_status_summary_is_sorted_by_revenue(spark, small_dir):
    revenues = [
        row.total_revenue for row in shop.status_summary(spark, small_dir).collect()
    ]
    assert revenues == sorted(revenues, reverse=True)


def get_scan_metric(df, metric="numFiles"):
    fresh_df = df.select("*")
    fresh_df.collect()
    scan = fresh_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(metric).value()


def test_lookups_prune_partitions(spark, small_dir, tmp_path):
    layout, path = LAYOUTS["orders"], str(tmp_path)
    orders = read_stored(spark, small_dir, "orders")
    layout.write(orders, path)
    since = date(2024, 8, 10)
    until = date(2024, 8, 25)
    unfiltered = layout.read(spark, path)
    by_status = layout.read(spark, path, status="Shipped")
    by_date = layout.read(spark, path, since, until)

    assert to_multiset(unfiltered) == to_multiset(orders)
    assert to_multiset(by_status) == to_multiset(orders.filter("status = 'Shipped'"))
    assert to_multiset(by_date) == to_multiset(
        orders.filter(col("order_date").between(since, until))
    )
    assert (
        max(get_scan_metric(by_status), get_scan_metric(by_date))
        < get_scan_metric(unfiltered) / 2
    )


def test_lookup_on_non_partition_column_skips_row_groups(spark, medium_dir, tmp_path):
    layout, path = LAYOUTS["customers"], str(tmp_path)
    customers = read_stored(spark, medium_dir, "customers")
    layout.write(customers, path)
    city = customers.first().city
    result_df = layout.read(spark, path, city=city)
    assert to_multiset(result_df) == to_multiset(customers.filter(col("city") == city))
    assert get_scan_metric(result_df, "numOutputRows") < customers.count() / 2


def test_reports_use_data_skipping_after_load_append_and_compaction(
    spark, medium_dir, tmp_path
):
    database = Database(spark, str(tmp_path))
    stored = {name: read_stored(spark, medium_dir, name) for name in LAYOUTS}
    incoming = {name: read_incoming_table(spark, medium_dir, name) for name in LAYOUTS}
    city = stored["customers"].first().city
    stages = [
        lambda: loading.load_stored(database, stored),
        lambda: loading.load_incoming(database, incoming, "july"),
        lambda: [database.compact(name) for name in LAYOUTS],
    ]
    for stage in stages:
        with fallback_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            stage()
        customers, products, orders = map(database.table, LAYOUTS)
        for table, report_df in [
            (customers, reports.city_customers(customers, city)),
            (customers, reports.state_cohort(customers)),
            (products, reports.products_above_price(products)),
            (orders, reports.orders_in_status(orders, "Cancelled")),
            (orders, reports.non_cancelled_orders(orders)),
            (orders, reports.orders_since(orders, date(2025, 7, 20))),
        ]:
            assert get_scan_metric(report_df, "numOutputRows") < 0.7 * table.count()
    database.reclaim()
    assert not any(map(database.unused_folders, LAYOUTS))
