"""End-to-end tests that run CLI commands in sequence, as an operator would."""

from __future__ import annotations

import re

import pytest

from tests.odd_tables import CSV_HEADER
from tests.support import assert_matches_sql, records
from tillstone.cli import main
from tillstone.plans.store import sql as store_sql
from tillstone.sources.scratch import unique_name
from tillstone.streaming import sql as stream_sql


def run(*args):
    main([str(arg) for arg in args])


def test_catalog_commands(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(f"{CSV_HEADER}\n1,Mug,,mugs,4.5,3,10,,10,,,,,\n")
    run("csv-profile", tmp_path / "in.csv")
    assert "ratings_count" in capsys.readouterr().out
    run("catalog-clean", tmp_path / "in.csv", tmp_path / "out", "--quantity", 3)
    assert (
        spark.read.csv(f"{tmp_path}/out/listings", header=True).first().total_amount
        == "30.0"
    )


def test_head_and_tail_follow_file_and_record_order(spark, tmp_path, capsys):
    source = tmp_path / "scraped"
    source.mkdir()
    for name, titles in {"b": ["Jug", "Pot"], "a": ["Mug", "Cup"]}.items():
        listings = (f"1,{title},,mugs,4.5,3,10,,10,,,,," for title in titles)
        (source / name).write_text("\n".join([CSV_HEADER, *listings, "stray"]))
    run("csv-ends", source, "--rows", 1)
    matches = re.findall(r"(head|tail).*(Mug|Cup|Jug|Pot)", capsys.readouterr().out)
    assert matches == [("head", "Mug"), ("tail", "Pot")]
    run("catalog-report", source, tmp_path / "out", "--rows", 1, "--rating-above", 4.5)
    assert spark.read.parquet(f"{tmp_path}/out/catalog_tail").first().title == "Pot"
    assert spark.read.parquet(f"{tmp_path}/out/catalog_high_rating").isEmpty()


def test_shop_commands_share_one_database(spark, small_dir, odd_dir, tmp_path):
    shop = unique_name("shop")
    customers, products, orders, items = (
        f"{odd_dir}/incoming_{name}.parquet"
        for name in ("customers", "products", "orders", "order_items")
    )
    run("shop-load", small_dir, shop, "--run-id", "load")
    run("shop-audit", shop, odd_dir, tmp_path / "audit")
    run("shop-append", shop, "customers", customers, "--run-id", "append")
    run("shop-upsert-products", shop, products, "--run-id", "feed")
    run("shop-place-orders", shop, orders, items, "--run-id", "place")
    run("shop-reduce-stock", shop, items, "--run-id", "reduce")
    update_args = (
        "--where",
        "product_id = 1001",
        "--set",
        "category='Kites'",
        "--run-id",
        "update",
    )
    run("shop-update-products", shop, *update_args)
    run("stream-order-intake", orders, shop)
    run("stream-daily-status", orders, shop)
    run("stream-match-items", orders, items, shop)
    run("compact", shop, "orders")
    run("unused-folders", shop, "orders")
    run("shop-find", shop, "--city", "Aville")
    run("shop-sales-mart", shop, tmp_path / "mart")
    run("shop-lookups", shop, tmp_path / "lookups")
    run(
        "shop-report",
        shop,
        tmp_path / "reports",
        "--category",
        "Kites",
        "--price-above",
        "0",
    )

    above_price_df = spark.read.parquet(f"{tmp_path}/reports/shop_costly_products")
    assert [row.product_id for row in above_price_df.collect()] == [1001]
    order_count = (
        spark.read.parquet(f"{tmp_path}/reports/shop_order_count").first().total_orders
    )
    assert (
        order_count
        == spark.table(f"{shop}.orders").count()
        > len(records(small_dir, "shop_orders"))
    )
    assert_matches_sql(
        spark.table(f"{shop}.daily_status"), odd_dir, stream_sql.STATUS_SUMMARY
    )


def test_store_commands(spark, small_dir, tmp_path):
    store = unique_name("store")
    extract = f"{small_dir}/store_raw.parquet"
    database_args = (store, "--location", tmp_path / "base")
    for command in ("store-load", "store-add-delivery", "store-current-customers"):
        run(command, extract, *database_args)
    run("store-customer-history", extract, *database_args)
    run("stream-customer-totals", extract, *database_args)
    run("store-insights", extract, tmp_path)
    run("store-report", extract, tmp_path / "run")

    outputs = {
        store_sql.SPLIT_ORDERS: spark.table(f"{store}.orders"),
        store_sql.CUSTOMER_HISTORY: spark.table(f"{store}.customer_history"),
        stream_sql.CUSTOMER_TOTALS: spark.table(f"{store}.customer_totals"),
        store_sql.CUSTOMER_INSIGHTS: spark.read.parquet(
            f"{tmp_path}/customer_insights"
        ),
        store_sql.LEADERBOARD: spark.read.parquet(
            f"{tmp_path}/run/reports/store_leaderboard"
        ),
    }
    for sql, df in outputs.items():
        assert_matches_sql(df, small_dir, sql)


def test_write_command_requires_run_id(capsys):
    with pytest.raises(SystemExit):
        run("shop-reduce-stock", "shop", "items.parquet")
    assert "--run-id" in capsys.readouterr().err
