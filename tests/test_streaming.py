"""Streaming results are independent of micro-batch boundaries and failure points."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error, spark_partition_id, when

from tests.odd_tables import SCHEMAS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    counting_work,
    records,
    write_parquet,
)
from tillstone.plans.shop.queries import create_scratch_database
from tillstone.sources.database import Database
from tillstone.streaming import catalog, shop, sql, store
from tillstone.streaming.current import Upkeep
from tillstone.streaming.runtime import FULL_HASH_BYTES, read_file_stream

NUM_BATCHES = 3


class LandingDirectory:
    """A streaming source directory that receives a table's rows one batch at a time."""

    def __init__(self, spark, data_dir, table, tmp_path, in_entry_order=False):
        self.rows = records(data_dir, table)
        if in_entry_order:
            self.rows.sort(key=lambda row: row["entry_no"])
        else:
            Random(0).shuffle(self.rows)
        self.schema = SCHEMAS[table]
        self.folder = tmp_path / table
        self.folder.mkdir()
        self.stream = read_file_stream(
            spark, str(self.folder), self.schema, files_per_increment=1
        )

    def deliver(self, batch_index):
        start, end = (
            len(self.rows) * i // NUM_BATCHES for i in (batch_index, batch_index + 1)
        )
        write_parquet(
            self.folder / f"{batch_index}.parquet", self.schema, self.rows[start:end]
        )


def run_with_restarts(start_query, *sources):
    """Restart the query for each batch, injecting one failure before a commit and one after."""
    commit = Database.commit

    def fail_before_commit(*_, **__):
        raise OSError("stopped")

    def fail_after_commit(*args, **kwargs):
        commit(*args, **kwargs)
        raise OSError("stopped")

    for batch_index, failing_commit in enumerate(
        [fail_before_commit, fail_after_commit, None]
    ):
        for source in sources:
            source.deliver(batch_index)
        if failing_commit:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Database, "commit", failing_commit)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture
def database(spark, odd_dir):
    return create_scratch_database(spark, odd_dir)


def test_each_cleaned_listing_is_appended_once(spark, odd_dir, tmp_path):
    source = LandingDirectory(spark, odd_dir, "catalog_raw", tmp_path)
    for batch_index in range(NUM_BATCHES):
        source.deliver(batch_index)
        catalog.clean_listings(source.stream, f"{tmp_path}/out").awaitTermination()
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/listings"), odd_dir, sql.CATALOG_CLEAN
    )


def test_cleaning_recovers_from_mid_batch_failure(spark, odd_dir, tmp_path):
    original_cleaned_stream = catalog.cleaned_stream

    def clean_with_task_failure(*args):
        failure = when(spark_partition_id() == 7, raise_error("stopped"))
        return original_cleaned_stream(*args).filter(failure.isNull())

    source = LandingDirectory(spark, odd_dir, "catalog_raw", tmp_path)
    for batch_index in range(NUM_BATCHES):
        source.deliver(batch_index)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(catalog, "cleaned_stream", clean_with_task_failure)
        with pytest.raises(StreamingQueryException, match="stopped"):
            catalog.clean_listings(source.stream, f"{tmp_path}/out").awaitTermination()
    catalog.clean_listings(source.stream, f"{tmp_path}/out").awaitTermination()
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/listings"), odd_dir, sql.CATALOG_CLEAN
    )


def test_compacting_small_batches_does_not_rewrite_base_totals(spark, tmp_path):
    schema = SCHEMAS["store_raw"]
    source_dir = tmp_path / "inbox"
    initial_rows = [
        {"row_id": n, "customer_id": f"c{n}", "sales": 1.0} for n in range(3000)
    ]
    write_parquet(source_dir / "all.parquet", schema, initial_rows)
    stream_df = read_file_stream(spark, str(source_dir), schema, files_per_increment=1)
    database = Database(spark, str(tmp_path / "base"))
    changes_table = store.CUSTOMER_TOTALS.changes
    policy = Upkeep(max_folders=2, retained_commits=0)
    store.track_customer_totals(stream_df, database, upkeep=policy).awaitTermination()
    (base_dir,) = database.snapshot().parts[changes_table]

    for row_id in (-1, -2, -3):
        row = {"row_id": row_id, "customer_id": "c7", "sales": 2.5}
        write_parquet(source_dir / f"{row_id}.parquet", schema, [row])
    store.track_customer_totals(stream_df, database, upkeep=policy).awaitTermination()

    unchanged_dir, compacted_dir = database.snapshot().parts[changes_table]
    assert (unchanged_dir, spark.read.parquet(compacted_dir).count()) == (base_dir, 1)
    assert database.unused_folders(changes_table) == []
    other_totals = [(f"c{n}", 1, 1.0, 1.0) for n in range(3000) if n != 7]
    assert to_multiset(store.CUSTOMER_TOTALS.read(database)) == to_multiset(
        [*other_totals, ("c7", 4, 8.5, 2.5)]
    )


def test_customer_totals_count_each_line_once(spark, odd_dir, tmp_path, database):
    source = LandingDirectory(spark, odd_dir, "store_raw", tmp_path)
    run_with_restarts(
        lambda: store.track_customer_totals(source.stream, database), source
    )
    assert_matches_sql(
        store.CUSTOMER_TOTALS.read(database), odd_dir, sql.CUSTOMER_TOTALS
    )


def test_shuffle_bytes_per_row_are_below_full_hash_size(spark, tmp_path):
    schema = SCHEMAS["store_raw"]
    rows = [{"row_id": n, "customer_id": "c", "sales": 1.0} for n in range(5000)]
    stream_df = read_file_stream(
        spark, write_parquet(tmp_path / "inbox", schema, rows), schema
    )
    database = Database(spark, str(tmp_path / "base"))
    with counting_work(spark) as metrics:
        store.track_customer_totals(stream_df, database).awaitTermination()
    assert 0 < metrics.shuffle_bytes < FULL_HASH_BYTES * len(rows)
    assert to_multiset(store.CUSTOMER_TOTALS.read(database)) == to_multiset(
        [("c", 5000, 5000.0, 1.0)]
    )


@pytest.mark.parametrize("began_with_whole_fingerprints", [False, True])
def test_customer_totals_deduplicate_across_restarts(
    spark, tmp_path, began_with_whole_fingerprints
):
    schema = SCHEMAS["store_raw"]
    source_dir = tmp_path / "inbox"
    rows = [
        {"row_id": 1, "customer_id": "a", "sales": 2.0},
        {"row_id": 1, "customer_id": "a", "sales": 2.0, "order_id": ""},
        {"row_id": 2, "customer_id": None, "sales": 9.0},
        {"customer_id": "", "sales": float("nan")},
        {"customer_id": ""},
    ]
    write_parquet(source_dir / "first.parquet", schema, rows * 2)
    stream_df = read_file_stream(spark, str(source_dir), schema)
    database = Database(spark, str(tmp_path / "base"))
    with pytest.MonkeyPatch.context() as patch:
        if began_with_whole_fingerprints:
            patch.setattr(store, "recorded_key_bytes", lambda *_: FULL_HASH_BYTES)
        store.track_customer_totals(stream_df, database).awaitTermination()

    new_row = {"row_id": 3, "customer_id": "a", "sales": 3.0}
    write_parquet(source_dir / "again.parquet", schema, [*rows, new_row])
    store.track_customer_totals(stream_df, database).awaitTermination()
    expected = [("a", 3, 7.0, 3.0), ("", 2, None, None)]
    assert to_multiset(store.CUSTOMER_TOTALS.read(database)) == to_multiset(expected)


def test_late_orders_are_aggregated_by_event_date(spark, odd_dir, tmp_path, database):
    source = LandingDirectory(spark, odd_dir, "incoming_orders", tmp_path)
    run_with_restarts(lambda: shop.track_daily_status(source.stream, database), source)
    assert_matches_sql(shop.DAILY_STATUS.read(database), odd_dir, sql.STATUS_SUMMARY)


def test_every_order_is_either_appended_or_quarantined(
    spark, odd_dir, tmp_path, database
):
    source = LandingDirectory(
        spark, odd_dir, "incoming_orders", tmp_path, in_entry_order=True
    )
    existing_ids = to_multiset(database.table("orders").select("order_id"))
    run_with_restarts(lambda: shop.ingest_orders(source.stream, database), source)

    verdicts = database.table(shop.INTAKE_VERDICTS)
    assert_matches_sql(verdicts, odd_dir, sql.ORDER_INTAKE)
    accepted_ids = to_multiset(
        verdicts.filter("verdict = 'accepted'").select("order_id")
    )
    assert (
        to_multiset(database.table("orders").select("order_id"))
        == existing_ids + accepted_ids
    )
    quarantine = database.table("orders_quarantine").select(verdicts.columns)
    assert to_multiset(quarantine) == to_multiset(
        verdicts.filter("verdict <> 'accepted'")
    )


def test_orders_and_items_join_regardless_of_arrival_order(
    spark, odd_dir, tmp_path, database
):
    orders = LandingDirectory(spark, odd_dir, "incoming_orders", tmp_path)
    items = LandingDirectory(spark, odd_dir, "incoming_order_items", tmp_path)
    run_with_restarts(
        lambda: shop.match_items(orders.stream, items.stream, database), orders, items
    )
    assert_matches_sql(
        database.table(shop.ORDER_ITEM_PAIRS), odd_dir, sql.ORDER_ITEM_MATCH
    )


def test_many_to_many_join_matches_only_within_time_window(
    spark, tmp_path, database, as_if_large
):
    timestamps = [
        datetime(1969, 12, 27) + timedelta(hours=8 * step) for step in range(30)
    ] * 2
    timestamps.append(timestamps[3] + timedelta(microseconds=1))
    rows = [
        {"entry_no": entry_no, "batch_id": 1, "order_id": 1, "received_at": timestamp}
        for entry_no, timestamp in enumerate(timestamps)
    ]
    streams = [
        read_file_stream(
            spark, write_parquet(tmp_path / table, SCHEMAS[table], rows), SCHEMAS[table]
        )
        for table in ("incoming_orders", "incoming_order_items")
    ]
    shop.match_items(*streams, database).awaitTermination()
    pairs = database.table(shop.ORDER_ITEM_PAIRS).select(
        "order_entry_no", "item_entry_no"
    )
    assert to_multiset(pairs) == to_multiset(
        (order_entry_no, item_entry_no)
        for order_entry_no, order_time in enumerate(timestamps)
        for item_entry_no, item_time in enumerate(timestamps)
        if abs(order_time - item_time) <= timedelta(hours=24)
    )
