"""Streaming jobs over the shop's logs. Late-arriving rows are never dropped for lateness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    sequence,
    timestamp_diff,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstone.operators.admission import validate_rows
from tillstone.operators.changes import filter_to_value_range
from tillstone.operators.combining import union_by_name
from tillstone.operators.constraints import (
    BATCH_ID,
    ENTRY_NO,
    RECEIVED_AT,
    apply_defaults,
    cast_to_table_schema,
    is_malformed,
)
from tillstone.operators.joins import join_many_to_many, lookup
from tillstone.plans.shop.loading import route_rows
from tillstone.plans.shop.reports import order_totals
from tillstone.plans.shop.schema import CUSTOMERS, ORDERS, PRODUCTS
from tillstone.sources.database import Database, IdempotencyKey, Snapshot
from tillstone.sources.scratch import temporary_tables
from tillstone.streaming.current import CurrentTable, Upkeep
from tillstone.streaming.runtime import Commit, start_exactly_once_query

DAILY_STATUS = CurrentTable("daily_status", ("received_day", "status"))
INTAKE_VERDICTS = "intake_verdicts"
ORDER_ITEM_PAIRS = "order_item_pairs"

_VERDICT_SCHEMA = "entry_no bigint, order_id bigint, customer_id bigint, verdict string"
_PAIR_SCHEMA = """
    order_entry_no bigint, item_entry_no bigint, order_id bigint, product_id bigint,
    product_name string, quantity bigint, unit_price decimal(18,2)
"""
_ARRIVALS_TABLE = "order_item_arrivals"


def track_daily_status(
    orders_df: DataFrame,
    database: Database,
    every: str | None = None,
    policy: Upkeep = Upkeep(),
) -> StreamingQuery:
    """Maintain the count and total value of well-formed orders by received date and status.

    This measures ingestion volume, so duplicate orders are counted. The state is one row per
    date and status, small enough to retain without a watermark.
    """
    well_formed_df = apply_defaults(orders_df, ORDERS).filter(~is_malformed(ORDERS))
    dated_df = well_formed_df.withColumn("received_day", col(RECEIVED_AT).cast("date"))
    summary_df = order_totals(
        cast_to_table_schema(dated_df, ORDERS, keep=["received_day"]),
        *DAILY_STATUS.keys,
    )
    return DAILY_STATUS.follow(summary_df, database, every, policy)


def ingest_orders(
    orders_df: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Append valid orders to the orders table and quarantine the rest, in arrival order.

    Each row's validation result is written to ``intake_verdicts``. Previously accepted IDs are
    looked up in the orders table itself, so the stream is stateless.
    """

    def ingest_batch(batch_df: DataFrame, snapshot: Snapshot, commit: Commit) -> None:
        def filter_to_batch_keys(table: str, join_key: str) -> DataFrame:
            # A small micro-batch's keys are broadcast, which avoids shuffling the stored table.
            return snapshot.table(table).join(
                batch_df.select(join_key).distinct(), join_key, "semi"
            )

        incoming_df = apply_defaults(batch_df, ORDERS)
        parent_tables = {
            CUSTOMERS.name: filter_to_batch_keys(CUSTOMERS.name, "customer_id")
        }
        existing_df = filter_to_value_range(
            filter_to_batch_keys(ORDERS.name, "order_id"), batch_df, "order_id"
        )
        with temporary_tables(database.spark) as materialize_temp:
            validated_df = validate_rows(
                incoming_df, ORDERS, existing_df, parent_tables, materialize_temp
            )
            verdicts_df = validated_df.select(
                ENTRY_NO, "order_id", "customer_id", "verdict"
            )
            appends = route_rows(
                validated_df, ORDERS, IdempotencyKey("stream", INTAKE_VERDICTS)
            )
            commit({**appends, INTAKE_VERDICTS: verdicts_df})

    database.create_tables({INTAKE_VERDICTS: StructType.fromDDL(_VERDICT_SCHEMA)})
    return start_exactly_once_query(
        orders_df.writeStream, database, INTAKE_VERDICTS, ingest_batch, every
    )


def match_items(
    orders_df: DataFrame,
    items_df: DataFrame,
    database: Database,
    tolerance: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Join orders to their items and append each pair to ``order_item_pairs``, exactly once.

    Rows match on order ID and batch ID when their received timestamps differ by at most
    ``tolerance``. They may arrive out of order and arbitrarily late. A stream-stream join would
    have to drop late rows or keep unbounded state, so earlier rows are stored in a table instead.
    Each micro-batch reads only the range of batch IDs that it covers from that table.
    """
    schema = StructType.fromDDL(_PAIR_SCHEMA)

    def join_batch(batch_df: DataFrame, snapshot: Snapshot, commit: Commit) -> None:
        history_df = filter_to_value_range(
            snapshot.table(_ARRIVALS_TABLE), batch_df, BATCH_ID
        )
        pairs_df = union_by_name(
            [
                _join_orders_to_items(
                    union_by_name([history_df, batch_df]), batch_df, tolerance
                ),
                _join_orders_to_items(batch_df, history_df, tolerance),
            ]
        )
        products_df = snapshot.table(PRODUCTS.name).select("product_id", "product_name")
        enriched_df = lookup(
            pairs_df,
            products_df,
            "product_id",
            "left",
            sample_from=union_by_name([history_df, batch_df]),
        )
        commit(
            {
                _ARRIVALS_TABLE: batch_df,
                ORDER_ITEM_PAIRS: enriched_df.select(schema.names),
            }
        )

    common_cols = [BATCH_ID, "order_id", RECEIVED_AT]
    item_cols = ["product_id", "quantity", "unit_price"]
    arrivals_df = union_by_name(
        [
            orders_df.select(*common_cols, col(ENTRY_NO).alias("order_entry_no")),
            items_df.select(
                *common_cols, col(ENTRY_NO).alias("item_entry_no"), *item_cols
            ),
        ]
    ).dropna(subset="order_id")
    database.create_tables(
        {_ARRIVALS_TABLE: arrivals_df.schema, ORDER_ITEM_PAIRS: schema}
    )
    return start_exactly_once_query(
        arrivals_df.writeStream, database, ORDER_ITEM_PAIRS, join_batch, every
    )


def _join_orders_to_items(
    order_source_df: DataFrame, item_source_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Range join the orders in ``order_source_df`` to their items in ``item_source_df``.

    Timestamps are grouped into bins of width ``tolerance``, and the bin is part of the join key. An
    order is only compared with items in its own and both adjacent bins, however often its ID recurs.
    """
    received_at = col(RECEIVED_AT)
    ordered_at = col("ordered_at")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    bin_width = lit(max(tolerance // timedelta(microseconds=1), 1))
    time_bin = call_function(
        "div", timestamp_diff("microsecond", epoch, received_at), bin_width
    )
    orders_df = order_source_df.dropna(subset="order_entry_no").select(
        BATCH_ID,
        "order_id",
        explode(sequence(time_bin - 1, time_bin + 1)).alias("period"),
        "order_entry_no",
        received_at.alias("ordered_at"),
    )
    items_df = item_source_df.dropna(subset="item_entry_no").drop("order_entry_no")
    candidates_df = join_many_to_many(
        items_df.withColumn("period", time_bin),
        orders_df,
        [BATCH_ID, "order_id", "period"],
    )
    return candidates_df.filter(
        received_at.between(ordered_at - tolerance, ordered_at + tolerance)
    )
