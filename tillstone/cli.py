"""Command-line interface with one subcommand per job. Batch jobs print a short summary."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillstone.operators.profiling import null_counts, row_counts, shape
from tillstone.plans.catalog import exploration, listings
from tillstone.plans.catalog.export import export_clean_catalog
from tillstone.plans.shop import checks, lookups, mart, products, schema, transactions
from tillstone.plans.shop import loading as shop_loading
from tillstone.plans.shop import reports as shop_reports
from tillstone.plans.store import extract, history
from tillstone.plans.store import loading as store_loading
from tillstone.plans.store import reports as store_reports
from tillstone.session import build_session
from tillstone.sources import csv
from tillstone.sources.csv_records import FILE_NAME, RECORD_NO
from tillstone.sources.database import Database
from tillstone.sources.scratch import materialize
from tillstone.streaming import catalog as catalog_stream
from tillstone.streaming import shop as shop_stream
from tillstone.streaming import store as store_stream
from tillstone.streaming.current import Upkeep
from tillstone.streaming.runtime import read_file_stream

Job = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery]
Parameters = TypeVar("Parameters")


def _build_options(defaults: Parameters) -> dict[str, dict]:
    """Build an argparse option for each field of a parameter dataclass."""
    return {
        "--"
        + name.replace("_", "-"): {
            "type": date.fromisoformat if isinstance(value, date) else type(value),
            "default": value,
            "help": f"default: {value}",
        }
        for name, value in asdict(defaults).items()
    }


def _params_from_args(defaults: Parameters, args: Namespace) -> Parameters:
    return replace(defaults, **{name: getattr(args, name) for name in asdict(defaults)})


_REPORT_OPTIONS = _build_options(shop_reports.USUAL)
_EXPLORATION_OPTIONS = _build_options(exploration.DEFAULT_PARAMETERS)

_ARGUMENTS = {
    **_REPORT_OPTIONS,
    **_EXPLORATION_OPTIONS,
    "source": {"help": "the file or folder to read"},
    "input": {"help": "folder of shop_<table>.parquet and incoming_<table>.parquet"},
    "extract": {"help": "the sales extract: a file or folder of Parquet or headed CSV"},
    "orders": {"help": "Parquet log of incoming orders"},
    "items": {"help": "Parquet log of incoming order items"},
    "log": {"help": "Parquet log of incoming rows"},
    "output": {"help": "the folder to write to"},
    "namespace": {"help": "the name of the database"},
    "table": {"help": "the name of a table in the database"},
    "shop_table": {"choices": list(schema.SPECS)},
    "--location": {"help": "the database's folder, if not in the Spark warehouse"},
    "--run-id": {
        "required": True,
        "help": "names this change; it is applied only once",
    },
    "--date-format": {"help": "Spark pattern of the extract's dates, such as M/d/yyyy"},
    "--quantity": {
        "type": int,
        "default": 1,
        "help": "the units that total_amount covers",
    },
    "--single-line": {
        "action": "store_false",
        "dest": "multiline",
        "help": "take every line as a record, whatever its quotes",
    },
    "--where": {"required": True, "help": "SQL condition that picks the rows"},
    "--set": {"required": True, "action": "append", "metavar": "COLUMN=SQL"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: catch up"
    },
    "--files-per-increment": {
        "type": int,
        "help": "take at most this many new files at a time",
    },
    "--retained-commits": {
        "type": int,
        "default": Upkeep.retained_commits,
        "help": "keep merged folders for readers during so many further commits",
    },
    "--city": {"required": True, "help": "the city whose customers to look up"},
}
_DATABASE_ARGS = ("namespace", "--location")
_CHANGE_ARGS = (*_DATABASE_ARGS, "--run-id")
_EXTRACT_ARGS = ("extract", "--date-format")
_STREAM_ARGS = ("--every", "--files-per-increment")

_commands: dict[Job, tuple[str, ...]] = {}


def _register_command(*arguments: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand using its name, docstring and the given arguments."""

    def register(job: Job) -> Job:
        _commands[job] = arguments
        return job

    return register


def _get_database(spark: SparkSession, args: Namespace) -> Database:
    return Database.named(spark, args.namespace, args.location)


def _read_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    return extract.read_extract(spark, args.extract, args.date_format)


def _read_log(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(schema.SPECS[table].log_ddl).parquet(path)


def _read_log_stream(
    spark: SparkSession, args: Namespace, path: str, table: str
) -> DataFrame:
    return read_file_stream(
        spark, path, schema.SPECS[table].log_ddl, args.files_per_increment
    )


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).count().orderBy(*columns)


@_register_command("source", "--single-line")
def csv_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the columns, inferred types and null counts of CSV files with headers."""
    valid_df = csv.get_valid_rows(
        csv.read_csv(spark, args.source, multiline=args.multiline)
    )
    return null_counts(valid_df.drop(FILE_NAME, RECORD_NO))


@_register_command("source", "--rows", "--single-line")
def csv_ends(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first and last rows of CSV files with headers, in file name order."""
    valid_df = csv.get_valid_rows(
        csv.read_csv(spark, args.source, multiline=args.multiline)
    )
    preview_df = listings.head_and_tail(
        materialize(valid_df), [FILE_NAME, RECORD_NO], args.rows
    )
    return preview_df.drop(FILE_NAME, RECORD_NO)


@_register_command("source", "output", *_EXPLORATION_OPTIONS)
def catalog_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all catalog reports and the cleaned CSV from one folder of CSV files."""
    return exploration.run_reports(
        spark,
        args.source,
        args.output,
        _params_from_args(exploration.DEFAULT_PARAMETERS, args),
    )


@_register_command("source", "output", "--quantity", "--single-line")
def catalog_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a cleaned CSV, quarantined records and a data profile from scraped CSV files."""
    outputs = export_clean_catalog(
        spark, args.source, args.output, args.quantity, args.multiline
    )
    return outputs.profile


@_register_command("input", *_CHANGE_ARGS)
def shop_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the shop database and load stored and incoming rows, parent tables first."""
    stored = {
        name: schema.read_stored(spark, args.input, name) for name in schema.SPECS
    }
    incoming = {
        name: schema.read_incoming_table(spark, args.input, name)
        for name in schema.SPECS
    }
    verdicts = shop_loading.load_database(
        _get_database(spark, args), stored, incoming, args.run_id
    )
    return _count_by(verdicts, "table_name", "verdict")


@_register_command(*_DATABASE_ARGS, "input", "output")
def shop_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate incoming rows and write all rule violations without modifying the database."""
    snapshot = _get_database(spark, args).snapshot()
    incoming = {
        name: schema.read_incoming_table(spark, args.input, name)
        for name in schema.SPECS
    }
    return checks.audit(
        incoming, {name: snapshot.table(name) for name in incoming}, args.output
    )


@_register_command(*_CHANGE_ARGS, "shop_table", "log")
def shop_append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append each batch of rows to a table atomically."""
    spec = schema.SPECS[args.shop_table]
    incoming = _read_log(spark, args.log, args.shop_table)
    verdicts = shop_loading.append_batches(
        _get_database(spark, args), spec, incoming, args.run_id
    )
    return _count_by(verdicts, "verdict")


@_register_command(*_CHANGE_ARGS, "orders", "items")
def shop_place_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply order transactions sequentially: insert orders and items and reduce stock."""
    orders = _read_log(spark, args.orders, "orders")
    items = _read_log(spark, args.items, "order_items")
    outcomes = transactions.place_orders(
        _get_database(spark, args), orders, items, args.run_id
    )
    return _count_by(outcomes, "is_committed", "reason")


@_register_command(*_CHANGE_ARGS, "items")
def shop_reduce_stock(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduct ordered quantities from stock, rejecting updates that would make it negative."""
    items = _read_log(spark, args.items, "order_items")
    return _count_by(
        products.reduce_stock(_get_database(spark, args), items, args.run_id),
        "is_refused",
    )


@_register_command(*_CHANGE_ARGS, "log")
def shop_upsert_products(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a product feed into the product table."""
    feed = _read_log(spark, args.log, "products")
    merged = products.upsert_products(_get_database(spark, args), feed, args.run_id)
    return _count_by(merged, "merge_action")


@_register_command(*_CHANGE_ARGS, "--where", "--set")
def shop_update_products(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the products that match a condition."""
    pairs = (assignment.partition("=") for assignment in args.set)
    assignments = {name.strip(): expr(value) for name, _, value in pairs}
    database = _get_database(spark, args)
    return shape(
        products.update_products(database, expr(args.where), assignments, args.run_id)
    )


@_register_command(*_DATABASE_ARGS, "output", *_REPORT_OPTIONS)
def shop_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all shop reports from a single database snapshot."""
    parameters = _params_from_args(shop_reports.USUAL, args)
    return shop_reports.run_reports(_get_database(spark, args), args.output, parameters)


@_register_command(*_DATABASE_ARGS, "output")
def shop_sales_mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a denormalized sales table and its monthly summary from a single database snapshot."""
    return shape(mart.write_sales_mart(_get_database(spark, args), args.output))


@_register_command(*_DATABASE_ARGS, "--city", *_REPORT_OPTIONS)
def shop_find(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count rows matching the city, state, category, status and date lookups in the live tables."""
    snapshot = _get_database(spark, args).snapshot()
    return lookups.run_live_lookups(
        snapshot, args.city, _params_from_args(shop_reports.USUAL, args)
    )


@_register_command(*_DATABASE_ARGS, "output")
def shop_lookups(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write copies of the tables optimized for lookups by location, category, status and date."""
    snapshot = _get_database(spark, args).snapshot()
    tables = {name: snapshot.table(name) for name in lookups.LAYOUTS}
    values = lookups.write_lookup_tables(spark, tables, args.output)
    return _count_by(values, "table_name", "column_name")


@_register_command("source", "output", "--date-format")
def store_csv_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load sales extract CSV files into a typed table, quarantining malformed records."""
    loaded = extract.load_csv_extract(spark, args.source, args.output, args.date_format)
    return row_counts(loaded._asdict(), "folder")


@_register_command(*_EXTRACT_ARGS, *_DATABASE_ARGS)
def store_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a full sales extract into customer, order-line and product tables."""
    loaded = store_loading.load_extract(
        _get_database(spark, args), _read_extract(spark, args)
    )
    return store_loading.table_sizes(loaded)


@_register_command(*_EXTRACT_ARGS, *_DATABASE_ARGS)
def store_add_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append new rows from a later extract to the customer, order-line and product tables."""
    return store_loading.append_delivery(
        _get_database(spark, args), _read_extract(spark, args)
    )


@_register_command(*_EXTRACT_ARGS, *_DATABASE_ARGS)
def store_current_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the current name and address for each customer ID from an extract (SCD Type 1)."""
    database = _get_database(spark, args)
    return shape(
        store_loading.merge_current_customers(database, _read_extract(spark, args))
    )


@_register_command(*_EXTRACT_ARGS, *_DATABASE_ARGS)
def store_customer_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge an extract into each customer's name and address history (SCD Type 2)."""
    return shape(
        history.merge_history(_get_database(spark, args), _read_extract(spark, args))
    )


@_register_command(*_EXTRACT_ARGS, "output")
def store_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a sales extract and write all customer reports."""
    return store_reports.run_reports(_read_extract(spark, args), args.output)


@_register_command(*_EXTRACT_ARGS, "output")
def store_insights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the report of top, bottom, single-order-line and above-average customers."""
    return shape(
        store_reports.write_customer_insights(_read_extract(spark, args), args.output)
    )


@_register_command("source", "output", "--quantity", *_STREAM_ARGS)
def stream_catalog_clean(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Clean, deduplicate and append listings from a Parquet file stream."""
    stream_df = read_file_stream(
        spark, args.source, listings.LISTING_SCHEMA, args.files_per_increment
    )
    return catalog_stream.clean_listings(
        stream_df, args.output, args.quantity, args.every
    )


@_register_command("source", *_DATABASE_ARGS, *_STREAM_ARGS, "--retained-commits")
def stream_customer_totals(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update customer totals from a stream of sales extract Parquet files."""
    stream_df = read_file_stream(
        spark, args.source, extract.EXTRACT_SCHEMA, args.files_per_increment
    )
    policy = Upkeep(retained_commits=args.retained_commits)
    return store_stream.track_customer_totals(
        stream_df, _get_database(spark, args), args.every, policy
    )


@_register_command("orders", *_DATABASE_ARGS, *_STREAM_ARGS, "--retained-commits")
def stream_daily_status(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the count and value of incoming orders by day and status."""
    orders = _read_log_stream(spark, args, args.orders, "orders")
    policy = Upkeep(retained_commits=args.retained_commits)
    return shop_stream.track_daily_status(
        orders, _get_database(spark, args), args.every, policy
    )


@_register_command("orders", *_DATABASE_ARGS, *_STREAM_ARGS)
def stream_order_intake(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Validate incoming orders, appending valid rows and quarantining the rest."""
    orders = _read_log_stream(spark, args, args.orders, "orders")
    return shop_stream.ingest_orders(orders, _get_database(spark, args), args.every)


@_register_command("orders", "items", *_DATABASE_ARGS, *_STREAM_ARGS)
def stream_match_items(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join the order and order item streams, regardless of arrival order."""
    orders = _read_log_stream(spark, args, args.orders, "orders")
    items = _read_log_stream(spark, args, args.items, "order_items")
    return shop_stream.match_items(
        orders, items, _get_database(spark, args), every=args.every
    )


@_register_command(*_DATABASE_ARGS, "table")
def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table fragmented by many small appends."""
    return shape(_get_database(spark, args).compact(args.table).table(args.table))


@_register_command(*_DATABASE_ARGS, "table")
def unused_folders(spark: SparkSession, args: Namespace) -> DataFrame:
    """List table folders not referenced by the latest commit, without deleting them."""
    folders = _get_database(spark, args).unused_folders(args.table)
    return spark.createDataFrame(zip(folders), "folder string")


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = ArgumentParser(
        prog="tillstone", description="Retail data jobs on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in _commands.items():
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark settings come from spark-submit or spark-defaults.conf."""
    args = build_parser().parse_args(argv)
    result = args.job(build_session(), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(100, truncate=False)
