"""Jobs that load rows into the shop database and enforce its constraints.

Each job is idempotent on a ``run_id`` that identifies the load. A rerun with the same id executes
only the uncommitted steps and returns the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstone.operators.admission import ACCEPTED, validate_batches, validate_rows
from tillstone.operators.changes import rows_not_in
from tillstone.operators.cleaning import require_columns
from tillstone.operators.combining import union_by_name
from tillstone.operators.constraints import (
    ENTRY_NO,
    TableSpec,
    apply_defaults,
    cast_to_table_schema,
)
from tillstone.plans.shop.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SPECS,
    Tables,
    declare_tables,
    read_parent_tables,
)
from tillstone.session import run_concurrently
from tillstone.sources.database import Database, IdempotencyKey, Snapshot
from tillstone.sources.scratch import materialize, temporary_tables
from tillstone.sources.tables import cast_by_position

LOAD_VERDICTS = "load_verdicts"

_LOAD_STAGES = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS,))


def quarantine_table_name(spec: TableSpec) -> str:
    """Return the table name for rejected log rows, stored with defaults applied and a verdict."""
    return f"{spec.name}_quarantine"


def route_rows(
    validated: DataFrame, spec: TableSpec, run: IdempotencyKey
) -> dict[str, DataFrame]:
    """Build appends that route accepted rows to the target table and the rest to quarantine."""
    is_accepted = col("verdict") == ACCEPTED
    return {
        spec.name: cast_to_table_schema(validated.filter(is_accepted), spec),
        quarantine_table_name(spec): run.tag(validated.filter(~is_accepted)),
    }


def load_database(
    database: Database, stored: Tables, logs: Tables, run_id: str
) -> DataFrame:
    """Create the tables and load stored, then incoming rows; return a verdict per incoming row."""
    load_stored(database, stored)
    return load_incoming(database, logs, run_id)


def load_stored(database: Database, stored: Tables) -> Snapshot:
    """Create the tables and load the stored rows unchanged, exactly once.

    The commit records this step, so idempotency does not depend on earlier appends or rejections.
    If a table already has a different row with a stored row's primary key, nothing is loaded.
    """
    snapshot = declare_tables(database, stored)
    run = IdempotencyKey("load_stored", ",".join(sorted(stored)))
    if snapshot.has_applied(run):
        return snapshot
    appends = {
        name: _find_unloaded_rows(snapshot, SPECS[name], df)
        for name, df in stored.items()
    }
    return database.commit(snapshot, appends, run=run)


def load_incoming(database: Database, logs: Tables, run_id: str) -> DataFrame:
    """Load or quarantine each log row, parent tables first; return a verdict per row.

    Rows are validated individually against the data already loaded, so a rejection cascades from
    a customer to their orders and order items. Verdicts are stored in ``load_verdicts``.
    """
    snapshot = database.snapshot()
    for step, stage in enumerate(_LOAD_STAGES):
        run = IdempotencyKey("load", run_id, step)
        specs = [spec for spec in stage if spec.name in logs]
        if specs and not snapshot.has_applied(run):
            with temporary_tables(database.spark) as materialize_temp:
                appends = _build_stage_appends(
                    snapshot, specs, logs, run, materialize_temp
                )
                snapshot = database.commit(snapshot, appends, run=run)
    return snapshot.rows_of(run, LOAD_VERDICTS)


def append_batches(
    database: Database, spec: TableSpec, log: DataFrame, run_id: str
) -> DataFrame:
    """Append each batch of a log atomically; return a verdict per batch.

    Verdicts are stored in ``<table>_batches``, and the violations of rejected batches in
    ``<table>_violations``.
    """
    verdicts_table = f"{spec.name}_batches"
    run = IdempotencyKey(f"append_{spec.name}", run_id)
    snapshot = database.snapshot()
    if not snapshot.has_applied(run):
        incoming = apply_defaults(log, spec)
        result = validate_batches(
            incoming,
            spec,
            snapshot.table(spec.name),
            read_parent_tables(snapshot, spec),
        )
        appends = {
            spec.name: cast_to_table_schema(result.accepted, spec),
            verdicts_table: run.tag(result.verdicts),
            f"{spec.name}_violations": run.tag(result.violations),
        }
        snapshot = database.commit(snapshot, appends, run=run)
    return snapshot.rows_of(run, verdicts_table)


def create_batch_log(
    spark: SparkSession,
    spec: TableSpec,
    rows: Sequence[Mapping[str, object]],
    received_at: datetime | None = None,
) -> DataFrame:
    """Build a single-batch log from a few literal rows, like the values of one ``INSERT``.

    Omitted columns get their defaults on load; an omitted order date defaults to today.
    """
    names = [column.name for column in spec.columns]
    require_columns(names, {name for row in rows for name in row})
    timestamp = received_at or datetime.now(UTC).replace(tzinfo=None)

    def to_string_array(values: Sequence[object]) -> pa.Array:
        return pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )

    omitted = [[name for name in names if name not in row] for row in rows]
    arrays = [
        to_string_array(range(len(rows))),
        to_string_array([0] * len(rows)),
        to_string_array([timestamp] * len(rows)),
        *(to_string_array([row.get(name) for row in rows]) for name in names),
        pa.array(omitted, pa.list_(pa.string())),
    ]
    schema = StructType.fromDDL(spec.log_ddl)
    return cast_by_position(
        spark.createDataFrame(pa.table(arrays, schema.names)), schema
    )


def _find_unloaded_rows(
    snapshot: Snapshot, spec: TableSpec, stored: DataFrame
) -> DataFrame:
    if not snapshot.parts[spec.name]:
        return stored
    existing = snapshot.table(spec.name)
    key = spec.primary_key.name
    unloaded = materialize(rows_not_in(stored, existing))
    if conflict := unloaded.join(existing, key, "semi").first():
        raise ValueError(
            f"{spec.name} already holds another row with {key} {conflict[key]}"
        )
    return unloaded


def _build_stage_appends(
    snapshot: Snapshot,
    specs: Sequence[TableSpec],
    logs: Tables,
    run: IdempotencyKey,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Build the appends for one load stage, whose tables must not depend on each other."""

    def validate_table(spec: TableSpec) -> DataFrame:
        incoming = apply_defaults(logs[spec.name], spec)
        return validate_rows(
            incoming,
            spec,
            snapshot.table(spec.name),
            read_parent_tables(snapshot, spec),
            materialize_temp,
        )

    appends, verdicts = {}, []
    for spec, validated in zip(
        specs, run_concurrently(snapshot.spark, validate_table, specs)
    ):
        appends |= route_rows(validated, spec, run)
        row_key = col(spec.primary_key.name).alias("row_key")
        table_name = lit(spec.name).alias("table_name")
        verdicts.append(validated.select(table_name, ENTRY_NO, row_key, "verdict"))
    return {**appends, LOAD_VERDICTS: run.tag(union_by_name(verdicts))}
