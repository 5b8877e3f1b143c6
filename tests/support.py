"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone.operators import joins
from tillstone.session import fallback_settings

Rows = Iterable[Sequence | Mapping]


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths by disabling broadcast joins and lowering skew thresholds."""
    thresholds = patch.multiple(
        joins, ROWS_PER_LANE=2, ROWS_PER_SIDE=1, SAMPLE_FRACTION=1.0, NEGLIGIBLE_BYTES=0
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with thresholds, fallback_settings(spark, conf):
        yield


@dataclass
class JobMetrics:
    """Total input rows and shuffle bytes of Spark jobs, and their peak stage execution memory."""

    rows_read: int = 0
    shuffle_bytes: int = 0
    peak_memory: int = 0


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics for jobs started in the block. The metrics are populated on exit."""
    sc = spark.sparkContext
    metrics = JobMetrics()
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.shuffle_bytes += stage.shuffleWriteBytes()
        metrics.peak_memory = max(metrics.peak_memory, stage.peakExecutionMemory())


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, schema: str, rows: Rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count row occurrences for order-independent comparison, treating NaNs as equal."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in collected
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.sql(f"CREATE TABLE {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and row multiset as the SQL result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    assert to_multiset(df) == to_multiset(row.values() for row in expected.to_pylist())


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]
