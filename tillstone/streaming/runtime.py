"""Shared streaming utilities: a file source, deduplication and an exactly-once sink."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstone.functions.columns import fingerprint
from tillstone.session import fallback_settings
from tillstone.sources import files
from tillstone.sources.database import Database, IdempotencyKey, Snapshot
from tillstone.sources.scratch import temporary_tables

# Takes the ``append`` and ``replace`` arguments of ``Database.commit``.
Commit = Callable[..., Snapshot]

FULL_HASH_BYTES = 32
# With 16 bytes, the probability of any collision among 10^12 distinct rows is below 10^-14.
HALF_HASH_BYTES = 16

# State never expires, so store it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_increment: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the files arriving in a directory, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    if files.is_file(spark, path):
        # The file source only accepts a single file when it is given as a glob pattern.
        parent_dir, separator, filename = path.rpartition("/")
        path = parent_dir + separator + "{" + filename + "}"
    return reader.parquet(path)


def deduplicate_stream(
    stream_df: DataFrame, keep: Sequence[str] = ("*",), key_bytes: int = FULL_HASH_BYTES
) -> DataFrame:
    """Deduplicate a stream on all columns and select the ``keep`` columns.

    Duplicates may arrive arbitrarily late, so no watermark applies. To keep state small, only the
    first ``key_bytes`` of each row's fingerprint are stored. Restarts must use the same value.
    """

    # Streaming deduplication shuffles every row. Deduplicating each Arrow batch first prevents
    # a row with millions of duplicates from skewing one shuffle partition.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch.column("_fingerprint")
            yield batch.take(
                pc.index_in(pc.unique(fingerprints), value_set=fingerprints)
            )

    dedup_key = substring(fingerprint(stream_df.schema), 1, key_bytes)
    keyed_df = stream_df.select(*keep, dedup_key.alias("_fingerprint"))
    batch_deduped_df = keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema)
    return batch_deduped_df.dropDuplicates(["_fingerprint"]).drop("_fingerprint")


def recorded_key_bytes(database: Database, table: str) -> int:
    """Get or record ``key_bytes`` for a table's stream. Call this before creating the table.

    Fingerprints are incompressible and dominate shuffle size for narrow rows, so new streams use
    half-length ones. Streams started without this record have full-length state and keep using it.
    """
    path = f"{database.location}/_streams/{table}.key_bytes"
    if not files.is_file(database.spark, path):
        key_bytes = FULL_HASH_BYTES if table in database.snapshot() else HALF_HASH_BYTES
        files.publish_text(database.spark, path, str(key_bytes))
    return int(files.read_text(database.spark, path))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "1 minute"), or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with fallback_settings(spark, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_exactly_once_query(
    writer: DataStreamWriter,
    database: Database,
    name: str,
    process_batch: Callable[[DataFrame, Snapshot, Commit], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query in which ``process_batch`` commits each micro-batch exactly once.

    The checkpoint is stored under the database location and each commit records its micro-batch
    ID, so a micro-batch that Spark replays after a restart is not applied again.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(database.spark) as materialize_temp:
            # Even a replayed micro-batch must be fully computed for Spark to commit its state.
            materialized_df = materialize_temp(batch_df)
            snapshot = database.snapshot()
            run = IdempotencyKey("stream", name, batch_id)
            if not snapshot.has_applied(run):
                process_batch(
                    materialized_df,
                    snapshot,
                    partial(database.commit, snapshot, run=run),
                )

    checkpoint_dir = f"{database.location}/_streams/{name}"
    return start(
        database.spark, writer.foreachBatch(process_batch_once), checkpoint_dir, every
    )
