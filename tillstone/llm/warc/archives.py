"""Write a chunk table to a folder of WARC archives, and read archives into a chunk table.

A chunk table is keyed by (``record_id``, ``chunk_number``) and has the ``records.Chunk`` columns.
Tasks stream between rows and files, so memory use is one batch regardless of payload size.
Spark's built-in file sources only load these files whole, so I/O uses Arrow streams, which
support local and mounted folders, HDFS and the common object stores.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillstone.llm.tasks import iter_text_batches
from tillstone.llm.warc.records import (
    CONTENT_LENGTH,
    RECORD_ID,
    RECORD_TYPE,
    Chunk,
    read_records,
    write_record,
)
from tillstone.sources import files
from tillstone.sources.scratch import materialize
from tillstone.sources.shipping import ship_code

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_BUFFER_BYTES = 1 << 20
# The suffix crawlers conventionally use for an archive that is still being written.
_IN_PROGRESS_SUFFIX = ".open"
_CHUNK_KEY = ["record_id", "chunk_number"]
_WRITTEN_COLUMNS = [*_CHUNK_KEY, "headers", "http_head", "data"]
_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "running_bytes": pa.int64(),
        "running_digest": pa.string(),
        "is_last": pa.bool_(),
        "problem": pa.string(),
        "archive": pa.string(),
    }
)


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Repartition by record, then deduplicate and sort chunks to restore order after a join."""
    return (
        chunks.repartition("record_id")
        .dropDuplicates(_CHUNK_KEY)
        .sortWithinPartitions(_CHUNK_KEY)
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Add ``.warc.gz`` files to ``folder`` and list each ``archive``, its ``records`` and ``size``.

    Each record's chunks must be consecutive, as in every chunk table this package produces. A file
    is closed once it reaches ``archive_bytes``. Tasks write uniquely named temporary files, and
    only files from task attempts that Spark accepted are renamed to their final paths. Failed or
    retried tasks therefore don't duplicate records, and existing files are never overwritten.
    """
    spark = chunks.sparkSession
    ship_code(spark)
    output_dir = files.qualify_path(spark, files.make_folder(spark, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _group_by_record(batches)
        for first in records:
            archive = f"{output_dir}/{uuid4().hex}.warc.gz"
            yield _write_temp_archive(
                archive, chain([first], records), archive_bytes, compression_level
            )

    manifest_schema = "archive string, records long, size long"
    staged = materialize(
        chunks.select(_WRITTEN_COLUMNS).mapInArrow(write_partition, manifest_schema)
    )
    return materialize(staged.mapInArrow(_publish, manifest_schema))


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files as a chunk table with an ``archive`` column.

    Every record has at least one chunk. Payload digest mismatches and file corruption are reported
    in ``problem``. The rest of a corrupt file is skipped, and other files are unaffected.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    ship_code(spark)
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["path"].to_pylist():
                yield from _read_archive(archive, chunk_bytes)

    return files_df.select("path").mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def format_warc_date(timestamp: datetime) -> str:
    """Format a timestamp in UTC for the ``WARC-Date`` field."""
    return f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def _group_by_record(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[Chunk]]:
    record_count = 0

    def get_record_key(chunk: Chunk) -> tuple[str | None, int]:
        nonlocal record_count
        record_count += chunk.chunk_number == 0
        return chunk.record_id, record_count

    parts = (
        batch[part] for batch in batches for part in iter_text_batches(batch["data"])
    )
    rows = (row for part in parts for row in zip(*part.to_pydict().values()))
    chunks = (
        Chunk(key, n, headers and dict(headers), *rest)
        for key, n, headers, *rest in rows
    )
    return (record for _, record in groupby(chunks, get_record_key))


def _write_temp_archive(
    archive: str,
    records: Iterable[Iterator[Chunk]],
    archive_bytes: int,
    compression_level: int,
) -> pa.RecordBatch:
    filesystem, path = _resolve_filesystem(archive)
    record_count = 0
    with filesystem.open_output_stream(
        path + _IN_PROGRESS_SUFFIX, None, _BUFFER_BYTES
    ) as stream:
        write_record(stream, iter([_build_warcinfo_chunk(archive)]), compression_level)
        for record in records:
            write_record(stream, record, compression_level)
            record_count += 1
            if stream.tell() >= archive_bytes:
                break
        size = stream.tell()
    return pa.record_batch(
        {"archive": [archive], "records": [record_count], "size": [size]}
    )


def _build_warcinfo_chunk(archive: str) -> Chunk:
    fields = b"software: tillstone\r\nformat: WARC File Format 1.1\r\n"
    headers = {
        RECORD_TYPE: "warcinfo",
        RECORD_ID: f"<{uuid4().urn}>",
        "WARC-Date": format_warc_date(datetime.now(UTC)),
        "WARC-Filename": archive.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
        CONTENT_LENGTH: str(len(fields)),
    }
    return Chunk(headers[RECORD_ID], 0, headers, None, fields)


def _publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for filesystem, path in map(_resolve_filesystem, batch["archive"].to_pylist()):
            if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                filesystem.move(path + _IN_PROGRESS_SUFFIX, path)
        yield batch


def _read_archive(archive: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(archive)
    with filesystem.open_input_stream(path, None, _BUFFER_BYTES) as raw:
        stream = gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
        rows, size = [], 0
        for chunk in read_records(stream, chunk_bytes):
            rows.append((*chunk, archive))
            size += len(chunk.data) + len(chunk.http_head or b"") + _ROW_BYTES
            if size >= _BATCH_BYTES:
                yield pa.record_batch([*zip(*rows)], _CHUNK_SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.record_batch([*zip(*rows)], _CHUNK_SCHEMA)
