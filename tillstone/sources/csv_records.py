"""Split CSV files into records with ``record_no``, ``file_name`` and raw ``record_text``.

Quoted fields can contain line breaks, so Spark reads each multiline CSV file in a single task.
This module instead reads files as lines, one block per task. A first pass computes each block's
final quote state for both possible initial states (outside or inside a quoted field), which
determines the actual initial state of every block. Tasks then assemble records locally, and only
the lines of records that cross a block or batch boundary are shuffled.

A quote opens a quoted field only at the start of the field and is literal elsewhere. If a
multiline field is never properly closed, each of its lines becomes a separate record. Malformed
quoting therefore affects only that record, not the rest of the file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    endswith,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstone.operators.joins import lookup
from tillstone.session import fallback_settings
from tillstone.sources.scratch import materialize, materialize_partitioned
from tillstone.sources.shipping import ship_code

RECORD_NO = "record_no"
FILE_NAME = "file_name"
RECORD_TEXT = "record_text"

MAX_RECORD_BYTES = 16 << 20

_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}")?(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = f'(?:{_FIELD_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}$'
# Sentinel record number for a record that started in an earlier block.
_INHERITED = -1
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    {
        FILE_NAME: pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
        "open_if_outside": pa.int64(),
        "open_if_inside": pa.int64(),
        "first_record": pa.string(),
    }
)
_SEGMENT_SCHEMA = (
    f"{RECORD_NO} long, {FILE_NAME} string, text binary, part_of long, closes boolean"
)
_FRAGMENT = "_fragment"
_IS_FRAGMENT = "_is_fragment"
_IS_RARE = "_is_rare"

# A file split: (file path, byte offset, length).
Block = tuple[str, int, int]
# Transforms raw records into rows, passing through the listed columns.
Converter = Callable[[DataFrame, list[str]], DataFrame]


class CsvFiles:
    """Reader for the CSV files at or under a path.

    The constructor scans the files once and populates ``first_records``.

    Lines end in LF or CRLF, and blank lines between records are skipped. Multiline records are
    assembled up to ``max_record_bytes``, beyond which the field is treated as unclosed. With
    ``multiline=False``, lines are never merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        multiline: bool = True,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ) -> None:
        ship_code(spark)
        self._limit = max_record_bytes if multiline else 0
        self._lines = spark.read.text(
            path, lineSep="\n", recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias(FILE_NAME),
            col("_metadata.file_block_start").alias("start"),
            col("_metadata.file_block_length").alias("length"),
            col("value").cast("binary").alias("text"),
        )
        # Spark sizes blocks by the number of cores, which may change between the two passes.
        parallelism = str(spark.sparkContext.defaultParallelism)
        self._same_blocks = {"spark.sql.files.minPartitionNum": parallelism}
        summarize = partial(_summarize_blocks, limit=self._limit)
        with fallback_settings(spark, self._same_blocks):
            # Safe to collect: one small row per block, no more than Spark holds to plan the scan.
            summaries = self._lines.mapInArrow(
                summarize, from_arrow_schema(_BLOCK_SUMMARY_SCHEMA)
            ).collect()
        self.first_records = {
            summary.first_record for summary in summaries if summary.first_record
        }
        self._open_at_start = _resolve_open_records(sorted(summaries))

    def records(
        self,
        convert: Converter = lambda records, keep: records,
        rare: Column | None = None,
    ) -> DataFrame:
        """Return all records, including headers, materialized for reuse.

        ``record_no`` increases within each file. If ``convert`` is given, only its output is
        materialized. Rows matching the ``rare`` predicate are written to separate files, so a
        filter for them can skip all other files using Parquet statistics.
        """
        spark = self._lines.sparkSession
        open_records_bc = spark.sparkContext.broadcast(self._open_at_start)
        limit = self._limit
        segments = self._lines.mapInArrow(
            lambda batches: _split_records(batches, open_records_bc.value, limit),
            _SEGMENT_SCHEMA,
        )
        is_fragment = col("part_of").isNotNull()
        tagged = segments.withColumn(
            _FRAGMENT, when(is_fragment, struct(*segments.columns))
        )
        # Pass fragments of boundary-crossing records through ``convert`` on placeholder records.
        with_placeholders = tagged.withColumn(
            "text", when(is_fragment, lit(b'"')).otherwise(col("text"))
        )
        flags = {_IS_FRAGMENT: col(_FRAGMENT).isNotNull()}
        if rare is not None:
            flags[_IS_RARE] = rare
        with fallback_settings(spark, self._same_blocks):
            converted = convert(
                _decode_records(with_placeholders, [_FRAGMENT]), [_FRAGMENT]
            )
            read_partition = materialize_partitioned(
                converted.withColumns(flags), list(flags)
            )
        fragments = read_partition(_IS_FRAGMENT, True).select(f"{_FRAGMENT}.*")
        complete_records = read_partition(_IS_FRAGMENT, False).drop(_FRAGMENT)
        if not fragments.inputFiles():
            return complete_records
        return complete_records.union(
            materialize(
                convert(_decode_records(_merge_fragments(fragments, limit), []), [])
            )
        )


@dataclass(frozen=True)
class _LineBatch:
    """Consecutive lines from one block, with each line's quote state transitions.

    ``opens`` marks lines that end inside quotes if they start outside, and ``stays`` marks lines
    that end inside quotes if they start inside. ``breaks`` marks lines that cannot be a valid
    continuation of a quoted field.
    """

    block: Block
    first_number: int
    texts: pa.Array
    opens: np.ndarray
    stays: np.ndarray
    breaks: np.ndarray

    @classmethod
    def of(cls, block: Block, first_number: int, texts: pa.Array) -> _LineBatch:
        def match_prefix(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(texts, f"^{pattern}").to_numpy(
                zero_copy_only=False
            )

        opens = match_prefix(_UNCLOSED_QUOTE_PATTERN)
        breaks = match_prefix(f'{_QUOTED_CONTENT_PATTERN}"(?:[^",\r]|\r.)')
        stays = np.where(
            breaks,
            opens,
            match_prefix(f'{_QUOTED_CONTENT_PATTERN}(?:$|",{_UNCLOSED_QUOTE_PATTERN})'),
        )
        return cls(block, first_number, texts, opens, stays, breaks)

    def follow(
        self, open_record: int | None
    ) -> tuple[np.ndarray, np.ndarray, int | None]:
        """Propagate the quote state through the batch, starting from ``open_record``.

        Return each line's record number, whether each line closes its record, and the number of
        the record still open at the end, if any.
        """
        indices = np.arange(len(self.texts))
        resets_state = np.append(True, self.opens == self.stays)
        toggle_parity = np.logical_xor.accumulate(
            np.append(False, self.opens & ~self.stays)
        )
        last_reset = np.maximum.accumulate(np.arange(len(resets_state)) * resets_state)
        in_quotes = (np.append(open_record is not None, self.opens) ^ toggle_parity)[
            last_reset
        ] ^ toggle_parity
        starts = np.where(
            ~in_quotes[:-1] | self.breaks, self.first_number + indices, open_record or 0
        )
        record_numbers = np.maximum.accumulate(starts)
        return (
            record_numbers,
            ~in_quotes[1:],
            int(record_numbers[-1]) if in_quotes[-1] else None,
        )


def _group_lines_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Block, Iterator[_LineBatch]]]:
    """Group a task's lines by block.

    Lines are numbered from the block's byte offset, so numbers never overlap between blocks.
    """

    def iter_line_batches() -> Iterator[_LineBatch]:
        block, line_no = None, 0
        for batch in batches:
            file_names = batch[FILE_NAME]
            offsets = batch["start"].to_numpy()
            file_changed = pc.not_equal(file_names[1:], file_names[:-1]).to_numpy(
                zero_copy_only=False
            )
            boundaries = np.flatnonzero(file_changed | (np.diff(offsets) != 0)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                current_block = tuple(
                    column[start].as_py() for column in batch.columns[:3]
                )
                if current_block != block:
                    block = current_block
                    line_no = current_block[1] + (current_block[1] > 0)
                yield _LineBatch.of(block, line_no, batch["text"][start:end])
                line_no += end - start

    return groupby(iter_line_batches(), attrgetter("block"))


def _summarize_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the record each block leaves open for both initial quote states.

    The summary of a file's first block also includes the file's first record.
    """
    for block, line_batches in _group_lines_by_block(batches):
        open_if_outside, open_if_inside = None, _INHERITED
        buffer = bytearray()
        in_first_record = block[1] == 0
        for lines in line_batches:
            _, closes_record, open_if_outside = lines.follow(open_if_outside)
            _, _, open_if_inside = lines.follow(open_if_inside)
            for text, is_closed in zip(lines.texts, closes_record):
                if not in_first_record:
                    break
                if buffer or text.as_py() not in (b"", b"\r"):
                    buffer += text.as_py() + b"\n"
                    in_first_record = not is_closed and len(buffer) < limit
        first_record = buffer[:-1].removesuffix(b"\r").decode(errors="replace")
        yield pa.record_batch(
            [*zip((*block, open_if_outside, open_if_inside, first_record))],
            _BLOCK_SUMMARY_SCHEMA,
        )


def _resolve_open_records(summaries: list[Row]) -> dict[Block, int | None]:
    """Map each block to the record open at its start, given the sorted block summaries."""
    open_at_start, open_by_file = {}, {}
    for file_name, start, length, open_if_outside, open_if_inside, _ in summaries:
        open_record = open_at_start[file_name, start, length] = open_by_file.get(
            file_name
        )
        if open_record is None:
            open_by_file[file_name] = open_if_outside
        elif open_if_inside != _INHERITED:
            open_by_file[file_name] = open_if_inside
    return open_at_start


def _split_records(
    batches: Iterator[pa.RecordBatch],
    open_at_start: Mapping[Block, int | None],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Yield complete records, plus line fragments of those crossing a block or batch boundary."""
    for block, line_batches in _group_lines_by_block(batches):
        if block not in open_at_start:
            raise RuntimeError(
                f"{block[0]} is no longer split into the blocks that were examined"
            )
        open_record = open_at_start[block]
        for lines in line_batches:
            record_numbers, closes_record, open_at_end = lines.follow(open_record)
            partial_records = [
                record for record in (open_record, open_at_end) if record is not None
            ]
            yield _pieces(
                lines,
                record_numbers,
                closes_record,
                np.isin(record_numbers, partial_records) & (limit > 0),
                limit,
            )
            open_record = open_at_end


def _pieces(
    lines: _LineBatch,
    record_numbers: np.ndarray,
    closes_record: np.ndarray,
    is_fragment: np.ndarray,
    limit: int,
) -> pa.RecordBatch:
    """Merge the lines of each complete record within ``limit``. Emit other lines individually."""
    is_start = np.append(True, np.diff(record_numbers) != 0)
    group_ids = np.cumsum(is_start) - 1
    record_sizes = np.bincount(group_ids, pc.binary_length(lines.texts).to_numpy() + 1)
    is_complete = (
        (np.bincount(group_ids, closes_record) > 0) & (record_sizes <= limit)
    )[group_ids] & ~is_fragment
    starts = np.flatnonzero(is_start | ~is_complete)
    grouped = pa.LargeListArray.from_arrays(
        np.append(starts, len(record_numbers)), lines.texts
    )
    return pa.record_batch(
        {
            RECORD_NO: lines.first_number + starts,
            FILE_NAME: pa.repeat(lines.block[0], len(starts)),
            "text": pc.binary_join(grouped, pa.scalar(b"\n", lines.texts.type)),
            "part_of": pa.array(record_numbers[starts], mask=~is_fragment[starts]),
            "closes": closes_record[starts],
        }
    )


def _merge_fragments(fragments: DataFrame, limit: int) -> DataFrame:
    """Reassemble records that cross a boundary, using the same rules as ``_pieces``."""
    record_key = [FILE_NAME, "part_of"]
    is_complete = bool_or("closes") & (F.sum(octet_length("text") + 1) <= limit)
    complete_keys = (
        fragments.groupBy(record_key)
        .agg(is_complete.alias("is_whole"))
        .where("is_whole")
    )
    record_no = when(col("is_whole"), col("part_of")).otherwise(col(RECORD_NO))
    lines = collect_list(struct(RECORD_NO, col("text").cast("string").alias("line")))
    return (
        lookup(fragments, complete_keys, record_key, "left")
        .groupBy(FILE_NAME, record_no.alias("number"))
        .agg(array_join(sort_array(lines)["line"], "\n").cast("binary").alias("text"))
        .withColumnRenamed("number", RECORD_NO)
    )


def _decode_records(segments: DataFrame, keep: list[str]) -> DataFrame:
    text = col("text")
    without_cr = substring(text, 1, octet_length(text) - 1)
    stripped = when(endswith(text, lit(b"\r")), without_cr).otherwise(text)
    non_empty = segments.where(~text.isin(b"", b"\r"))
    return non_empty.select(
        RECORD_NO, FILE_NAME, stripped.cast("string").alias(RECORD_TEXT), *keep
    )
