"""A positional inverted index of a corpus, stored as a Parquet table.

The index is partitioned by document. A *segment* covers a few megabytes of whole documents,
assigns their words consecutive positions, and stores one posting list row per term. Building it
requires no shuffle, and the segment size bounds the posting list of even the most frequent term.
A search shuffles only the posting lists of its query terms and intersects them per segment.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from tillstone.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    reduce_groups,
    find_run_offsets,
)
from tillstone.llm.decontamination.phrases import (
    BenchmarkItems,
    Matches,
    Phrases,
    PostingLists,
    find_windows,
)
from tillstone.llm.tasks import iter_text_batches
from tillstone.llm.words import split_words
from tillstone.operators.combining import union_by_name
from tillstone.sources.scratch import materialize, release
from tillstone.sources.shipping import ship_code

SEGMENT_BYTES = 8 << 20
TEST_BLOCK_BYTES = 8 << 20
# Sentinel term for a segment's document rows; it cannot collide with a real word.
_DOCUMENT_TERM = b""
# Per-item overhead added to the text length when sizing blocks.
_ITEM_BYTES = 32
_PASSAGE_SCHEMA = "segment long, slot long, item_id string, start long, end long"


@dataclass(frozen=True)
class PositionalIndex:
    """An index with rows of ``segment``, ``term``, ``count`` and ``gaps`` (position deltas).

    Each document also has a row with its ``doc_id``, its ``slot`` in the segment and its word
    count as ``count``. ``segment`` and ``slot`` form a unique key even if ids are duplicated.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index the words in ``text``, writing to a new ``path`` or, by default, scratch storage.

        Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
        null text has no words.
        """
        spark = docs.sparkSession
        ship_code(spark)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for segment_slice in iter_text_batches(batch["text"], segment_bytes):
                    yield from _build_segment_rows(
                        next(segment_ids), batch[segment_slice]
                    )

        texts = docs.select("doc_id", "text")
        schema = "segment long, term binary, count long, gaps binary, slot long"
        rows = texts.mapInArrow(
            index_partition, f"{schema}, doc_id {texts.dtypes[0][1]}"
        )
        if path is None:
            return cls(materialize(rows))
        rows.write.parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The ``segment``, ``slot``, ``doc_id`` and ``n_words`` of each indexed document."""
        doc_rows = self.rows.filter(col("slot").isNotNull())
        return doc_rows.select(
            "segment", "slot", "doc_id", col("count").alias("n_words")
        )

    def passages(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = TEST_BLOCK_BYTES,
    ) -> DataFrame:
        """Find passages matching ``items`` (``item_id``, ``text``), by ``segment`` and ``slot``.

        Each item is queried as all its n-grams of ``window`` words, or in full if it is shorter.
        A match may contain up to ``slop`` extra words. Overlapping or adjacent matches of the same
        item are merged into one passage, from word ``start`` to word ``end`` (exclusive).

        Items are hash-partitioned into blocks of about ``block_bytes``. Each (segment, block)
        pair is searched independently within a single job.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop must not be negative")
        blocks = _build_item_blocks(items, block_bytes)
        block_items = blocks.filter(col("items").isNotNull())
        postings = self.rows.filter(col("slot").isNull()).drop("doc_id")
        segments = self.documents.filter(col("slot") == 0).select("segment")
        grouped = union_by_name(
            [
                postings.join(blocks.select("block", "term"), "term"),
                self.rows.filter(col("slot").isNotNull())
                .select("segment", "slot", "count")
                .crossJoin(block_items.select("block")),
                segments.crossJoin(block_items.select("block", "items")),
            ]
        ).groupBy("segment", "block")
        matches = materialize(
            grouped.applyInArrow(
                lambda rows: _search_segment(rows, window, slop), _PASSAGE_SCHEMA
            )
        )
        release(blocks)
        return matches

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Return the matching ``passages`` as ``doc_id``, ``item_id``, ``start`` and ``end``."""
        matches = self.passages(items, window, slop).join(
            self.documents, ["segment", "slot"]
        )
        return matches.select("doc_id", "item_id", "start", "end")


def _build_segment_rows(
    segment_id: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    tokenized = split_words(docs["text"])
    term_ids, terms = tokenized.distinct()
    postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    term_offsets = find_run_offsets(postings >> 32)
    positions = postings.astype("<i4")
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
    yield pa.record_batch(
        {
            "segment": np.full(len(docs), segment_id),
            "term": pa.repeat(_DOCUMENT_TERM, len(docs)),
            "count": np.diff(tokenized.bounds),
            "gaps": pa.nulls(len(docs), pa.binary()),
            "slot": np.arange(len(docs)),
            "doc_id": docs["doc_id"],
        }
    )
    yield pa.record_batch(
        {
            "segment": np.full(len(terms), segment_id),
            "term": terms.cast(pa.binary()),
            "count": np.diff(term_offsets),
            "gaps": to_binary_array(gaps, term_offsets).cast(pa.binary()),
            "slot": pa.nulls(len(terms), pa.int64()),
            "doc_id": pa.nulls(len(terms), docs["doc_id"].type),
        }
    )


def _build_item_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize each ``block`` as one row per ``term`` plus one with its pickled ``items``."""
    ship_code(items.sparkSession)
    item_texts = items.select(col("item_id").cast("string"), col("text").cast("binary"))
    item_texts = item_texts.dropna(subset="text").distinct()
    total_bytes = item_texts.agg(F.sum(length("text") + _ITEM_BYTES)).first()[0] or 1
    block_id = pmod(xxhash64("item_id", "text"), lit(-(-total_bytes // block_bytes)))
    grouped = item_texts.withColumn("block", block_id).groupBy("block")
    schema = "block long, term binary, items binary"
    return materialize(grouped.applyInArrow(_build_block_rows, schema))


def _build_block_rows(block: pa.Table) -> pa.Table:
    items = BenchmarkItems.of(
        block["item_id"].combine_chunks(), block["text"].combine_chunks()
    )
    nulls = pa.nulls(len(items.terms) + 1, pa.binary())
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(nulls)),
            "term": pa.concat_arrays([nulls[:1], items.terms.cast(pa.binary())]),
            "items": pa.concat_arrays([pa.array([pickle.dumps(items)]), nulls[1:]]),
        }
    )


def _search_segment(rows: pa.Table, window: int, slop: int) -> pa.Table:
    phrases = Phrases.of(pickle.loads(rows["items"].drop_null()[0].as_py()), window)
    doc_offsets = sizes_to_offsets(
        rows.filter(pc.is_valid(rows["slot"])).sort_by("slot")["count"].to_numpy()
    )
    postings = _decode_postings(rows.filter(pc.is_valid(rows["gaps"])), phrases.terms)
    merged = Matches(*np.zeros((3, 0), np.int64))
    for matches in find_windows(phrases, postings, slop):
        is_within_doc = (
            matches.ends
            <= doc_offsets[np.searchsorted(doc_offsets, matches.starts, "right")]
        )
        merged = _merge_matches(
            Matches(*np.hstack([merged, np.array(matches)[:, is_within_doc]])),
            doc_offsets,
        )
    slots = np.searchsorted(doc_offsets, merged.starts, "right") - 1
    return pa.table(
        {
            "segment": pa.repeat(rows["segment"][0], len(slots)),
            "slot": slots,
            "item_id": phrases.item_ids.take(merged.items),
            "start": merged.starts - doc_offsets[slots],
            "end": merged.ends - doc_offsets[slots],
        }
    )


def _decode_postings(postings: pa.Table, terms: pa.Array) -> PostingLists:
    counts = postings["count"].to_numpy()
    prefix_sums = sizes_to_offsets(
        flatten_bytes(postings["gaps"].combine_chunks())[0].view("<i4")
    )
    positions = prefix_sums[1:] - np.repeat(
        prefix_sums[sizes_to_offsets(counts)[:-1]], counts
    )
    term_ids = pc.index_in(postings["term"].cast(terms.type), terms).to_numpy()
    return PostingLists(np.repeat(term_ids, counts), positions, len(terms))


def _merge_matches(matches: Matches, doc_offsets: np.ndarray) -> Matches:
    """Merge overlapping or adjacent matches of the same item within a document."""
    items, starts, ends = np.array(matches)[
        :, np.lexsort((matches.starts, matches.items))
    ]
    # Shift each (item, document) pair into a disjoint range so one running maximum handles all.
    shifts = (items << 33) + np.searchsorted(doc_offsets, starts, "right")
    is_boundary = np.ones(len(items) + 1, bool)
    is_boundary[1:-1] = (shifts + starts)[1:] > np.maximum.accumulate(shifts + ends)[
        :-1
    ]
    run_offsets = np.flatnonzero(is_boundary)
    return Matches(
        items[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        reduce_groups(np.maximum, ends, run_offsets),
    )
