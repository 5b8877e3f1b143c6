"""Partition a corpus into evenly sized shards that tend to co-locate similar documents.

A document's *topic* is the bucket of its minimum term hash (MinHash). Two documents share a
MinHash with probability equal to the Jaccard similarity of their terms (Broder, 1997). Topics are
range-partitioned into shards by cumulative size. This keeps small topics together and handles
skew: a topic that holds a third of the corpus is spread over a third of the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillstone.llm.arrays import sizes_to_offsets, hash_to_bucket, reduce_groups
from tillstone.llm.packing.bm25 import TERM_BUCKETS, CorpusStatistics, Terms
from tillstone.llm.tasks import apply_text_udf, iter_text_batches, text_sizes
from tillstone.sources.shipping import ship_code

# Fixed overhead added to each document's size, which caps the number of short documents per shard.
_DOCUMENT_BYTES = 512
# An extra bucket stores the total document and word counts of the corpus.
_TOTALS_BUCKET = TERM_BUCKETS
_SHARDS_PER_TASK = 3


@dataclass(frozen=True)
class _ShardLayout:
    topic_bounds: np.ndarray
    shard_bytes: int

    def shards(self, texts: pa.Array, salts: pa.Array) -> pa.Array:
        topics = _assign_topics(Terms.of(texts))
        starts = self.topic_bounds[topics]
        ends = self.topic_bounds[topics + 1]
        byte_offsets = starts + salts.to_numpy() % np.maximum(ends - starts, 1)
        return pa.array(byte_offsets // self.shard_bytes, pa.int32())


def deal_into_shards(
    docs: DataFrame, shard_bytes: int
) -> tuple[DataFrame, CorpusStatistics]:
    """Return ``doc_id``, ``text`` and ``shard`` for every row, plus corpus-wide BM25 statistics.

    Shards are assigned round-robin, a few per partition, to balance the load across cores.
    """
    spark = docs.sparkSession
    ship_code(spark)
    partial_stats_df = docs.select("text").mapInArrow(
        _compute_bucket_stats, "bucket int, count long, size long"
    )
    bucket_stats = (
        partial_stats_df.groupBy("bucket").agg(F.sum("count"), F.sum("size")).toArrow()
    )
    buckets, *sums = (column.to_numpy() for column in bucket_stats.columns)
    counts, sizes = bucket_totals = np.zeros((2, TERM_BUCKETS + 1), np.int64)
    bucket_totals[:, buckets] = sums

    topic_bounds = sizes_to_offsets(sizes[:_TOTALS_BUCKET])
    total_bytes = max(int(topic_bounds[-1]), 1)
    num_shards = -(-total_bytes // shard_bytes)
    layout = _ShardLayout(topic_bounds, -(-total_bytes // num_shards))
    shard = apply_text_udf(
        spark, layout.shards, "int", col("text"), xxhash64("doc_id", "text")
    )
    statistics = CorpusStatistics.of(
        counts[:_TOTALS_BUCKET], int(counts[_TOTALS_BUCKET]), int(sizes[_TOTALS_BUCKET])
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(
        num_cores * -(-num_shards // (num_cores * _SHARDS_PER_TASK)), num_shards
    )
    sharded_df = docs.select("doc_id", "text", shard.alias("shard"))
    return sharded_df.repartitionById(num_partitions, "shard"), statistics


def _assign_topics(terms: Terms) -> np.ndarray:
    return hash_to_bucket(
        reduce_groups(np.minimum, terms.hashes, terms.bounds), TERM_BUCKETS
    )


def _compute_bucket_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate the posting ``count`` and topic ``size`` per bucket for one partition."""
    counts, sizes = np.zeros((2, TERM_BUCKETS + 1), np.int64)
    for batch in batches:
        for batch_slice in iter_text_batches(batch["text"]):
            texts = batch["text"][batch_slice]
            terms = Terms.of(texts)
            np.add.at(counts, hash_to_bucket(terms.postings()[0], TERM_BUCKETS), 1)
            np.add.at(sizes, _assign_topics(terms), text_sizes(texts) + _DOCUMENT_BYTES)
            counts[_TOTALS_BUCKET] += len(texts)
            sizes[_TOTALS_BUCKET] += len(terms.hashes)
    buckets = np.flatnonzero(counts | sizes).astype(np.int32)
    yield pa.record_batch(
        {"bucket": buckets, "count": counts[buckets], "size": sizes[buckets]}
    )
