"""Exact batch nearest-neighbour search by integer inner product over a full table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tillstone.llm.arrays import sizes_to_offsets, offsets_to_group_ids, concat_ranges
from tillstone.llm.search.impact_index import ImpactIndex
from tillstone.session import shuffle_partitions
from tillstone.sources.scratch import materialize
from tillstone.sources.shipping import ship_code

SHARD_SIZE = 8192
BLOCK_SIZE = 1024
LEVELS = 32
_COGROUP_KEYS = ("shard", "block")


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``x`` in ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if the id or embedding is null, or if any scaled component is null, non-finite
    or overflows 64 bits. The rest are deduplicated by id, keeping the greatest vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: F.abs(x) < 2.0**63) & col("vec_id").isNotNull()
    vector = transform(scaled, lambda x: floor(x)).alias("vector")
    valid_df = embeddings.filter(is_valid).select("vec_id", vector)
    return materialize(valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
    levels: int = LEVELS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs must be in the format returned by ``quantize``. Ties go to the smaller ``vec_id``,
    queries with fewer than ``k`` candidates return them all, and shorter vectors are zero-padded.
    With ``exclude_own``, the vector with the same id as the query is excluded.

    Vectors are hash-partitioned into shards and queries into blocks of roughly the given sizes.
    Each task searches one shard's index for one block and emits at most ``k`` rows per query. The
    sizes and ``levels`` only affect performance, never the result.
    """
    if min(k, shard_size, block_size, levels) < 1:
        raise ValueError("k, shard_size, block_size and levels must be positive")
    spark = vectors.sparkSession
    ship_code(spark)
    num_shards = max(1, -(-vectors.count() // shard_size))
    num_blocks = max(1, -(-queries.count() // block_size))
    vector_shards = vectors.select(
        _hash_bucket(num_shards), _explode_buckets(num_blocks), "vec_id", "vector"
    )
    query_blocks = queries.select(
        _explode_buckets(num_shards), _hash_bucket(num_blocks), "vec_id", "vector"
    )
    # The search is compute-heavy relative to its input size, so partitions must not be coalesced.
    vector_shards, query_blocks = (
        df.toDF(*_COGROUP_KEYS, *columns)
        .repartition(shuffle_partitions(spark), *_COGROUP_KEYS)
        .groupBy(*_COGROUP_KEYS)
        for df, columns in [
            (vector_shards, ("vec_id", "vector")),
            (query_blocks, ("query_id", "query")),
        ]
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("vec_id"), block, k, exclude_own, levels)

    candidates_df = vector_shards.cogroup(query_blocks).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_own: bool, levels: int
) -> pa.Table:
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _to_padded_matrix(shard["vector"])
    queries = _to_padded_matrix(block["query"], vectors.shape[1])[:, : vectors.shape[1]]
    index = ImpactIndex(vectors, levels)
    results = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(block["query_id"].to_numpy(), queries):
        rows, scores, _ = index.search(
            query, k, (vec_ids != query_id) | (not exclude_own)
        )
        results.append(np.stack([np.full(len(rows), query_id), vec_ids[rows], scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_padded_matrix(lists: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), np.int64)
    matrix[offsets_to_group_ids(sizes_to_offsets(sizes)), concat_ranges(0, sizes)] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix
