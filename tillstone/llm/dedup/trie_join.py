"""Find all fingerprint pairs within a Hamming distance by self-joining their binary trie.

Traversal starts at the root pair. Each step expands node pairs into child pairs, accumulates the
Hamming distance between their prefixes, and prunes pairs that exceed the limit. Spark traverses
the top of the trie, keeping the frontier in a DataFrame. Once both nodes of a pair are small
enough, a single task traverses their subtrees. Dense regions of the trie are therefore split
further than sparse ones, and no task holds more than two bounded subtrees at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    shiftrightunsigned,
)

from tillstone.llm.dedup.subtrees import (
    BITS,
    Subtree,
    find_similar_keys,
    build_spanning_forest,
)
from tillstone.operators.combining import union_by_name
from tillstone.operators.joins import lookup
from tillstone.session import shuffle_partitions
from tillstone.sources.scratch import materialize
from tillstone.sources.shipping import ship_code

SUBTREE_SIZE = 32_768
_BITS_PER_PASS = 4
_SIDES = ("left", "right")


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return each pair (``one``, ``other``) at Hamming distance 1 to ``max_distance`` once.

    ``fingerprints`` must be a materialized table of distinct, non-null ``fingerprint`` values.
    With ``spanning``, each task reduces its edges to a spanning forest. This preserves the
    connected components while emitting few edges for dense clusters.
    """
    if max_distance < 0 or subtree_size < 1:
        raise ValueError(
            "max_distance must not be negative, and subtree_size must be positive"
        )
    spark = fingerprints.sparkSession
    ship_code(spark)
    keys = fingerprints.select("fingerprint")
    frontier = spark.range(1).select("id", "id", "id").toDF(*_SIDES, "errors")
    edge_dfs = []
    for depth in range(_BITS_PER_PASS, BITS + 1, _BITS_PER_PASS):
        keys = keys.withColumn("node", shiftrightunsigned("fingerprint", BITS - depth))
        nodes = keys.groupBy("node").agg((count("*") <= subtree_size).alias("is_small"))
        pairs = materialize(_expand_child_pairs(frontier, nodes, max_distance))
        ready = pairs.filter("is_ready")
        frontier = pairs.filter(~col("is_ready"))
        is_done = frontier.isEmpty()
        if is_done or not ready.isEmpty():
            edge_dfs.append(
                _walk_subtrees(
                    ready,
                    _filter_keys_by_prefix(keys, ready),
                    depth,
                    max_distance,
                    spanning,
                )
            )
        if is_done:
            break
        keys = materialize(_filter_keys_by_prefix(keys, frontier).drop("node"))
    return union_by_name(edge_dfs)


def _expand_child_pairs(
    parents: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Expand both sides of each pair by one pass, giving at most 16 descendants per node."""
    pairs = parents.select(
        *(col(side).alias(f"{side}_parent") for side in _SIDES), "errors"
    )
    for side in _SIDES:
        children = nodes.select(
            shiftrightunsigned("node", _BITS_PER_PASS).alias(f"{side}_parent"),
            col("node").alias(side),
            col("is_small").alias(f"{side}_is_small"),
        )
        pairs = pairs.join(children, f"{side}_parent")
    left, right = map(col, _SIDES)
    differing_bits = left.bitwiseXOR(right).bitwiseAND((1 << _BITS_PER_PASS) - 1)
    distance = col("errors") + bit_count(differing_bits)
    is_mirrored = (col("left_parent") == col("right_parent")) & (left > right)
    is_ready = col("left_is_small") & col("right_is_small")
    candidates = pairs.filter((distance <= max_distance) & ~is_mirrored)
    return candidates.select(
        *_SIDES, distance.alias("errors"), is_ready.alias("is_ready")
    )


def _filter_keys_by_prefix(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the keys whose prefix matches a node on either side of ``pairs``."""
    nodes = pairs.select(explode(array(*_SIDES)).alias("node")).distinct()
    return lookup(keys, nodes, "node", "semi")


def _walk_subtrees(
    pairs: DataFrame, keys: DataFrame, depth: int, max_distance: int, spanning: bool
) -> DataFrame:
    subtrees = keys.groupBy("node").agg(collect_list("fingerprint").alias("keys"))
    for side in _SIDES:
        pairs = pairs.join(subtrees.toDF(side, f"{side}_keys"), side)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                yield from _find_edges(pair, depth, max_distance, spanning)

    repartitioned = pairs.repartition(shuffle_partitions(pairs.sparkSession), *_SIDES)
    return repartitioned.mapInArrow(find_partition_edges, "one long, other long")


def _find_edges(
    pair: pa.StructScalar, depth: int, max_distance: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    left = right = Subtree(pair["left_keys"].values.to_numpy())
    keys = left.keys
    if pair["left"] != pair["right"]:
        right = Subtree(pair["right_keys"].values.to_numpy())
        keys = np.concatenate([left.keys, right.keys])
    matches = find_similar_keys(
        left, right, depth, pair["errors"].as_py(), max_distance
    )
    edges = ((src, dst + len(keys) - len(right.keys)) for src, dst in matches)
    signed_keys = keys.view(np.int64)
    for src, dst in [build_spanning_forest(edges, len(keys))] if spanning else edges:
        yield pa.record_batch({"one": signed_keys[src], "other": signed_keys[dst]})
