"""Group and deduplicate near-duplicate documents using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from tillstone.llm.dedup.subtrees import BITS
from tillstone.llm.dedup.trie_join import find_similar_pairs
from tillstone.llm.identity import with_identity
from tillstone.llm.tasks import apply_text_udf
from tillstone.operators.components import component_roots
from tillstone.operators.joins import lookup
from tillstone.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# The largest batch that cannot overflow the 16-bit counters.
_SHINGLES_PER_BATCH = 65_535


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, output_col: str = "fingerprint"
) -> DataFrame:
    """Add the 64-bit SimHash of the full ``text``, replacing any column named ``output_col``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words
    (or all words if there are fewer) is joined by spaces and hashed with XXH64. A bit is set if it
    is set in more than half of the hashes, so a tie clears it. Text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    hash_texts = partial(_compute_fingerprints, shingle_words=shingle_words)
    text_bytes = col("text").cast("binary")
    return docs.withColumn(
        output_col, apply_text_udf(docs.sparkSession, hash_texts, "long", text_bytes)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Null, empty and blank texts all have
    fingerprint 0, so they share a group. Null ids are ignored unless the group has no other id.

    Only distinct fingerprints are joined, so exact duplicates add no work to the similarity join.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    components, roots = _with_roots(fingerprints, max_distance)
    labelled = lookup(
        components, _compute_component_ids(components), "root", sample_from=roots
    )
    return lookup(fingerprints, labelled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group in ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties between rows with the same
    id and text are broken arbitrarily.
    """
    keyed_docs, texts, key_col = with_identity(docs)
    components, _ = _with_roots(
        _materialize_fingerprints(texts, shingle_words), max_distance
    )
    canonical_keys = _compute_component_ids(components).select(
        col("component_id").alias(key_col)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "semi")
        .drop(key_col)
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text")
    )


def _with_roots(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each distinct fingerprint to a connected component.

    Return the fingerprints with their ``first_id`` and ``root``, and the materialized roots table.
    """
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_similar_pairs(distinct_fingerprints, max_distance, spanning=True)
    roots = component_roots(edges).toDF("fingerprint", "root")
    joined = distinct_fingerprints.join(roots, "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint")), roots


def _compute_component_ids(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("first_id").alias("component_id"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = b"".join(
        _fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(fingerprints, "<i8"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
