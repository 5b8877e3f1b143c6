"""Test SimHash fingerprints, the trie self-join and grouping against an all-pairs reference."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    generate_vocabulary,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, make_df
from tillstone.llm.dedup.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillstone.llm.dedup.subtrees import (
    Subtree,
    find_similar_keys,
    build_spanning_forest,
)
from tillstone.llm.dedup.trie_join import find_similar_pairs

WORDS = generate_vocabulary(Random(0), 500)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    votes = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(votes) if 2 * count > len(hashes))
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_keys(seed: int, count: int, bits: range) -> list[int]:
    rng = Random(seed)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(keys) < count:
        keys.append(rng.choice(keys) ^ 1 << rng.choice(bits) ^ 1 << rng.choice(bits))
        keys.append(rng.choice(keys) ^ 1 << rng.choice(bits))
    return sorted(set(keys))


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    texts = [generate_text(rng, WORDS, 400) for _ in range(6)]
    for _ in range(50):
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    return with_edge_case_rows(
        [*texts, *[texts[2].upper()] * 30, generate_text(rng, WORDS, 70_000)]
    )


@pytest.fixture(scope="module")
def groups(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(
        fingerprints,
        (p for p in combinations(set(fingerprints), 2) if hamming_distance(*p) <= 2),
    )
    assert max(map(len, components.values())) > 3
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    return [
        (
            doc_id,
            fp,
            min(
                i
                for i, other_fp in doc_fingerprints
                if i is not None and other_fp in components[fp]
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


@settings(max_examples=40)
@given(st.integers(0, 999), st.integers(0, 4))
def test_subtree_self_join_returns_each_similar_pair_once(seed, max_distance):
    keys = sorted(
        {key % 2**60 for key in generate_clustered_keys(seed, 120, range(60))}
    )
    tree = Subtree(np.array(keys, np.int64))
    actual = [
        pair
        for batch in find_similar_keys(tree, tree, 4, 0, max_distance)
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(keys)), 2)
    expected = [
        (i, j) for i, j in pairs if hamming_distance(keys[i], keys[j]) <= max_distance
    ]
    assert sorted(actual) == expected
    forest = list(
        zip(
            *build_spanning_forest(
                find_similar_keys(tree, tree, 4, 0, max_distance), len(keys)
            )
        )
    )
    assert len(forest) < len(keys)
    assert reference_components(range(len(keys)), forest) == reference_components(
        range(len(keys)), expected
    )


@pytest.mark.parametrize(
    ("bits", "count", "budget", "subtree_size"),
    [(range(64), 300, 3, 1000), (range(50, 64), 300, 2, 6), (range(3), 20, 2, 1)],
)
def test_trie_join_is_exact_at_any_traversal_depth(
    spark, bits, count, budget, subtree_size
):
    keys = [to_signed_int64(key) for key in generate_clustered_keys(7, count, bits)]
    fingerprints_df = make_df(spark, "fingerprint bigint", [(key,) for key in keys])
    actual = find_similar_pairs(
        fingerprints_df, budget, subtree_size=subtree_size
    ).collect()
    expected = [
        pair for pair in combinations(keys, 2) if hamming_distance(*pair) <= budget
    ]
    assert to_multiset(map(sorted, actual)) == to_multiset(map(sorted, expected))


def test_groups_match_connected_components(spark, rows, groups):
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(groups)


def test_grouping_handles_skew_from_duplicates(spark, rows, groups, as_if_large):
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(groups)


def test_deduplication_keeps_one_row_per_group(spark, rows, groups):
    null_id_rows = [(None, generate_text(Random(seed), WORDS, 50)) for seed in (8, 9)]
    duplicate_id_row = (0, generate_text(Random(10), WORDS, 50))
    docs = documents(spark, [*rows, *null_id_rows, duplicate_id_row])
    canonical_rows = {rows[min_doc_id] for _, _, min_doc_id in groups}
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        documents(spark, [*canonical_rows, *null_id_rows, duplicate_id_row])
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
