"""Tests for decontamination, comparing positional index search with a brute-force reference."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.llm.corpus import (
    documents,
    generate_vocabulary,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, make_df
from tillstone.llm.decontamination.index import PositionalIndex
from tillstone.llm.decontamination.overlap import (
    compute_benchmark_overlap,
    drop_contaminated,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = " ".join(f"q{i}" for i in range(20))


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def contains_subsequence(words: list[bytes], subsequence: list[bytes]) -> bool:
    remaining = iter(words)
    return all(word in remaining for word in subsequence)


def find_passages_brute_force(
    text: str | None, item: str | None, ngram_size: int, slop: int
) -> list[tuple]:
    words = tokenize(text)
    item_words = tokenize(item)
    matched = set()
    for offset in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
        ngram = item_words[offset : offset + ngram_size]
        for start in range(len(words)):
            for end in range(
                start + len(ngram), min(start + len(ngram) + slop, len(words)) + 1
            ):
                span = words[start:end]
                can_shrink = contains_subsequence(
                    span[1:], ngram
                ) or contains_subsequence(span[:-1], ngram)
                if contains_subsequence(span, ngram) and not can_shrink:
                    matched.update(range(start, end))
    starts = sorted(pos for pos in matched if pos - 1 not in matched)
    return list(
        zip(starts, sorted(pos + 1 for pos in matched if pos + 1 not in matched))
    )


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    rng = Random(0)
    words = ["a", "a", "B", "b,", "c", "dé"]
    texts = [generate_text(rng, words, rng.randint(0, 30)) for _ in range(40)]
    rows = with_edge_case_rows(texts)
    index_dir = str(tmp_path_factory.mktemp("index") / "postings")
    PositionalIndex.build(documents(spark, rows), index_dir, segment_bytes=300)
    return rows, PositionalIndex.open(spark, index_dir)


@pytest.mark.parametrize(("window", "slop"), [(1, 0), (4, 0), (13, 0), (3, 1), (5, 3)])
def test_phrase_and_proximity_search_match_brute_force(spark, crowded, window, slop):
    rows, index = crowded
    rng = Random(window)
    words = ["a", "b", "c", "DÉ", "dé"]
    texts = [generate_text(rng, words, length) for length in (1, 2, 3, 4, 6, 9, 20)]
    items = list(
        enumerate([*texts, rows[3][1], "a a a", "two words", "absent", "", None])
    )
    expected = [
        (doc_id, str(item_id), *passage)
        for doc_id, text in rows
        for item_id, item in items
        for passage in find_passages_brute_force(text, item, window, slop)
    ]
    assert to_multiset(
        index.search(make_df(spark, ITEM_SCHEMA, items), window, slop)
    ) == to_multiset(expected)


def test_passages_are_independent_of_benchmark_block_size(spark, crowded):
    _, index = crowded
    items_df = make_df(
        spark, ITEM_SCHEMA, enumerate(["a b c", "c c", "b a a b", "dé a"])
    )
    assert to_multiset(index.passages(items_df, 3, block_bytes=80)) == to_multiset(
        index.passages(items_df, 3)
    )


def test_job_count_does_not_grow_with_block_count(spark, crowded):
    _, index = crowded
    items_df = make_df(spark, ITEM_SCHEMA, enumerate(["a b c"] * 12))
    sc = spark.sparkContext

    def count_jobs(block_bytes: int) -> int:
        sc.setLocalProperty(
            "spark.jobGroup.id", job_group := f"blocks of {block_bytes}"
        )
        try:
            index.passages(items_df, 3, block_bytes=block_bytes)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(40) <= count_jobs(4000)


def test_overlap_counts_each_word_once_and_applies_five_percent_threshold(spark):
    question_words = QUESTION.split()
    ngram = " ".join(question_words[:13])
    rows = [
        (1, f"{ngram.upper()}! " + "x " * 247),
        (2, f"{ngram} " + "x " * 248),
        (3, " ".join(question_words[:12])),
        (4, " ".join(question_words[12:])),
        (5, f"{QUESTION} x short one"),
        (6, None),
        (7, "x " * 300_000 + QUESTION),
        (8, "nameless"),
    ]
    items = [
        (9, QUESTION),
        (9, QUESTION),
        (10, " ".join(question_words[5:])),
        (2, "Short one."),
    ]
    benchmark_df = make_df(spark, ITEM_SCHEMA, [*items, (None, "nameless")])
    overlap_df = compute_benchmark_overlap(
        PositionalIndex.build(documents(spark, rows)), benchmark_df
    )
    assert sorted(map(tuple, overlap_df.drop("passages").collect())) == [
        (1, 260, 13, ["9"], True),
        (2, 261, 13, ["9"], False),
        (3, 12, 0, [], False),
        (4, 8, 0, [], False),
        (5, 23, 22, ["10", "2", "9"], True),
        (6, 0, 0, [], False),
        (7, 300_020, 20, ["10", "9"], False),
        (8, 1, 1, [], True),
    ]


def test_drop_contaminated_filters_by_text_regardless_of_id(spark):
    clean_rows = with_edge_case_rows(
        [generate_text(Random(1), generate_vocabulary(Random(1), 50), 40)]
    )
    docs_df = documents(
        spark, [*clean_rows, (0, QUESTION), (None, QUESTION), *[(77, QUESTION)] * 5]
    )
    result_df = drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, [(1, QUESTION)]))
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df) == to_multiset(documents(spark, clean_rows))


def test_drop_contaminated_handles_empty_inputs(spark):
    docs_df = documents(spark, with_edge_case_rows([QUESTION]))
    assert to_multiset(
        drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, []))
    ) == to_multiset(docs_df)
    assert (
        drop_contaminated(
            documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
