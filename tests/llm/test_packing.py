"""Tests that packing preserves tokens, fills sequences and matches a reference BM25 ranking."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from pathlib import Path
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length, lit, spark_partition_id
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    generate_vocabulary,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset
from tillstone.llm.arrays import hash_to_bucket
from tillstone.llm.encoding import Encoder
from tillstone.llm.packing import chains, retrieval
from tillstone.llm.packing.bm25 import TERM_BUCKETS, ShardIndex, CorpusStatistics, Terms
from tillstone.llm.packing.seeds import SeedIndex
from tillstone.llm.packing.sequences import (
    PackingSettings,
    assemble_sequences,
    pack_documents,
)
from tillstone.llm.packing.shards import deal_into_shards
from tillstone.session import fallback_settings
from tillstone.sources import files
from tillstone.sources.scratch import get_checkpoint_dir

SMALL_SETTINGS = PackingSettings(window=128, shard_bytes=30_000)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder.from_file()


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def generate_topic_texts(count: int) -> list[str]:
    rng = Random(0)
    topics = [generate_vocabulary(rng, 40) for _ in range(5)]
    return [
        generate_text(rng, topics[n % 5] + ["the"], rng.randint(3, 40))
        for n in range(count)
    ]


def build_reference_bm25(texts: list[str]) -> Callable[[int, int], float]:
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    avg_doc_length = sum(counts.total() for counts in term_freqs) / len(texts)

    def bm25(seed: int, doc_id: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs[doc_id].total() / avg_doc_length)
        return sum(
            math.log1p((len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (
                term_freqs[doc_id][term]
                * 2.2
                / (term_freqs[doc_id][term] + length_norm)
            )
            for term in term_freqs[seed]
        )

    return bm25


def compute_greedy_order(
    texts: list[str], lengths: list[int], window: int
) -> list[int]:
    bm25 = build_reference_bm25(texts)
    unused, order, seed, offset = list(range(len(texts))), [], None, 0
    while unused:
        candidates = [
            doc_id for doc_id in unused if seed is not None and bm25(seed, doc_id) > 0
        ]
        selected = max(
            candidates, key=lambda doc_id: bm25(seed, doc_id), default=unused[0]
        )
        unused.remove(selected)
        order.append(selected)
        offset += lengths[selected]
        if offset >= window or not candidates:
            offset %= window
            seed = selected if offset else None
    return order


def build_shard_index(texts: list[str]) -> tuple[ShardIndex, CorpusStatistics]:
    terms = Terms.of(pa.array(texts))
    doc_freqs = np.bincount(
        hash_to_bucket(terms.postings()[0], TERM_BUCKETS), minlength=TERM_BUCKETS
    )
    statistics = CorpusStatistics.of(doc_freqs, len(texts), len(terms.hashes))
    return ShardIndex(pa.array(texts), statistics), statistics


def test_pieces_reconstruct_documents_and_fill_sequences(spark, encoder, ids_of):
    rows = with_edge_case_rows(
        [*generate_topic_texts(200), "long " * 20_000, "word " * 126 + "word"]
    )
    pieces_df = pack_documents(documents(spark, rows), encoder, SMALL_SETTINGS)
    reconstructed, sequences = [], defaultdict(list)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        if piece.start == 0:
            reconstructed.append([piece.doc_id, piece.doc_tokens])
        assert piece.start == len(reconstructed[-1]) - 2
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(ids),
        )
        reconstructed[-1] += ids
        sequences[piece.sequence_id] += ids
    assert to_multiset(reconstructed) == to_multiset(
        (i, len(ids_of(text)), *ids_of(text)) for i, text in rows
    )

    assert len({sequence_id >> 32 for sequence_id in sequences}) > 3
    for sequence_id, ids in sequences.items():
        assert len(ids) == 128 or (
            0 < len(ids) < 128 and sequence_id + 1 not in sequences
        )
    assembled = (
        assemble_sequences(pieces_df).select("sequence_id", "token_ids").collect()
    )
    assert {n: np.frombuffer(ids, "<u4").tolist() for n, ids in assembled} == sequences


def test_neighbours_are_ordered_by_bm25_score(spark, encoder, ids_of):
    texts = [*generate_topic_texts(80), "loner", "twin text", "twin text", "twin text"]
    docs_df = documents(spark, enumerate(texts))
    pieces_df = pack_documents(docs_df, encoder, PackingSettings(window=128))
    first_pieces = (
        pieces_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    expected = compute_greedy_order(texts, [len(ids_of(text)) for text in texts], 128)
    assert [piece.doc_id for piece in first_pieces] == expected


def test_neighbours_are_ranked_across_all_shards(spark, encoder):
    texts = [f"{text} shared" for text in generate_topic_texts(120)]
    settings = PackingSettings(window=20_000, shard_bytes=5_000)
    pieces_df = pack_documents(documents(spark, enumerate(texts)), encoder, settings)
    seed, *neighbours = pieces_df.orderBy("sequence_id", "offset").collect()
    bm25 = build_reference_bm25(texts)
    scores = [
        bm25(seed.doc_id, doc_id)
        for doc_id in range(len(texts))
        if doc_id != seed.doc_id
    ]
    actual = [bm25(seed.doc_id, piece.doc_id) for piece in neighbours]
    assert all(scores) and actual == pytest.approx(sorted(scores, reverse=True))


def test_each_chain_selects_highest_scoring_unused_document(
    spark, encoder, ids_of, monkeypatch
):
    rng = Random(1)
    placements = []
    original_run = chains._PackingState.run
    words = generate_vocabulary(rng, 900)
    texts = [" ".join(rng.sample(words, rng.randint(3, 30))) for _ in range(90)]
    texts += ["the same text"] * 40 + [f"loner{i}" for i in range(10)] + [""] * 10

    def spy_run(state):
        placements.extend(original_run(state))
        return iter(placements)

    monkeypatch.setattr(chains._PackingState, "run", spy_run)
    monkeypatch.setattr(chains, "_SEQUENCES_PER_CHAIN", 4)
    monkeypatch.setattr(chains, "_FIRST_DEPTH", 2)
    pieces_df = pack_documents(
        documents(spark, enumerate(texts)), encoder, SMALL_SETTINGS
    )
    first_pieces = {
        (row.sequence_id, row.offset): row
        for row in pieces_df.filter("start = 0").collect()
    }
    bm25 = build_reference_bm25(texts)
    unused = set(range(len(texts)))
    seeds = {}
    for _, chain, position, _ in placements:
        piece, seed = first_pieces[
            (chain << 32) + position // 128, position % 128
        ], seeds.get(chain)
        best_score = 0 if seed is None else max(bm25(seed, doc_id) for doc_id in unused)
        assert piece.score == pytest.approx(best_score)
        assert not best_score or bm25(seed, piece.doc_id) == pytest.approx(best_score)
        unused.remove(piece.doc_id)
        end = piece.offset + len(ids_of(texts[piece.doc_id]))
        if end >= 128 or not best_score:
            seeds[chain] = piece.doc_id if end % 128 else None
    assert not unused and len(seeds) > 3


@pytest.mark.parametrize("seeds", [range(60), [59], [0]])
def test_multilingual_scores_match_reference_and_are_equal_for_duplicates(seeds):
    rng = Random(2)
    languages = [generate_vocabulary(rng, 60) for _ in range(3)]
    vocabularies = [
        words + 20 * words[:4] for words in [*languages, sum(languages, [])]
    ]
    texts = 2 * [
        "",
        *(generate_text(rng, vocabularies[n % 4], 1 + n) for n in range(59)),
    ]
    terms = Terms.of(pa.array(texts))
    doc_freqs = np.bincount(
        hash_to_bucket(terms.postings()[0], TERM_BUCKETS), minlength=TERM_BUCKETS
    )
    statistics = CorpusStatistics.of(doc_freqs, len(texts), len(terms.hashes))
    shard = ShardIndex(pa.array(texts), statistics)
    unused = np.arange(120) % 5 != 1
    index = SeedIndex(shard.terms_of(np.array(seeds)), statistics)
    actual = np.zeros((120, len(seeds)))
    bm25 = build_reference_bm25(texts)
    for doc_id, scores in index.scores(shard, unused):
        actual[doc_id, index.order] = scores
    expected = np.array(
        [[bm25(seed, candidate) for seed in seeds] for candidate in range(120)]
    )
    assert actual == pytest.approx(expected * unused[:, None])
    assert (actual[:60] == actual[60:]).all()


def test_long_documents_in_skewed_corpus_are_scored_without_scanning_postings():
    rng, words = Random(3), [f"w{i}" for i in range(3000)]
    # Keep one word per hash bucket: colliding words would share an IDF, unlike in reference BM25.
    buckets = hash_to_bucket(Terms.of(pa.array(words)).hashes, TERM_BUCKETS)
    words = list(dict(zip(buckets, words)).values())
    texts = [" ".join(rng.sample(words, 1500)) for _ in range(60)]
    texts += [generate_text(rng, words, 3) for _ in range(2000)]
    shard, statistics = build_shard_index(texts)
    index = SeedIndex(shard.terms_of(np.arange(30)), statistics)
    scan_sizes = []

    class SpyArray(np.ndarray):
        def take(self, rows, axis):
            scan_sizes.append(len(rows) * self.shape[1])
            return np.asarray(self).take(rows, axis)

    index._strips = index._strips.view(SpyArray)
    actual = np.zeros((60, 30))
    bm25 = build_reference_bm25(texts)
    for doc_id, scores in index.scores(shard, np.arange(len(texts)) // 30 == 1):
        actual[doc_id, index.order] = scores
    assert actual[30:].diagonal() == pytest.approx([bm25(n, 30 + n) for n in range(30)])
    shared_terms = 30 * 30 * 750
    assert sum(scan_sizes) < shared_terms / 20


@pytest.mark.parametrize("seeds", [range(700), [700], [701], [700, 701, 702]])
def test_scores_are_independent_of_batching_density_threshold_and_compaction(
    seeds, monkeypatch
):
    texts = [
        *generate_topic_texts(700),
        "",
        "the " * 70_000,
        " ".join(map(str, range(40_000))),
    ]
    (shard, statistics), unused = (
        build_shard_index(texts),
        np.arange(len(texts)) % 5 != 3,
    )

    def compute_scores(shard_index: ShardIndex) -> np.ndarray:
        index = SeedIndex(shard.terms_of(np.array(seeds)), statistics)
        score_matrix = np.zeros((len(texts), len(seeds)))
        for doc_id, scores in index.scores(shard_index, unused):
            score_matrix[doc_id, index.order] = scores
        return score_matrix

    expected = compute_scores(shard)
    assert expected[701, 0] == pytest.approx(build_reference_bm25(texts)(seeds[0], 701))
    assert (compute_scores(shard.reduced_to(unused)) == expected).all()
    monkeypatch.setattr("tillstone.llm.packing.seeds._SEEDS_AT_ONCE", 7)
    monkeypatch.setattr("tillstone.llm.packing.seeds._SCORES_AT_ONCE", 50_000)
    for density_threshold in (0, 1):
        monkeypatch.setattr(
            "tillstone.llm.packing.seeds._DENSE_SHARE", density_threshold
        )
        assert (compute_scores(shard) == expected).all()


def test_top_k_selection_is_batched_and_breaks_ties_by_document_index(monkeypatch):
    rng = np.random.default_rng(0)
    trim_calls = []
    original_trim = retrieval._TopHitsAccumulator.trim
    # Include many ties, plus scores that are indistinguishable in float32.
    scores = rng.integers(0, 30, (400, 2000)) * (
        1 + rng.integers(0, 3, (400, 2000)) * 1e-12
    )
    scores[3:, 0] = scores[:, 1] = 0
    depths = rng.choice([1, 2, 7, 64, 500], 2000)

    def spy_trim(accumulator, seeds):
        trim_calls.append(seeds)
        return original_trim(accumulator, seeds)

    monkeypatch.setattr(retrieval._TopHitsAccumulator, "trim", spy_trim)
    stub_index = SimpleNamespace(
        order=np.arange(2000), scores=lambda shard, _: enumerate(shard)
    )
    shards = [(250, scores[250:]), (0, scores[:250])]
    unused = np.packbits(np.ones(400, bool))
    actual = pa.Table.from_batches(
        retrieval._search_indexes(shards, stub_index, depths, unused)
    )
    for hits, seed_scores, depth in zip(
        actual["hits"].to_pylist(), scores.T, depths, strict=True
    ):
        expected = [
            (n, seed_scores[n])
            for n in np.argsort(-seed_scores, kind="stable")[:depth]
            if seed_scores[n]
        ]
        assert sorted(np.frombuffer(hits, retrieval._HIT).tolist()) == sorted(expected)
    assert len(trim_calls) < 500


@pytest.mark.parametrize("few_terms", [0, 10_000])
def test_pairs_below_score_threshold_are_pruned_before_matmul(few_terms, monkeypatch):
    rng = Random(4)
    op_counts = []
    original_matmul = np.matmul
    words = generate_vocabulary(rng, 300)
    texts = [" ".join(rng.sample(words, 200)) for _ in range(60)]
    texts += [" ".join(rng.sample(words, 30)) for _ in range(900)]
    shard, statistics = build_shard_index(texts)
    index = SeedIndex(shard.terms_of(np.arange(40)), statistics)

    def spy_matmul(left, right, **kwargs):
        op_counts.append(left.size * right.shape[1])
        return original_matmul(left, right, **kwargs)

    def score_and_count_ops(*thresholds: np.ndarray) -> tuple[np.ndarray, int]:
        op_counts.clear()
        scores_by_doc = dict(
            index.scores(shard, np.arange(len(texts)) >= 40, *thresholds)
        )
        return np.array(
            [scores_by_doc[doc_id] for doc_id in sorted(scores_by_doc)]
        ), sum(op_counts)

    monkeypatch.setattr(np, "matmul", spy_matmul)
    monkeypatch.setattr("tillstone.llm.packing.seeds._FEW_TERMS", few_terms)
    monkeypatch.setattr("tillstone.llm.packing.seeds._SCORES_AT_ONCE", 100_000)
    exact, exact_ops = score_and_count_ops()
    thresholds = np.sort(exact, axis=0)[-5]
    pruned, pruned_ops = score_and_count_ops(thresholds)
    assert (pruned[exact >= thresholds] == exact[exact >= thresholds]).all() and (
        pruned <= exact
    ).all()
    assert 0 < pruned_ops < exact_ops / 4


@pytest.mark.parametrize("few_terms", [0, 10_000])
def test_pruning_preserves_top_k_hits_and_tie_breaking(few_terms, monkeypatch):
    texts = 3 * [*generate_topic_texts(300), "", "loner"]
    full_index, statistics = build_shard_index(texts)
    # Duplicates with lower indices are searched later and must replace hits with the same score.
    shards = [
        (n, ShardIndex(pa.array(texts[n : n + 302]), statistics)) for n in (604, 302, 0)
    ]
    index = SeedIndex(full_index.terms_of(np.arange(302)), statistics)
    depths = 3 ** (np.arange(302) % 4)
    exact = np.zeros((302, len(texts)))
    unused = np.arange(len(texts)) % 7 != 2
    for doc_id, scores in index.scores(full_index, unused):
        exact[index.order, doc_id] = scores
    monkeypatch.setattr("tillstone.llm.packing.seeds._FEW_TERMS", few_terms)
    monkeypatch.setattr("tillstone.llm.packing.seeds._SEEDS_PER_STEP", 3)
    actual = pa.Table.from_batches(
        retrieval._search_indexes(
            shards, index, depths, np.packbits(unused), prunes=True
        )
    )
    for hits, seed_scores, depth in zip(
        actual.sort_by("seed")["hits"], exact, depths, strict=True
    ):
        expected = [
            (n, seed_scores[n])
            for n in np.argsort(-seed_scores, kind="stable")[:depth]
            if seed_scores[n]
        ]
        assert sorted(np.frombuffer(hits.as_py(), retrieval._HIT).tolist()) == sorted(
            expected
        )


def test_top_k_selection_amortizes_sorting_for_large_k(monkeypatch):
    scores = np.random.default_rng(1).random((4000, 50))
    sort_sizes = []
    original_top_k = retrieval._best_of_each

    def spy_top_k(hits, *args):
        sort_sizes.append(len(hits))
        return original_top_k(hits, *args)

    monkeypatch.setattr(retrieval, "_best_of_each", spy_top_k)
    monkeypatch.setattr(retrieval, "_WAITING_HITS", 1000)
    accumulator = retrieval._TopHitsAccumulator(np.full(50, 300))
    for doc_id, row in enumerate(scores):
        accumulator.offer(doc_id, row)
    ((_, hit_lists),) = accumulator.lists()
    actual = [
        np.sort(np.frombuffer(hits, retrieval._HIT)["score"])
        for hits in hit_lists.to_pylist()
    ]
    assert (actual == np.sort(scores.T)[:, -300:]).all()
    assert sum(sort_sizes) < 15 * 50 * 300


def test_shuffle_files_are_cleaned_up_before_search(spark, encoder, monkeypatch):
    texts = generate_topic_texts(200)
    original_place_documents = chains.place_documents
    new_files = []
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def spy_place_documents(*args):
        new_files.extend(list_shuffle_files() - existing_files)
        return original_place_documents(*args)

    sharding_result = deal_into_shards(
        documents(spark, enumerate(texts)), PackingSettings().shard_bytes
    )
    existing_files = list_shuffle_files()
    monkeypatch.setattr(
        "tillstone.llm.packing.sequences.deal_into_shards", lambda *_: sharding_result
    )
    monkeypatch.setattr(
        "tillstone.llm.packing.sequences.place_documents", spy_place_documents
    )
    assert pack_documents(sharding_result[0], encoder).filter(
        "start = 0"
    ).count() == len(texts)
    assert existing_files and not new_files


def test_index_compaction_drops_placed_documents_without_changing_output(
    spark, encoder, monkeypatch
):
    docs_df = documents(spark, with_edge_case_rows(generate_topic_texts(120)))
    index_sizes = []
    original_neighbours = retrieval.CorpusIndex.neighbours

    def spy_neighbours(index, *args):
        index_sizes.append(index.rows.agg(F.sum(length("index"))).first()[0])
        return original_neighbours(index, *args)

    monkeypatch.setattr(chains, "_SEQUENCES_PER_CHAIN", 8)
    expected = to_multiset(pack_documents(docs_df, encoder, SMALL_SETTINGS))
    monkeypatch.setattr(chains, "_MIN_DROPPED_TOKENS", 1)
    monkeypatch.setattr(retrieval.CorpusIndex, "neighbours", spy_neighbours)
    stage_glob = f"{get_checkpoint_dir(spark)}/stage_*"
    existing_paths = set(files.glob_paths(spark, stage_glob))
    assert to_multiset(pack_documents(docs_df, encoder, SMALL_SETTINGS)) == expected
    assert len(set(index_sizes)) > 2 and index_sizes == sorted(
        index_sizes, reverse=True
    )
    new_paths = set(files.glob_paths(spark, stage_glob)) - existing_paths
    assert sum("index" in spark.read.parquet(path).columns for path in new_paths) == 1


def test_index_partition_count_is_capped_at_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    binary_cols = lit(bytes(4)).alias("lengths"), lit(b"").alias("index")
    parts_df = (
        spark.range(4 * num_cores, numPartitions=4 * num_cores)
        .toDF("part")
        .select("part", *binary_cols)
    )
    index = retrieval.CorpusIndex.of(
        parts_df, CorpusStatistics.of(np.zeros(TERM_BUCKETS), 0, 0)
    )
    assert (index.rows.rdd.getNumPartitions(), index.rows.count()) == (
        num_cores,
        4 * num_cores,
    )


def test_shards_are_balanced_across_partitions(spark):
    sharded_df, _ = deal_into_shards(
        documents(spark, enumerate(generate_topic_texts(2000))), 30_000
    )
    partitions = (
        sharded_df.groupBy(spark_partition_id()).agg(count_distinct("shard")).collect()
    )
    shard_counts = [count for _, count in partitions]
    assert sum(shard_counts) > 30 and max(shard_counts) <= min(3, min(shard_counts) + 1)


def test_packing_is_independent_of_partitioning(spark, encoder):
    docs_df = documents(spark, with_edge_case_rows(generate_topic_texts(200)))
    repartitioned_result_df = pack_documents(
        docs_df.repartition(7, F.hash("text")), encoder, SMALL_SETTINGS
    )
    assert to_multiset(pack_documents(docs_df, encoder, SMALL_SETTINGS)) == to_multiset(
        repartitioned_result_df
    )


def test_duplicate_texts_do_not_skew_shards(spark):
    texts = [*generate_topic_texts(600), *["the same text"] * 600]
    sharded_df, _ = deal_into_shards(
        documents(spark, enumerate(texts)), SMALL_SETTINGS.shard_bytes
    )
    shard_sizes = Counter(row.shard for row in sharded_df.collect())
    assert max(shard_sizes.values()) < 2 * len(texts) / len(shard_sizes)


def test_preserves_duplicate_rows_across_arrow_batches(spark, encoder, ids_of):
    with fallback_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        pieces = pack_documents(
            documents(spark, [(7, "again")] * 100), encoder, SMALL_SETTINGS
        ).collect()
    assert sum(piece.length for piece in pieces) == 100 * len(ids_of("again"))
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).collect() == []
