"""Tests for the toxicity model's gradients, sliding windows, training and predictions."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_vocabulary,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, get_final_plan, make_df
from tillstone.llm.toxicity import scoring
from tillstone.llm.toxicity.model import Windows
from tillstone.llm.toxicity.network import AttentiveGru
from tillstone.llm.toxicity.training import ToxicitySettings

LABEL_SCHEMA = "doc_id bigint, toxic int"
WORDS = generate_vocabulary(Random(0), 600)
# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["zwyxhead", "vuzzwick", "jaxwhazz"]
FAST_SETTINGS = ToxicitySettings(window=16, stride=12)


def text(rng: Random, is_toxic: bool) -> str:
    words = generate_text(rng, WORDS, rng.randint(5, 120)).split()
    if is_toxic:
        words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_labelled_docs(spark, count: int):
    rng = Random(1)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)]
    docs = documents(
        spark, [(doc_id, text(rng, is_toxic)) for doc_id, is_toxic in labels]
    )
    return docs, make_df(
        spark, LABEL_SCHEMA, [*labels, labels[0], (None, 1), (1, None), (10**9, 1)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return scoring.fit_toxicity(*make_labelled_docs(spark, 600), FAST_SETTINGS)


def scores(model, texts) -> np.ndarray:
    return model.scores(pa.array(texts, pa.string())).to_numpy()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = AttentiveGru.at_random(3, 2, rng).weights
    network = AttentiveGru(
        {name: rng.normal(size=w.shape) for name, w in initial_weights.items()}
    )
    inputs = rng.normal(size=(4, 3))
    windows = rng.integers(4, size=(3, 5))
    labels = np.array([1, 0, 1])

    def loss() -> float:
        logits = network.logits(network.project(inputs), windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = network.gradients(inputs, windows, labels)
    pairs = [
        (inputs, input_grads),
        *((network.weights[name], weight_grads[name]) for name in initial_weights),
    ]
    for array, gradient in pairs:
        for index in np.ndindex(array.shape):
            base_loss = loss()
            array[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            array[index] -= 1e-7


@pytest.mark.parametrize("length", [0, 1, 4, 5, 7, 8, 23])
def test_windows_overlap_and_cover_every_word(length):
    windows = Windows.over(
        pa.array([" ".join(f"w{i}" for i in range(length))]), width=4, stride=3
    )
    covered = [
        set(range(start, end)) for start, end in zip(windows.starts, windows.ends)
    ]
    assert set().union(*covered) == set(range(length))
    assert all(
        window & next_window for window, next_window in zip(covered, covered[1:])
    )


def test_classifies_held_out_texts(model):
    rng = Random(2)
    assert (scores(model, [text(rng, True) for _ in range(200)]) >= 0.7).mean() >= 0.98
    assert (scores(model, [text(rng, False) for _ in range(200)]) >= 0.7).mean() <= 0.02


@pytest.mark.parametrize("place", [0, 31_415, 100_000])
def test_detects_single_toxic_word_anywhere_in_long_text(model, place):
    words = generate_text(Random(3), WORDS, 100_000).split()
    with_toxic_word = [*words[:place], TOXIC_WORDS[0].upper(), *words[place:]]
    clean_score, toxic_score = scores(
        model, [" ".join(words), " ".join(with_toxic_word)]
    )
    assert clean_score < 0.7 <= toxic_score


def test_character_features_detect_out_of_vocabulary_variants(model):
    assert (
        scores(model, [f"{WORDS[0]} {word}s {WORDS[1]}" for word in TOXIC_WORDS]) >= 0.7
    ).all()


def test_scoring_ignores_case_and_unicode_punctuation(model):
    plain_score, formatted_score = scores(
        model, [f"école {TOXIC_WORDS[1]} ja", f"ÉCOLE—“{TOXIC_WORDS[1].title()}”… ja"]
    )
    assert plain_score == pytest.approx(formatted_score) and plain_score >= 0.7


def test_scores_align_with_input_rows(spark, model):
    rows = with_edge_case_rows([text(Random(4), True), text(Random(5), False)])
    scored_df = scoring.score_toxicity(documents(spark, rows), model)
    assert to_multiset(scored_df.select("doc_id", "text")) == to_multiset(rows)
    for row in scored_df.collect():
        assert row.toxicity == pytest.approx(scores(model, [row.text])[0], abs=1e-5)
    assert scores(model, EDGE_CASE_TEXTS[:3]).tolist() == [0, 0, 0]


def test_drop_toxic_preserves_clean_rows_without_shuffle(spark, model):
    clean_rows = with_edge_case_rows([text(Random(5), False)])
    filtered_df = scoring.drop_toxic(
        documents(spark, [*clean_rows, (99, text(Random(4), True))]), model
    )
    assert to_multiset(filtered_df) == to_multiset(documents(spark, clean_rows))
    assert "Exchange" not in get_final_plan(filtered_df)
    assert scoring.drop_toxic(documents(spark, []), model).count() == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        scoring, "train", lambda texts, labels, _: (texts.to_pylist(), labels)
    )
    docs, labels_df = make_labelled_docs(spark, 200)
    settings = ToxicitySettings(max_texts_per_class=20, max_bytes_per_class=5000)
    texts, labels = scoring.fit_toxicity(docs, labels_df, settings)
    assert (texts, labels) == scoring.fit_toxicity(
        docs.union(docs).repartition(5), labels_df, settings
    )
    for class_label in (False, True):
        sizes = [
            len(sample) for sample, label in zip(texts, labels) if label == class_label
        ]
        assert 0 < len(sizes) <= 20 and sum(sizes) <= 5000


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(0, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, marks):
    untrained_model = scoring.fit_toxicity(
        documents(spark, [(0, "a b")]), make_df(spark, LABEL_SCHEMA, marks)
    )
    assert scores(untrained_model, ["a b", None]).tolist() == [0, 0]
