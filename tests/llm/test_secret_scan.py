"""Tests for secret patterns, the CRF tagger and redaction. All credentials here are fake."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    generate_vocabulary,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset
from tillstone.llm.secret_scan import crf
from tillstone.llm.secret_scan.examples import generate_synthetic_examples
from tillstone.llm.secret_scan.patterns import find_pattern_spans
from tillstone.llm.secret_scan.scanning import (
    find_secrets,
    fit_secret_tagger,
    redact_secrets,
)

WORDS = generate_vocabulary(Random(0), 2000)
HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FRAGMENTS = ["Token", "api_key", "paſſword", *'é=: "', "AKIA", "ABCD1234", "c0ffee00"]


def passages(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    sentences = (
        generate_text(rng, WORDS, rng.randint(3, 15)).capitalize()
        for _ in range(6 * count)
    )
    return [". ".join(group) + "." for group in zip(*[sentences] * 6)]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_secret_tagger(documents(spark, with_edge_case_rows(passages(1, 300))))


def score_path(path, emissions, transitions, initial_tag=0) -> float:
    steps = zip([initial_tag, *path], path, emissions)
    return sum(
        transitions[prev_tag, tag] + emission[tag] for prev_tag, tag, emission in steps
    )


@pytest.mark.parametrize("length", [0, 1, 5, 127, 128, 129, 1000])
def test_blockwise_viterbi_finds_optimal_path(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(length, 3))
    transitions = rng.normal(size=(3, 3)) * 2
    best_scores = np.array([0, -np.inf, -np.inf])
    for emission in emissions:
        best_scores = (best_scores[:, None] + transitions).max(0) + emission
    path = crf.viterbi(emissions, transitions).tolist()
    path_score = (
        score_path(path, emissions, transitions) + transitions[[0, *path][-1], 0]
    )
    assert len(path) == length
    assert path_score == pytest.approx((best_scores + transitions[:, 0]).max())


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 1, 3))
    transitions = rng.normal(size=(3, 3))
    initial_tag, *true_path = tags = [1, 2, 0, 1, 2]

    def loss() -> float:
        paths = [true_path, *product(range(3), repeat=4)]
        true_score, *all_scores = (
            score_path(p, emissions[:, 0], transitions, initial_tag) for p in paths
        )
        return np.logaddexp.reduce(all_scores) - true_score

    gradients = crf.gradients(emissions, transitions, np.array(tags)[:, None])
    for array, gradient in zip([emissions, transitions], gradients):
        for index in np.ndindex(array.shape):
            base_loss = loss()
            array[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            array[index] -= 1e-7


@settings(max_examples=600)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "token=", HEX[:23], FAKE_ACCESS_KEY[:19]])
    ).map("".join)
)
def test_patterns_apply_min_length_after_matching(text):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    assert find_pattern_spans(pa.array([None, text])) == [[], expected]


def test_tagger_finds_exact_spans_of_held_out_secrets(tagger):
    examples = generate_synthetic_examples(passages(2, 200), 800, seed=9)
    spans_by_row = tagger.spans(pa.array([example.text for example in examples]))
    predicted = {
        (row, span.start, span.end)
        for row, spans in enumerate(spans_by_row)
        for span in spans
    }
    expected = {
        (row, *span) for row, example in enumerate(examples) for span in example.secrets
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_tagger_ignores_plain_text_and_pii(tagger):
    non_secrets = [
        "10.0.0.17",
        "jo.4@example.com",
        "+1 (555) 555-0100",
        "2024-08-10",
        "secret of life",
    ]
    texts = [
        f"{a} {non_secret} {b}"
        for non_secret in non_secrets
        for a, b in [passages(3, 2)]
    ]
    assert not any(tagger.spans(pa.array(texts + passages(4, 500))))


def test_combines_pattern_and_tagger_spans_using_code_point_offsets(spark, tagger):
    long_text = " ".join(passages(5, 1500))
    secrets_by_text = {
        f'é😀 token = "{HEX}" and {FAKE_ACCESS_KEY}': [
            ("assign", HEX),
            ("hex", HEX),
            ("access", FAKE_ACCESS_KEY),
        ],
        "東京 Authorization: Bearer q7Zt2LmX9vRk4PbW\nnext": [
            ("tagged", "q7Zt2LmX9vRk4PbW")
        ],
        f"{long_text} pwd: Xk29fLq0Zr7 {long_text}": [("tagged", "Xk29fLq0Zr7")],
    }
    rows = with_edge_case_rows(secrets_by_text)
    result_rows = find_secrets(documents(spark, rows), tagger).collect()
    assert to_multiset((row.doc_id, row.text) for row in result_rows) == to_multiset(
        rows
    )
    for row in result_rows:
        extracted = [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        assert extracted == secrets_by_text.get(row.text, [])


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, tagger):
    def make_docs(text: str):
        return documents(spark, with_edge_case_rows([text])).withColumn(
            "n_chars", F.length("text")
        )

    docs = make_docs(f'{FAKE_ACCESS_KEY} é token = "{HEX}" end')
    redacted_df = redact_secrets(docs, tagger)
    assert redacted_df.dtypes == docs.dtypes
    assert to_multiset(redacted_df) == to_multiset(
        make_docs('[SECRET] é token = "[SECRET]" end')
    )
    assert to_multiset(redact_secrets(redacted_df, tagger)) == to_multiset(redacted_df)


def test_fit_on_empty_corpus_returns_working_tagger(spark):
    docs = documents(spark, [])
    empty_corpus_tagger = fit_secret_tagger(docs, examples=1000)
    assert empty_corpus_tagger.spans(pa.array(["pwd=Xk29fLq0Zr7"])) == [
        [("tagged", 4, 15)]
    ]
    assert redact_secrets(docs, empty_corpus_tagger).count() == 0
