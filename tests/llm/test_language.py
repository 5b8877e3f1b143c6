"""Tests for language identification and mixture estimation on three synthetic languages."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    generate_vocabulary,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import to_multiset, make_df
from tillstone.llm.language import fit_languages, identify_languages

ALPHABETS = {"aa": "bdfgklm", "bb": "klmnprst", "cc": "stçñжщ"}
TRAINING_SCHEMA = "text string, lang string"


def generate_language_text(language: str, num_words: int, seed: int) -> str:
    rng = Random(seed)
    return generate_text(
        rng, generate_vocabulary(rng, 300, ALPHABETS[language]), num_words
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_language_text(language, 200, seed), language)
        for language in ALPHABETS
        for seed in range(20)
    ]
    invalid_rows = [
        (None, "aa"),
        ("", "dd"),
        ("12 !", "dd"),
        ("unlabelled", None),
        (None, None),
    ]
    return with_conflicting_columns(
        make_df(spark, TRAINING_SCHEMA, rows + invalid_rows)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training)


def mixture(model, text: str) -> dict[str, float]:
    components = model.identify(pa.array([text]))[0]["mixture"].as_py()
    return {component["lang"]: component["share"] for component in components}


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = fit_languages(training.repartition(5))
    assert refitted_model.languages == model.languages == ["aa", "bb", "cc"]
    assert np.array_equal(refitted_model.log_probabilities, model.log_probabilities)


@pytest.mark.parametrize("language", ALPHABETS)
@pytest.mark.parametrize("length", [4, 100, 50_000])
def test_monolingual_text_returns_single_language(model, language, length):
    assert mixture(model, generate_language_text(language, length, 100).upper()) == {
        language: pytest.approx(1)
    }


@pytest.mark.parametrize(
    "lengths",
    [
        {"aa": 700, "bb": 300},
        {"cc": 500, "aa": 300, "bb": 200},
        {"bb": 20_000, "cc": 400},
    ],
)
def test_returns_language_proportions_in_descending_order(model, lengths):
    parts = {
        language: generate_language_text(language, length, 101)
        for language, length in lengths.items()
    }
    text = " ".join(parts.values())
    actual = mixture(model, text)
    assert list(actual) == list(lengths)
    assert actual == pytest.approx(
        {k: len(part) / len(text) for k, part in parts.items()}, abs=0.02
    )


def test_batch_with_varying_language_counts_matches_individual_predictions(model):
    language_sets = [["cc", "aa"], ["bb"], ["aa", "bb", "cc"], ["cc"], ["bb", "aa"]]
    texts = [
        " ".join(generate_language_text(language, 300, 105) for language in languages)
        for languages in language_sets
    ]
    batch_mixtures = model.identify(pa.array(texts)).field("mixture").to_pylist()
    for languages, text, components in zip(language_sets, texts, batch_mixtures):
        actual = {component["lang"]: component["share"] for component in components}
        assert set(actual) == set(languages)
        assert actual == pytest.approx(mixture(model, text))


def test_single_foreign_word_does_not_add_language(model):
    assert list(
        mixture(
            model,
            f"{generate_language_text('aa', 200, 102)} жaщeñi {generate_language_text('aa', 200, 103)}",
        )
    ) == ["aa"]


def test_ties_are_broken_by_language_name(spark):
    tied_model = fit_languages(
        make_df(spark, TRAINING_SCHEMA, [("same words", "zz"), ("same words", "yy")])
    )
    assert list(mixture(tied_model, "same")) == ["yy"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows([generate_language_text("bb", 30, 104), "\u0301", "²½"])
    result_df = identify_languages(documents(spark, rows), model)
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(rows)
    for text, language in result_df.select("text", "language").collect():
        if any(map(str.isalpha, text or "")):
            assert language.asDict(True) == model.identify(pa.array([text]))[0].as_py()
            assert language.lang in ALPHABETS and 0 < language.share <= 1
        else:
            assert tuple(language) == ("und", 0, [])


def test_fit_and_identify_handle_empty_inputs(spark, model):
    empty_model = fit_languages(make_df(spark, TRAINING_SCHEMA, []))
    assert empty_model.identify(pa.array(["words"]))[0]["lang"].as_py() == "und"
    assert identify_languages(documents(spark, []), model).collect() == []


def test_fit_raises_when_max_languages_is_exceeded(training):
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(training, max_languages=2)
