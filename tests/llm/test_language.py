"""Test hypervector profile properties and held-out accuracy on synthetic languages."""

import random

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.frames import create_df
from tests.llm.corpora import create_documents_df, generate_passage, generate_vocabulary
from tillway.llm.language import fit_language_model, identify_language, compute_profiles

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages: two share an alphabet, and the others each use a distinct script.
LANGUAGES = {
    "aa": generate_vocabulary(150, seed=1),
    "bb": generate_vocabulary(150, seed=2),
    "cyr": generate_vocabulary(150, "абвгдежзик"),
    "han": generate_vocabulary(150, "的一是不了人我在有他"),
}


def generate_samples(seed: int, samples_per_language: int, n_words: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (generate_passage(rng, n_words, words), lang)
        for lang, words in [*LANGUAGES.items()] * samples_per_language
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [("no language given", None), (None, "null"), ("12 34", "digits")]
    return fit_language_model(
        create_df(spark, generate_samples(0, 30, 60) + invalid_samples, LABELLED_SCHEMA)
    )


def test_cosine_similarity_approximates_trigram_overlap():
    rng = random.Random(1)
    first, second, common = (generate_passage(rng, 60) for _ in range(3))
    texts = [f"{first} {common}", f"{second} {common}"]
    left, right = (
        {f" {text} "[pos : pos + 3] for pos in range(len(text))} for text in texts
    )
    vectors = compute_profiles(texts, 1 << 16).astype(float)
    cosine = vectors[0] @ vectors[1] / np.linalg.norm(vectors, axis=1).prod()
    assert cosine == pytest.approx(
        len(left & right) / (len(left) * len(right)) ** 0.5, abs=0.02
    )


def test_profiles_depend_on_letter_order_but_not_case_or_punctuation():
    plain, noisy, reversed_ = compute_profiles(
        ["abc def", "1. ABC, -- Def!", "fed cba"], 4096
    )
    assert (plain == noisy).all()
    assert abs(plain @ reversed_) < 0.1 * (plain @ plain)


def test_identifies_language_of_short_held_out_texts(spark, model):
    assert model.languages == tuple(LANGUAGES)
    predictions_df = identify_language(
        create_df(spark, generate_samples(2, 400, 12), LABELLED_SCHEMA).coalesce(1),
        model,
    )
    assert (
        predictions_df.filter(
            "lang_pred != lang OR score NOT BETWEEN 0.05 AND 1"
        ).count()
        == 0
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "123 ½ Ⅷ", "😀 _ ́"]
    predictions_df = identify_language(
        create_documents_df(spark, dict(enumerate([*texts, "ж"]))), model
    )
    undetermined_df = predictions_df.filter("lang_pred = 'und'").select("text", "score")
    assert_rows(undetermined_df, [(text, 0.0) for text in texts])


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = create_documents_df(spark, {1: "same words"})
    tied_model = fit_language_model(
        create_df(spark, [("same words", "zz"), ("same words", "mm")], LABELLED_SCHEMA)
    )
    empty_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert_rows(identify_language(docs, tied_model).drop("text"), [(1, "mm", 1.0)])
    assert_rows(identify_language(docs, empty_model).drop("text"), [(1, "und", 0.0)])
