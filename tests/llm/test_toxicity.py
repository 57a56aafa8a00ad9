"""Tests for the clause grammar and toxicity model training. All abusive sentences are synthetic."""

import random

import pytest

from tests.comparing import assert_rows
from tests.frames import create_df
from tests.llm.corpora import create_documents_df, generate_prose
from tillway.llm.abuse_grammar import AbuseGrammar
from tillway.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tillway.llm.transducers import Transducer

LABELS_SCHEMA = "doc_id long, toxic int"
SLURS = ["zorgwit", "quuxling", "vrystz"]


@pytest.mark.parametrize(
    ("text", "scores"),
    [
        ("Have a nice day.", []),
        ("What an idiot", [1]),
        ("You are an IDIOT!", [2.5]),
        ("Idiot, that is you", [2.5]),
        ("You stupid idiot", [5]),
        ("You are not an idiot.", [0.25]),
        ("You aren’t an idiot.", [0.25]),
        ("Not that it matters much, what an idiot", [1]),
        ("It is not so. Idiot.", [1]),
        ("Not wise but stupid", [1]),
        ("Thank you. What an idiot I was.", [1]),
        ("Somebody called you an idiot.", [0.375]),
        ('The sign read "Stupid. Idiot." Stupid sign.', [0.15, 0.15, 1]),
        ('An open " ends with its line\nidiot', [1]),
        ("I will kill you.", [5]),
        ("I will never hurt you.", [0.5]),
        ("The witness said he will kill you.", [0.75]),
        ("Kill the process.", [0.05]),
        ("idiotic idiots_", []),
    ],
)
def test_clause_scores_depend_on_context(text, scores):
    grammar = AbuseGrammar({"idiot": 1.0, "stupid": 1.0})
    assert list(grammar.clause_scores(text)) == pytest.approx(scores)


def test_transducer_composition_matches_sequential_application():
    delay = Transducer(
        0, lambda previous, symbol: (symbol, previous, 2.0 if symbol else 1.0)
    )
    parity = Transducer(
        0,
        lambda is_odd, symbol: (
            is_odd ^ symbol,
            is_odd ^ symbol,
            3.0 if is_odd else 1.0,
        ),
    )
    symbols = random.Random(0).choices([0, 1], k=50)
    delay_output = list(delay.compile([0, 1]).run(symbols))
    parity_output = parity.compile([0, 1]).run(symbol for symbol, _ in delay_output)
    expected = [
        (symbol, delay_weight * parity_weight)
        for (_, delay_weight), (symbol, parity_weight) in zip(
            delay_output, parity_output
        )
    ]
    assert list(delay.then(parity).compile([0, 1]).run(symbols)) == expected


def test_model_without_labels_flags_attacks_but_not_negations_or_reported_speech(spark):
    is_toxic_by_text = {
        "You are a pathetic loser.": True,
        "I'm gonna hurt you": True,
        "You are not a loser.": False,
        'The review said "pathetic".': False,
        "": False,
        None: False,
    }
    docs_df = create_documents_df(spark, dict(enumerate(is_toxic_by_text)))
    model = fit_toxicity_model(
        docs_df, create_df(spark, [(0, None), (None, 1)], LABELS_SCHEMA)
    )
    assert model == ToxicityModel()
    scored_df = score_toxicity(docs_df, model).selectExpr("text", "score >= 0.3")
    assert_rows(scored_df, list(is_toxic_by_text.items()))


def generate_forum_corpus(seed: int) -> dict[int, str]:
    """Generate posts where IDs divisible by five use invented slurs and "trash" is always benign."""
    rng = random.Random(seed)

    def generate_post(is_toxic: bool) -> str:
        keywords = (
            rng.choices(SLURS, k=3)
            if is_toxic
            else rng.choices(["trash", "glass", "paper"])
        )
        return " ".join(f"{generate_prose(rng, 2)} Such {word}." for word in keywords)

    return {n: generate_post(n % 5 == 0) for n in range(400)}


def test_training_learns_new_insults_and_zeroes_benign_word_weights(spark):
    duplicate_docs = {
        n: f"{' '.join(SLURS)} by the quiet lighthouse" for n in range(1000, 1050, 5)
    }
    corpus = generate_forum_corpus(1) | duplicate_docs
    labels_df = create_df(
        spark, [(n, int(n % 5 == 0)) for n in [*corpus, *duplicate_docs]], LABELS_SCHEMA
    )

    model = fit_toxicity_model(create_documents_df(spark, corpus), labels_df)

    assert set(model.insults) - set(ToxicityModel().insults) == set(SLURS)
    assert model.insults["trash"] == 0
    held_out_df = score_toxicity(
        create_documents_df(spark, generate_forum_corpus(2)), model
    )
    assert held_out_df.filter("(score >= 0.3) != (doc_id % 5 = 0)").count() == 0


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_yields_scores_near_that_label(spark, label):
    docs_df = create_documents_df(spark, generate_forum_corpus(3))
    model = fit_toxicity_model(
        docs_df, create_df(spark, [(n, label) for n in range(400)], LABELS_SCHEMA), 200
    )
    assert (
        score_toxicity(docs_df, model).filter(f"NOT abs(score - {label}) < 0.2").count()
        == 0
    )
