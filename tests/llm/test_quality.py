"""Tests for the quality rules, host-level filtering and the weakly supervised classifier."""

import random

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    create_documents_df,
    assign_doc_ids,
    generate_passage,
    generate_prose,
)
from tillway.llm.labellers import ABSTAIN, GOOD, JUNK
from tillway.llm.quality_model import fit_label_model, fit_quality_model, score_quality
from tillway.llm.quality_rules import (
    fit_beta_prior,
    evaluate_documents,
    compute_document_metrics,
)

SCHEMA_WITH_SOURCE = "doc_id long, text string, source string"


def test_document_metrics_match_brute_force(spark):
    rng = random.Random(0)
    vocabulary = ["a", "b", "a", "é#", "\n", "\n \n", "\r\n", "x" * 40, "x" * 39 + "y"]
    corpus = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_passage(rng, n % 60, vocabulary) for n in range(300)),
        ]
    )
    metrics_df = compute_document_metrics(create_documents_df(spark, corpus)).drop(
        "text"
    )
    assert_rows(
        metrics_df,
        [(n, *brute_force.compute_quality_counts(text)) for n, text in corpus.items()],
    )


def test_base_rules_fail_only_beyond_thresholds(spark):
    def make_text_with_repeated_ngram(n_words: int) -> str:
        return " ".join(WORDS[: n_words - 5] + WORDS[:5])

    texts = [
        " ".join(WORDS[:9]),
        " ".join(WORDS[:10]),
        make_text_with_repeated_ngram(49),
        make_text_with_repeated_ngram(50),
    ]
    docs_df = create_df(
        spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA_WITH_SOURCE
    )
    evaluated_df = evaluate_documents(compute_document_metrics(docs_df)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows(
        evaluated_df,
        [(0, True, False), (1, False, True), (2, True, False), (3, False, True)],
    )


def test_host_filter_rejects_good_documents_from_spam_hosts_but_not_small_hosts(spark):
    rng = random.Random(1)

    def make_host_rows(source: str | None, n_good: int, n_bad: int) -> list[tuple]:
        return [(1, generate_prose(rng, 3), source) for _ in range(n_good)] + [
            (0, "### ###", source)
        ] * n_bad

    rows = [
        row
        for n in range(40)
        for row in make_host_rows(f"site{n}.example", 45, 2 + n % 6)
    ]
    rows += make_host_rows("https://WWW.Spam.example/a?b", 5, 150) + make_host_rows(
        "spam.example", 5, 0
    )
    rows += make_host_rows("unlucky.example", 1, 2) + make_host_rows(None, 1, 50)

    evaluated_df = evaluate_documents(
        compute_document_metrics(create_df(spark, rows, SCHEMA_WITH_SOURCE))
    )

    rejected_counts_df = (
        evaluated_df.filter("doc_id = 1 AND NOT kept")
        .groupBy("source", "host_rejected")
        .count()
    )
    assert_rows(
        rejected_counts_df,
        [("https://WWW.Spam.example/a?b", True, 5), ("spam.example", True, 5)],
    )


def test_fit_beta_prior_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(2)
    doc_counts = rng.integers(1, 60, 20_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = create_df(
        spark,
        list(zip(doc_counts.tolist(), failure_counts.tolist())),
        "documents long, failed long",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_label_model_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(100_000) < 0.7
    voted_good = is_good[:, None] == (rng.random((len(is_good), 5)) < accuracies)
    votes = np.where(
        rng.random(voted_good.shape) < 0.3, ABSTAIN, np.where(voted_good, GOOD, JUNK)
    )

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.01)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == JUNK).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.02


def generate_mixed_quality_corpus(seed: int) -> list[tuple]:
    """Generate synthetic prose (doc_id 1) and five kinds of corrupted text (doc_id 0)."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: f"{text.split()[1]} " * 80,
        lambda text: f"{text[:60]}\n" * 12,
    ]
    rows = [(1, generate_prose(rng, rng.randint(2, 30))) for _ in range(500)]
    return rows + [(0, corrupt(generate_prose(rng, 8))) for corrupt in corruptions * 20]


def test_quality_model_separates_unseen_prose_from_junk(spark):
    model = fit_quality_model(
        create_documents_df(spark, generate_mixed_quality_corpus(4)), max_rows=500
    )
    scored_df = score_quality(
        create_documents_df(
            spark, [*generate_mixed_quality_corpus(5), (0, None), (0, " ")]
        ),
        model,
    )
    assert scored_df.filter("kept != (doc_id = 1)").count() <= 3
    assert_rows(
        scored_df.filter("trim(coalesce(text, '')) = ''").select("score"),
        [(0.0,), (0.0,)],
    )


def test_quality_model_is_independent_of_partitioning(spark):
    rows = generate_mixed_quality_corpus(6)
    single_partition_model, multi_partition_model = (
        fit_quality_model(create_documents_df(spark, rows, n), max_rows=50)
        for n in (1, 5)
    )
    assert single_partition_model.weights == pytest.approx(
        multi_partition_model.weights
    )
