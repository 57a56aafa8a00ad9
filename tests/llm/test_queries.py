"""Tests for the built-in corpus queries on the sample data: exact results and held-out accuracy."""

import re
from pathlib import Path
from zlib import crc32

import pytest

from tests.comparing import assert_matches_sql, assert_rows
from tests.frames import write_rows
from tests.llm import brute_force
from tests.llm.corpora import load_corpus, table
from tillway.llm import queries, sql
from tillway.llm.schema import DOCUMENTS, LABELS

REFERENCE_SQL = {
    queries.shingle_jaccard_classes: sql.JACCARD_CLASSES,
    queries.repeated_passage_removal: sql.REPEATED_PASSAGE_REMOVAL,
    queries.common_line_removal: sql.COMMON_LINE_REMOVAL,
}


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def assign_fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds


def fraction_true(outcomes: list[bool]) -> float:
    return sum(outcomes) / len(outcomes)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert_matches_sql(query(spark, medium_data), REFERENCE_SQL[query], medium_data)


def test_quality_rules_keep_passing_documents_when_no_host_is_rejected(
    spark, medium_data
):
    expected = []
    for doc_id, text in load_corpus(medium_data).items():
        counts = brute_force.compute_quality_counts(text)
        failed = counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    assert_rows(
        queries.host_quality_rules(spark, medium_data).drop("host_failure_rate"),
        expected,
    )


def test_bpe_round_trip_is_lossless(spark, medium_data):
    digests_df = queries.bpe_round_trip(spark, medium_data).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(
        digests_df,
        [
            (doc_id, brute_force.digest(text))
            for doc_id, text in load_corpus(medium_data).items()
        ],
    )


def test_weak_label_predictions_match_unseen_ground_truth(spark, medium_data):
    predictions = collect_by_id(queries.weak_label_quality(spark, medium_data))
    labels = table(medium_data, "labels")
    assert (
        fraction_true(
            [predictions[row["doc_id"]].kept for row in labels if row["quality"]]
        )
        > 0.97
    )
    assert (
        fraction_true(
            [predictions[row["doc_id"]].kept for row in labels if not row["quality"]]
        )
        < 0.05
    )


def test_toxicity_accuracy_and_recall_on_held_out_labels(spark, medium_data):
    # The smaller datasets have as few as two toxic training documents for a language.
    large_data = str(Path(medium_data).with_name("sf0.1"))
    predictions = collect_by_id(queries.clause_toxicity(spark, large_data))
    held_out = [
        row
        for row in table(large_data, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        fraction_true(
            [predictions[row["doc_id"]].predicted == row["toxic"] for row in held_out]
        )
        > 0.98
    )
    assert (
        fraction_true(
            [predictions[row["doc_id"]].predicted for row in held_out if row["toxic"]]
        )
        > 0.9
    )


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, medium_data, tmp_path):
    predictions = collect_by_id(queries.clause_toxicity(spark, medium_data))
    labels = table(medium_data, "labels")
    assert all(
        row.held_out == (assign_fold(doc_id, 4) == 2)
        for doc_id, row in predictions.items()
    )
    held_out = [row for row in labels if predictions[row["doc_id"]].held_out]

    for row in held_out:
        row["toxic"] = 1 - row["toxic"]
    for table_spec, rows in (
        (LABELS, labels),
        (DOCUMENTS, table(medium_data, "documents")),
    ):
        values = [tuple(row.values()) for row in rows]
        write_rows(tmp_path / f"{table_spec.name}.parquet", table_spec.schema, values)
    assert collect_by_id(queries.clause_toxicity(spark, str(tmp_path))) == predictions


def test_language_detection_accuracy_on_held_out_documents(spark, medium_data):
    predictions = collect_by_id(queries.hypervector_language(spark, medium_data))
    assert all(
        row.held_out == (assign_fold(doc_id, 3) == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in table(medium_data, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        fraction_true(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.98
    )


def test_flags_verbatim_benchmark_items_with_few_false_positives(spark, medium_data):
    items = [row["text"] for row in table(medium_data, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, text in load_corpus(medium_data).items()
        if any(item in text for item in items)
    }
    flagged_ids = set(
        collect_by_id(
            queries.benchmark_contamination(spark, medium_data).filter("contaminated")
        )
    )
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(contaminated_ids)
    )


def test_pii_is_replaced_and_other_documents_are_unchanged(spark, medium_data):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{3}-\d{4}|(?:\d+\.){3}\d+|[0-9a-f]{16,}|AKIA\w{16}"
    )
    pseudonymized = collect_by_id(queries.pii_surrogates(spark, medium_data))
    for doc_id, text in load_corpus(medium_data).items():
        pii_values = pii_pattern.findall(text)
        assert [
            value for value in pii_values if value in pseudonymized[doc_id].text
        ] == []
        assert (pseudonymized[doc_id].text != text) == bool(pii_values)
