"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import random

import pytest

import corpus_pipeline
from tests.comparing import assert_rows
from tests.frames import create_df, write_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_passage,
    with_conflicting_columns,
    replace_random_words,
)
from tillway.llm.schema import BENCHMARK, DOCUMENTS

RNG = random.Random(0)
FOOTER = generate_passage(RNG, 60)
LEAK = generate_passage(RNG, 25)
BODIES = [generate_passage(RNG, 100) for _ in range(7)]


def make_document_row(
    doc_id: int | None, text: str | None, source: str | None = "site"
) -> tuple:
    return (doc_id, text, "en", source, None if text is None else len(text))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_rows(
        corpus_dir / "benchmark.parquet", BENCHMARK.schema, [(1, LEAK), (2, None)]
    )
    return corpus_dir


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    texts = {n: f"{BODIES[n]}\n{FOOTER}" for n in range(5)}
    # This is a near-duplicate of document 0 only after the footer is removed.
    texts[10] = replace_random_words(RNG, BODIES[0], 1)
    texts[11] = f"{BODIES[5]} {LEAK.upper()}"
    texts[12] = BODIES[6]
    # Line deduplication would keep the footer here if the quality rules did not drop the document.
    texts[20] = f"{'spam ' * 50}\n{FOOTER}"
    rows = [
        *(make_document_row(*item) for item in texts.items()),
        make_document_row(21, None),
        make_document_row(22, "too short"),
    ]
    write_rows(data_dir / "documents.parquet", DOCUMENTS.schema, rows)

    encoded_df = corpus_pipeline.run(spark, str(data_dir))

    expected_texts = {**dict(enumerate(BODIES[:4])), 4: texts[4], 12: BODIES[6]}
    assert_rows(
        encoded_df.selectExpr(
            "doc_id", "decoded_sha256", "length(token_ids) / n_tokens"
        ),
        [
            (doc_id, brute_force.digest(text), 4.0)
            for doc_id, text in expected_texts.items()
        ],
    )


NULLS = (None,) * 5
EMPTY = make_document_row(1, "", None)
NAMELESS = make_document_row(None, BODIES[0], None)
TWICE = make_document_row(2, BODIES[1])
LONG = make_document_row(3, f"{generate_passage(RNG, 200_000)} {LEAK}")
EDGE_CASE_ROWS = [NULLS, EMPTY, NAMELESS, TWICE, TWICE, LONG]
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [NAMELESS, TWICE, TWICE, LONG],
    "line_dedup": EDGE_CASE_ROWS,
    "jaccard_join": [NULLS, EMPTY, NAMELESS, TWICE, LONG],
    "decontamination": [NULLS, EMPTY, NAMELESS, TWICE, TWICE],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, data_dir, name, stage
):
    docs_df = with_conflicting_columns(
        create_df(spark, EDGE_CASE_ROWS, DOCUMENTS.schema).coalesce(2)
    )
    result_df = stage(spark, docs_df, str(data_dir))
    if name in EXPECTED_ROWS_BY_STAGE:
        assert result_df.dtypes == docs_df.dtypes
        assert_rows(
            result_df,
            [(*row, *CONFLICTING_COLUMN_NAMES) for row in EXPECTED_ROWS_BY_STAGE[name]],
        )
    else:
        digests = [(row[0], brute_force.digest(row[1] or "")) for row in EDGE_CASE_ROWS]
        assert_rows(result_df.select("doc_id", "decoded_sha256"), digests)
    assert stage(spark, docs_df.limit(0), str(data_dir)).collect() == []
