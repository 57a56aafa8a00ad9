"""Test line deduplication against brute force, and check that Bloom filters reduce shuffling."""

import random
from hashlib import sha256
from itertools import count

import pytest

from tests.activity import recorded
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_passage,
)
from tillway.llm.lines import (
    remove_common_lines,
    find_duplicate_candidates,
    build_duplicate_filter,
)
from tillway.plans.execution import session_setting

AUTO_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
RESULT_COLUMNS = ["doc_id", "n_lines", "n_dropped", "kept_text"]
FOOTER = "All rights reserved by the made-up publisher of this page."


def generate_boilerplate_corpus() -> brute_force.Corpus:
    rng = random.Random(0)
    doc_lines = [[generate_passage(rng, 12) for _ in range(3)] for _ in range(60)]
    shared_lines = [
        FOOTER,
        "a" * 39,
        "b" * 40,
        "é" * 39,
        "é" * 40,
        "Ü" * 40,
        "ü" * 40,
        " " * 50,
    ]
    for line in shared_lines + [generate_passage(rng, 10) for _ in range(30)]:
        for lines in rng.sample(
            doc_lines, rng.choice([4, 5, 6]) if line not in shared_lines else 20
        ):
            variant = rng.choice(
                [line, line, f" \t{line}\r", line.encode().upper().decode()]
            )
            lines += [variant] * rng.choice([1, 1, 3])
            rng.shuffle(lines)
    return assign_doc_ids(
        [*map("\n".join, doc_lines), FOOTER, f" {FOOTER}\n", *EDGE_CASE_TEXTS * 5]
    )


@pytest.mark.parametrize(
    ("keep", "filter_bytes"), [("last", 4096), ("first", 4096), ("last", 3)]
)
def test_line_removal_matches_brute_force_regardless_of_filter_size(
    spark, keep, filter_bytes
):
    corpus = generate_boilerplate_corpus()
    result_df = remove_common_lines(
        create_documents_df(spark, corpus), keep=keep, max_filter_bytes=filter_bytes
    )
    expected = brute_force.without_common_lines(
        corpus, {"first": min, "last": max}[keep]
    )
    assert_rows(result_df.select(RESULT_COLUMNS), expected)


def generate_shared_footer_corpus() -> brute_force.Corpus:
    rng = random.Random(1)
    return {
        doc_id: "\n".join([FOOTER, *(generate_passage(rng, 12) for _ in range(20))])
        for doc_id in range(500)
    }


def test_duplicate_candidates_have_low_false_positive_rate(spark):
    docs = create_documents_df(spark, generate_shared_footer_corpus())
    assert 500 <= find_duplicate_candidates(docs).count() < 500 + 0.03 * 10_000


def test_broadcast_filter_uses_less_than_one_bit_per_unique_line(spark):
    shards = build_duplicate_filter(
        create_documents_df(spark, generate_shared_footer_corpus())
    )
    assert 8 * sum(map(len, shards)) < 10_000


@pytest.mark.parametrize("max_bytes", [1, 1000, 1 << 20])
def test_filter_respects_size_limit_without_false_negatives(spark, max_bytes):
    docs = create_documents_df(spark, generate_shared_footer_corpus())
    duplicated_df = docs.union(docs)
    assert (
        sum(map(len, build_duplicate_filter(duplicated_df, max_bytes=max_bytes)))
        <= max_bytes
    )
    assert (
        find_duplicate_candidates(duplicated_df, max_filter_bytes=max_bytes).count()
        == 2 * 10_500
    )


def test_document_frequency_counts_distinct_non_null_ids(spark):
    below_threshold = [(doc_id, FOOTER) for doc_id in (1, 1, 2, 3, 4, None, None)]
    at_threshold = [(doc_id, FOOTER * 2) for doc_id in (1, 1, 2, 3, 4, 5, 5, None)]
    modified_df = remove_common_lines(
        create_documents_df(spark, below_threshold + at_threshold), keep="last"
    ).filter("n_dropped > 0")
    assert_rows(modified_df.select("doc_id", "text"), at_threshold[:5])


def test_few_common_lines_are_removed_without_shuffling_text(spark, tmp_path):
    rng = random.Random(2)
    corpus = assign_doc_ids(
        [f"{generate_passage(rng, 2000)}\n{FOOTER}" for _ in range(200)]
    )
    path = str(tmp_path / "documents")
    create_documents_df(spark, corpus).write.parquet(path)
    with session_setting(spark, AUTO_BROADCAST, "-1"), recorded(spark) as metrics:
        result_df = remove_common_lines(spark.read.parquet(path), keep="last")
        assert_rows(
            result_df.select(RESULT_COLUMNS), brute_force.without_common_lines(corpus)
        )
    assert metrics.bytes_shuffled < 0.05 * sum(map(len, corpus.values()))


def test_filter_is_sized_and_built_in_one_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = create_documents_df(spark, generate_shared_footer_corpus())
    build_duplicate_filter(docs.mapInArrow(count_rows, docs.schema))
    assert rows_read.value == 500


@pytest.mark.parametrize("keep", ["first", "last"])
def test_falls_back_to_join_when_common_lines_exceed_broadcast_limit(spark, keep):
    corpus = generate_boilerplate_corpus()
    result_df = remove_common_lines(
        create_documents_df(spark, corpus), keep=keep, max_common_bytes=100
    )
    expected = brute_force.without_common_lines(
        corpus, {"first": min, "last": max}[keep]
    )
    with recorded(spark) as metrics:
        assert_rows(result_df.select(RESULT_COLUMNS), expected)
    assert metrics.used("Join")


@pytest.mark.parametrize("common_bytes", [0, 4096])
def test_broadcast_and_join_agree_on_null_duplicate_and_boundary_ids(
    spark, common_bytes
):
    modified_ids = [-(2**63), 0, 1, 1, 2**63 - 2]
    unchanged_ids = [2**63 - 1, 2**63 - 1, None]
    text = f"{FOOTER}\nend"
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id in modified_ids + unchanged_ids]
    ).coalesce(1)
    result_df = remove_common_lines(docs, keep="last", max_common_bytes=common_bytes)
    expected = [(doc_id, 2, 1, "end") for doc_id in modified_ids] + [
        (doc_id, 2, 0, text) for doc_id in unchanged_ids
    ]
    assert_rows(result_df.select(RESULT_COLUMNS), expected)


def test_handles_texts_and_shards_split_across_arrow_batches(spark):
    corpus = generate_boilerplate_corpus()
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        result_df = remove_common_lines(create_documents_df(spark, corpus), keep="last")
        assert_rows(
            result_df.select(RESULT_COLUMNS), brute_force.without_common_lines(corpus)
        )


@pytest.mark.parametrize("common_bytes", [0, 4096])
def test_scans_input_once_for_detection_and_once_for_removal(spark, common_bytes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    corpus = generate_shared_footer_corpus()
    docs = create_documents_df(spark, corpus)
    instrumented_df = docs.mapInArrow(count_rows, docs.schema)
    result_df = remove_common_lines(
        instrumented_df, keep="last", max_common_bytes=common_bytes
    )
    assert_rows(
        result_df.select(RESULT_COLUMNS), brute_force.without_common_lines(corpus)
    )
    assert rows_read.value == 2 * 500


def test_line_repeated_within_row_yields_one_candidate(spark):
    docs = create_documents_df(
        spark, {doc_id: "\n".join([FOOTER, FOOTER * 2] * 3) for doc_id in (1, 2)}
    )
    digests = [sha256(line.lower().encode()).digest() for line in (FOOTER, FOOTER * 2)]
    expected = [(doc_id, digest) for doc_id in (1, 2) for digest in digests]
    assert sorted(find_duplicate_candidates(docs).collect()) == sorted(expected)


@pytest.mark.parametrize("common_bytes", [0, 4096])
def test_packing_handles_digests_with_trailing_null_byte_and_invalid_utf8(
    spark, common_bytes
):
    candidates = (f"{FOOTER} {i}".lower().encode() for i in count())
    line = next(line for line in candidates if sha256(line).digest().endswith(b"\0"))
    # The last line deliberately contains invalid UTF-8.
    rows = [(doc_id, line + b"\nbroken \xff") for doc_id in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text binary")
    result_df = remove_common_lines(docs, keep="last", max_common_bytes=common_bytes)
    modified_rows = [(doc_id, 2, 1, "broken \ufffd") for doc_id in range(4)]
    assert_rows(
        result_df.select(RESULT_COLUMNS),
        [*modified_rows, (4, 2, 0, f"{line.decode()}\nbroken \ufffd")],
    )
