"""Tests for repeated passage removal against a brute-force set of previously seen windows."""

import random
from unittest.mock import patch

import pytest

from tests.activity import recorded
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_passage,
    replace_random_words,
)
from tillway.llm import repeats
from tillway.llm.queries import repeated_passage_removal
from tillway.llm.substrings import factorize, remove_repeated_passages

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text"]


def generate_overlapping_corpus(seed: int, window: int) -> brute_force.Corpus:
    """Generate texts with internal repeats and shared passages around the window length."""
    rng = random.Random(seed)
    texts = [generate_passage(rng, 400) for _ in range(5)]
    for _ in range(60):
        fragments = []
        for _ in range(6):
            source_words = rng.choice(texts).split()
            start = rng.randrange(len(source_words))
            length = rng.choice([window - 1, window, window + 1, 10 * window])
            fragments += [
                *source_words[start : start + length],
                generate_passage(rng, rng.choice([0, 0, 3])),
            ]
        texts.append(" ".join(fragments))
    texts += [
        replace_random_words(rng, texts[0], 9),
        texts[1].upper(),
        texts[2].replace(" ", "\n"),
    ]
    texts += [
        f"{generate_passage(rng, period)} " * 30
        for period in (1, 2, 7, window, window + 1)
    ]
    texts += [generate_passage(rng, 300, ["a", "b"]) for _ in range(10)]
    return assign_doc_ids([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], seed)


@pytest.mark.parametrize(("window", "block_words"), [(20, 128), (7, 3), (2, 1000)])
def test_removal_matches_brute_force_and_spans_reference_earlier_occurrences(
    spark, window, block_words
):
    corpus = generate_overlapping_corpus(window, window)
    rows = remove_repeated_passages(
        create_documents_df(spark, corpus), window, block_words
    ).collect()

    actual = sorted(tuple(row[name] for name in RESULT_COLUMNS) for row in rows)
    assert actual == brute_force.without_repeated_passages(corpus, window)
    words_by_doc = {
        doc_id: brute_force.split_words(text) for doc_id, text in corpus.items()
    }
    for row in rows:
        for start, length, source_id, source_start in row.spans:
            assert length >= window and (source_id, source_start) < (row.doc_id, start)
            source_words = words_by_doc[source_id][source_start : source_start + length]
            assert words_by_doc[row.doc_id][start : start + length] == source_words


def test_factorize_finds_match_across_factor_boundary():
    blocks = [(1, 0, b"a b c d".split()), (2, 0, b"c d e".split())]
    assert list(factorize(3, b"a b c d e f".split(), blocks, 3)) == [
        (0, 4, 1, 0),
        (2, 3, 2, 0),
    ]


def test_passage_shared_by_all_documents_is_deduplicated_across_buffers(spark):
    rng = random.Random(1)
    shared_passage = generate_passage(rng, 60)
    corpus = {
        n: f"{generate_passage(rng, 250)} {shared_passage} {generate_passage(rng, 250)}"
        for n in range(1500)
    }
    with patch.object(repeats, "_BUFFER_ENTRIES", 1):
        result_df = remove_repeated_passages(
            create_documents_df(spark, corpus, parts=2)
        ).select(RESULT_COLUMNS)
        assert_rows(result_df, brute_force.without_repeated_passages(corpus))


def test_documents_are_scanned_once_each_for_sizing_anchors_and_shuffle(
    spark, small_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with recorded(spark) as activity:
        rows = repeated_passage_removal(session, small_data).collect()
    assert activity.rows_scanned == 3 * len(rows)
    assert not activity.used("hashpartitioning(bucket")


def test_handles_null_and_duplicate_doc_ids(spark):
    text, other_text = (generate_passage(random.Random(seed), 30) for seed in (1, 2))
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, "short"),
        (None, other_text),
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, [*rows, (3, other_text)])
    )
    expected = [(None, 0), (1, 0), (1, 0), (2, 30), (2, 30), (2, 0), (None, 0), (3, 0)]
    assert_rows(result_df.select("doc_id", "n_removed"), expected)
