"""Test the Jaccard join and connected components against brute-force set comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.activity import recorded
from tests.comparing import assert_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    create_documents_df,
    assign_doc_ids,
    generate_passage,
    replace_random_words,
)
from tillway.llm.components import connected_components
from tillway.llm.jaccard import drop_near_duplicates, jaccard_classes, jaccard_links
from tillway.llm.overlaps import compute_overlap_counts


def generate_near_duplicate_corpus(seed: int) -> brute_force.Corpus:
    """Generate near-threshold duplicates, chained sliding windows and texts sharing boilerplate."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for length in (6, 12, 40, 90, 90, 700):
        original = generate_passage(rng, length)
        edit_counts = (rng.randint(0, length // 22 + 1) for _ in range(25))
        texts += [replace_random_words(rng, original, count) for count in edit_counts]
    source_words = generate_passage(rng, 500).split()
    boilerplate = generate_passage(rng, 50)
    texts += [" ".join(source_words[start : start + 80]) for start in range(0, 420, 10)]
    texts += [
        f"{boilerplate} {generate_passage(rng, rng.randint(0, 30))}" for _ in range(40)
    ]
    return assign_doc_ids(texts + [generate_passage(rng, 60) for _ in range(20)], seed)


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(5, 75, 512), (5, 75, 8), (2, 40, 16)]
)
def test_jaccard_classes_match_brute_force(spark, width, percent, block_rows):
    corpus = generate_near_duplicate_corpus(block_rows)
    result_df = jaccard_classes(
        create_documents_df(spark, corpus), width, percent, block_rows
    )
    assert_rows(result_df, brute_force.jaccard_classes(corpus, width, percent))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    corpus = generate_near_duplicate_corpus(1)
    canonical_doc_ids = {
        brute_force.shingles(text): doc_id
        for doc_id, text in sorted(corpus.items(), reverse=True)
    }
    expected = brute_force.find_similar_pairs(
        {doc_id: corpus[doc_id] for doc_id in canonical_doc_ids.values()}
    )

    links_df, membership_df = jaccard_links(
        create_documents_df(spark, corpus), block_rows=8
    )

    assert_rows(
        links_df, [(*pair, similarity) for pair, similarity in expected.items()]
    )
    shingle_sets = {
        doc_id: brute_force.shingles(text) for doc_id, text in corpus.items()
    }
    assert_rows(
        membership_df,
        [
            (doc_id, canonical_doc_ids[shingles] if shingles else doc_id)
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    def build_text(count: int, skip: int = 0) -> str:
        return " ".join(WORDS[skip : skip + count])

    at_threshold = [(2, build_text(8)), (1, build_text(7))]
    below_threshold = [(3, build_text(104, skip=50)), (4, build_text(78, skip=50))]
    duplicate_row = (5, "the same row twice")
    null_id_row = (None, build_text(8))
    blank_rows = [(6, ""), (7, None)]
    same_id_rows = [(8, "two texts"), (8, "under one id")]
    rows = [
        *at_threshold,
        *below_threshold,
        duplicate_row,
        duplicate_row,
        null_id_row,
        *blank_rows,
        *same_id_rows,
    ]

    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows).withColumn("_found", lit(0))
    )

    expected = [
        at_threshold[1],
        *below_threshold,
        duplicate_row,
        null_id_row,
        *blank_rows,
        same_id_rows[1],
    ]
    assert_rows(deduplicated_df, [(*row, 0) for row in expected])


def test_large_near_duplicate_group_avoids_all_pairs_shuffle(spark):
    rng, n_docs = random.Random(2), 4000
    original = generate_passage(rng, 40)
    corpus = {
        doc_id: f"{original} {generate_passage(rng, 2)}" for doc_id in range(n_docs)
    }
    with recorded(spark) as metrics:
        classes_df = jaccard_classes(create_documents_df(spark, corpus), block_rows=32)
        assert_rows(classes_df.select("component_id").distinct(), [(0,)])
    # Each text's 38 shingles are shuffled twice. All-pairs tiling would add 125 rows per text.
    assert metrics.rows_shuffled < 100 * n_docs


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((60, 5000)) < rng.random(5000) ** 2
    expected = np.triu(matrix.astype(int) @ matrix.T, 1)
    assert (compute_overlap_counts(*np.nonzero(matrix), 60) == expected).all()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(400, 600))]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    component_ids = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in component_ids.items() if node != root]
    assert_rows(connected_components(edges_df), expected)
