"""The q-gram filter and banded alignment against full edit-distance tables."""

import random
from unittest.mock import patch

import pytest

from tests.comparing import assert_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_passage,
)
from tillway.llm import qgrams
from tillway.llm.decontamination import find_overlaps, flag_contaminated
from tillway.llm.qgrams import MatchRules, PassageIndex

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which made-up river flows through the old town of Velmora before it reaches the sea?"


def apply_random_edits(draw: random.Random, text: str, edits: int) -> str:
    kinds = draw.choice(["ids", "i", "d"])
    for _ in range(edits):
        at = draw.randrange(len(text))
        kind = draw.choice(kinds)
        new = "" if kind == "d" else draw.choice("xyzé中")
        text = text[:at] + new + text[at + (kind != "i") :]
    return text


def generate_contaminated_corpus(seed: int) -> tuple[list[str], list[str]]:
    """Items, and texts that hold them with a number of edits around the budget."""
    draw = random.Random(seed)
    items = [
        generate_passage(draw, 80)[:length] for length in (20, 33, 41, 64, 65, 100, 400)
    ]
    items += ["ab" * 40, "".join(draw.choices("的一是不了人我在有他这中大来上", k=50))]
    texts = []
    for item in items * 4:
        leak = apply_random_edits(
            draw,
            item[draw.choice([0, 0, 15]) :],
            int(len(item) * draw.uniform(0, 0.16)),
        )
        texts.append(
            generate_passage(draw, draw.choice([0, 9]))
            + leak
            + generate_passage(draw, draw.choice([0, 9]))
        )
    return items, [*texts, "ab" * 300, items[3][:32], items[3][32:]]


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize(
    "rules", [MatchRules(), MatchRules(40, 40, 20, 30, q=4)], ids=["q8", "q4"]
)
def test_the_filter_loses_no_match_within_the_edit_budget(rules, seed):
    items, texts = generate_contaminated_corpus(seed)
    index = PassageIndex(items, rules)
    with patch.multiple(
        qgrams, _SLAB_CHARS=512, _MAX_SLAB_HITS=300, _REGIONS_AT_ONCE=50
    ):
        text, item, matched, edits = index.search(texts)
    expected = brute_force.find_benchmark_overlaps(
        dict(enumerate(texts)), dict(enumerate(items)), rules
    )
    assert len(expected) > 10
    assert sorted(zip(text, item, index.item_chars[item], matched, edits)) == sorted(
        expected
    )


def test_a_benchmark_in_several_blocks_finds_the_same(spark):
    items, texts = generate_contaminated_corpus(9)
    corpus = assign_doc_ids([*texts, *EDGE_CASE_TEXTS])
    benchmark = assign_doc_ids([*items, None, ""])
    twice = create_df(spark, list(benchmark.items()) * 2, BENCHMARK_SCHEMA)
    assert_rows(
        find_overlaps(create_documents_df(spark, corpus), twice, block_bytes=400),
        brute_force.find_benchmark_overlaps(corpus, benchmark, MatchRules()),
    )


def test_each_row_is_judged_by_its_own_text_whatever_its_case_and_spacing(spark):
    shouted = QUESTION.upper().replace(" ", "\n  ")
    rows = [(1, QUESTION), (1, QUESTION), (1, "clean"), (None, shouted), (None, None)]
    flagged = flag_contaminated(
        create_documents_df(spark, rows),
        create_df(spark, [(None, QUESTION)], BENCHMARK_SCHEMA),
    )
    leaked, clean = (True, 1, 1.0), (False, 0, 0.0)
    verdicts = [leaked, leaked, clean, leaked, clean]
    assert_rows(flagged, [row + verdict for row, verdict in zip(rows, verdicts)])


def test_an_empty_benchmark_flags_nothing(spark):
    flagged = flag_contaminated(
        create_documents_df(spark, {1: QUESTION}),
        create_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert_rows(flagged.select("contaminated"), [(False,)])


def test_a_budget_that_the_filter_cannot_guarantee_is_refused():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRules(edit_percent=20)
