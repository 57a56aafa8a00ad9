"""Benchmark decontamination: detect documents with exact or fuzzy matches of benchmark passages.

Matching ignores case and differences in whitespace. Benchmark items that are null, empty or too
short never match, null and empty documents are uncontaminated, and duplicate items count once.
Each row is evaluated on its own text, so ids may be null or duplicated.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillway.llm.frames import left_join_lookup, row_key, text_bytes
from tillway.llm.qgrams import MatchRules, PassageIndex
from tillway.llm.tasks import Columns, decode_texts, map_partition_chunks
from tillway.plans.sizing import broadcast_if_small
from tillway.plans.workspace import materialize

BLOCK_BYTES = 4 << 20

_RESULT_ROW_BYTES = 80
_OVERLAPS_SCHEMA = """row struct<doc_id: long, hash: long>, item_id long,
    item_chars long, matched_chars long, edits long"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` pair with a matching passage.

    ``matched_chars`` is how many of the item's ``item_chars`` are in matched passages, and
    ``edits`` is the edit distance of the closest match. ``benchmark`` must have ``item_id`` and
    ``text``. It is indexed in blocks of about ``block_bytes``, with one document scan per block.
    """
    overlaps = _compute_overlaps(docs, benchmark, rules, block_bytes)
    return overlaps.select("row.doc_id", *overlaps.columns[1:]).distinct()


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the ``contaminated``, ``n_items`` and ``coverage`` columns.

    ``n_items`` counts the matched items, and ``coverage`` is the largest matched fraction of any.
    """
    overlaps = _compute_overlaps(docs, benchmark, rules, block_bytes)
    overlap_stats = overlaps.groupBy("row").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max(col("matched_chars") / col("item_chars")).alias("coverage"),
    )
    overlap_stats = broadcast_if_small(
        overlap_stats, overlaps.count() * _RESULT_ROW_BYTES
    )
    joined, stats_col = left_join_lookup(docs, row_key(), overlap_stats)
    new_columns = {
        "contaminated": col(stats_col).isNotNull(),
        "n_items": coalesce(col(stats_col)["n_items"], lit(0)),
        "coverage": coalesce(col(stats_col)["coverage"], lit(0.0)),
    }
    return joined.withColumns(new_columns).drop(stats_col)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules, block_bytes: int
) -> DataFrame:
    texts = docs.select(row_key().alias("row"), text_bytes())
    overlaps = (
        materialize(_search_block(texts, block, rules))
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    return reduce(DataFrame.union, overlaps)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Hash-partition the distinct items into blocks and collect one block at a time."""
    items = benchmark.select(col("item_id").cast("long"), text_bytes()).distinct()
    n_blocks = (items.agg(F.sum(length("text"))).first()[0] or 0) // block_bytes + 1
    for block_index in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        )
        yield [
            (item_id, text.decode(errors="replace"))
            for item_id, text in block.collect()
        ]


def _search_block(
    texts: DataFrame, items: list[tuple[int | None, str]], rules: MatchRules
) -> DataFrame:
    item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
    index = PassageIndex([text for _, text in items], rules)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            text_idx, item_idx, matched_chars, edits = index.search(decode_texts(batch))
            row_keys = batch.column("row").take(text_idx)
            yield row_keys, item_ids.take(item_idx), index.item_chars[
                item_idx
            ], matched_chars, edits

    return map_partition_chunks(texts, search_batches, _OVERLAPS_SCHEMA)
