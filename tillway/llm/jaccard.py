"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

With documents as rows and shingles as columns of an incidence matrix A, the product of A and its
transpose holds the overlap of every pair. Only the tiles that can contain a match are computed:

1. Documents with identical shingle sets are deduplicated to one row.
2. A prefilter counts one block of columns over the whole corpus. A row with too many unshared
   columns there for its size cannot reach the threshold and is pruned. This removes most rows.
3. Rows with the same minimum shingle hash are multiplied in bounded blocks, finding most matches.
4. The remaining matches depend only on columns shared between the classes (connected components)
   found so far. Two blocks are multiplied if they share one of their rows' rarest columns (prefix
   filtering) and their sizes allow a match.

Each tile emits a spanning forest instead of all pairs, and blocks of the same class are not
compared again, so the cost of a large group of near-duplicates is linear in its rows. Work is
quadratic only among rows that share most of their shingles but stay below the threshold.

Words are split on ASCII whitespace, with A-Z lower-cased. A text's set is its distinct n-grams of
``width`` words; a shorter text is one shingle, and a null or blank one has an empty set and never
matches. Shingles are compared by 64-bit hashes. Rows with a null id are excluded, and for duplicate
ids, the row with the largest set represents the document.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillway.llm.arrays import distinct, unique_counts
from tillway.llm.components import connected_components
from tillway.llm.frames import (
    select_texts_with_id,
    left_join_lookup,
    unique_column_name,
    checkpoint_to_parquet,
)
from tillway.llm.overlaps import linked_pairs, spanning_forest
from tillway.llm.repeats import Occurrences, find_repeats
from tillway.llm.tasks import (
    Columns,
    with_kernel_columns,
    arrow_schema,
    get_text_bytes,
    to_record_batch,
)
from tillway.llm.words import TokenizedTexts
from tillway.plans.sizing import broadcast_if_small
from tillway.plans.workspace import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BLOCK_ROWS = 512

# A row with more shingles than this counts as several rows when sizing blocks.
_CELLS_PER_ROW = 512
# The prefilter covers this multiple of the fraction of shingles a matching row may leave unshared.
_PREFILTER_MARGIN = 1.4
_FOREST_SCHEMA = "node long, root long"


def jaccard_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents match if their Jaccard similarity is at least ``percent`` / 100. ``component_id``
    is the smallest id in the connected component. ``block_rows`` does not affect the result.
    """
    members = _group_identical_sets(docs, width, percent)
    matrix = _build_candidate_matrix(docs, members, width, percent)
    build_forest = partial(
        _apply_tile_kernel,
        kernel=partial(spanning_forest, percent=percent),
        ddl=_FOREST_SCHEMA,
    )

    initial_roots = connected_components(
        build_forest(_build_diagonal_tiles(matrix, block_rows))
    )
    clustered = matrix.join(
        broadcast_if_small(initial_roots), col("doc_id") == col("node"), "left"
    )
    clustered = clustered.withColumn("class", coalesce("root", "doc_id"))
    cross_class_edges = build_forest(
        _build_cross_class_tiles(clustered, percent, block_rows)
    )
    roots = connected_components(initial_roots.unionByName(cross_class_edges))

    return members.join(roots, col("leader") == col("node"), "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "leader").alias("component_id"),
    )


def jaccard_links(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping of documents to sets.

    Pairs have ``left_id < right_id`` and a ``similarity``. Each ``doc_id`` maps to its ``leader``,
    the smallest id with an identical set; pairs reference leaders only. The output is quadratic
    in the size of a near-duplicate group, so prefer ``jaccard_classes`` for deduplication.
    """
    members = _group_identical_sets(docs, width, percent)
    singletons = _build_candidate_matrix(docs, members, width, percent).withColumn(
        "class", col("doc_id")
    )
    pairs = _apply_tile_kernel(
        _build_cross_class_tiles(singletons, percent, block_rows),
        partial(linked_pairs, percent=percent),
        "left_id long, right_id long, similarity double",
    )
    return pairs.distinct(), members.select("doc_id", "leader")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Deduplicate to one row per class, keeping the smallest id. Rows with a null id are kept.

    If several rows share the smallest id, the one whose text sorts last is kept.
    """
    classes = jaccard_classes(docs, width, percent)
    near_duplicates = classes.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    duplicate_ids = (
        select_texts_with_id(docs).groupBy("doc_id").count().filter("count > 1")
    )
    flagged_ids = near_duplicates.withColumn("follows", lit(True)).unionByName(
        duplicate_ids.select("doc_id", lit(False).alias("follows"))
    )
    flags = materialize(
        flagged_ids.groupBy("doc_id").agg(F.max("follows").alias("follows"))
    )
    joined, flag_col = left_join_lookup(docs, col("doc_id"), broadcast_if_small(flags))

    rank_col = unique_column_name(joined, "_rank")
    window = Window.partitionBy("doc_id").orderBy(desc("text"))
    ranked = joined.filter(~col(flag_col)["follows"]).withColumn(
        rank_col, row_number().over(window)
    )
    unflagged = joined.filter(col(flag_col).isNull())
    return unflagged.union(ranked.filter(col(rank_col) == 1).drop(rank_col)).drop(
        flag_col
    )


def _build_shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    words = TokenizedTexts([text.lower() for text in get_text_bytes(batch)])
    ngram_hashes, sets = words.windows(width), []
    for start, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= width:
            sets.append(distinct(ngram_hashes[start : start + count - width + 1]))
        else:
            text_hash = xxh3_64_intdigest(words.hashes[start : start + count].tobytes())
            sets.append(np.array([text_hash] if count else [], dtype=np.uint64))
    return sets


def _prefilter_shingles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Return the shingles in the prefilter's hash range. The input must be sorted."""
    fraction = _PREFILTER_MARGIN * (100 - percent) / 100
    return shingles[
        : shingles.searchsorted(np.uint64(min(int(fraction * 2**64), 2**64 - 1)))
    ]


def _group_identical_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's shingle set size and the smallest id with an identical set."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent above 0 and at most 100")

    def summarize_sets(batch: pa.RecordBatch) -> Columns:
        sets = _build_shingle_sets(batch, width)
        return zip(
            *(
                (len(s), xxh3_128_digest(s), len(_prefilter_shingles(s, percent)))
                for s in sets
            )
        )

    texts = select_texts_with_id(docs)
    summaries = with_kernel_columns(
        texts, summarize_sets, "size long, digest binary, screened long"
    )
    largest_set = F.max(struct("size", "digest", "screened")).alias("set")
    sets = materialize(
        summaries.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
    )
    duplicate_sets = (
        sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    members = sets.join(materialize(duplicate_sets), "digest", "left").select(
        "doc_id",
        "size",
        "screened",
        xxhash64("digest").alias("checksum"),
        coalesce("leader", "doc_id").alias("leader"),
    )
    return materialize(members)


def _build_candidate_matrix(
    docs: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``shingles`` for the leaders that pass the prefilter."""

    def extract_prefilter_shingles(batch: pa.RecordBatch) -> Occurrences:
        subsets = [
            _prefilter_shingles(shingles, percent)
            for shingles in _build_shingle_sets(batch, width)
        ]
        doc_ids = np.repeat(
            batch.column("doc_id").to_numpy(), [len(subset) for subset in subsets]
        )
        return np.concatenate(subsets), doc_ids, np.zeros_like(doc_ids)

    def extract_all_shingles(batch: pa.RecordBatch) -> Columns:
        sets = _build_shingle_sets(batch, width)
        return [xxh3_128_digest(s) for s in sets], [s.view(np.int64) for s in sets]

    texts = select_texts_with_id(docs)
    is_leader = col("doc_id") == col("leader")
    leaders = members.filter(is_leader & (col("size") > 0))
    duplicates = broadcast_if_small(members.filter(~is_leader).select("doc_id"))
    shared_counts = find_repeats(
        texts.join(duplicates, "doc_id", "left_anti"),
        extract_prefilter_shingles,
        leaders.agg(F.sum("screened")).first()[0] or 0,
        lambda repeats: unique_counts(repeats.doc_id),
        "doc_id long, shared long",
    )
    shared_counts = shared_counts.groupBy("doc_id").agg(F.sum("shared").alias("shared"))
    max_overlap = col("size") - col("screened") + coalesce("shared", lit(0))
    candidates = leaders.join(shared_counts, "doc_id", "left").filter(
        100 * max_overlap >= percent * col("size")
    )
    candidates = broadcast_if_small(
        materialize(candidates.select("doc_id", "checksum"))
    )

    candidate_texts = texts.join(candidates, "doc_id")
    matrix = with_kernel_columns(
        candidate_texts, extract_all_shingles, "digest binary, shingles array<long>"
    )
    matrix = matrix.filter(xxhash64("digest") == col("checksum"))
    size = F.size("shingles").cast("long").alias("size")
    return checkpoint_to_parquet(
        matrix.select("doc_id", size, "shingles", array_min("shingles").alias("group")),
        "shingles",
    )


def _find_large_groups(matrix: DataFrame, block_rows: int) -> DataFrame:
    """Return the groups that need more than one block, with the block count in ``blocks``."""
    row_weight = least(ceil(col("size") / _CELLS_PER_ROW), lit(max(block_rows // 4, 1)))
    groups = matrix.groupBy("group").agg(
        ceil(F.sum(row_weight) / block_rows).alias("blocks")
    )
    return broadcast_if_small(materialize(groups.filter("blocks > 1")))


def _salted_block_index(salt: int) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), coalesce("blocks", lit(1)))


def _build_diagonal_tiles(matrix: DataFrame, block_rows: int) -> DataFrame:
    """Assign rows to tiles by their minimum shingle hash.

    Rows in a large group are salted into up to two blocks to connect the group's blocks.
    """
    with_block_counts = matrix.join(
        _find_large_groups(matrix, block_rows), "group", "left"
    )
    block_indices = array_distinct(
        array(_salted_block_index(0), _salted_block_index(1))
    )
    salted = with_block_counts.withColumn("number", explode(block_indices))
    return salted.withColumn("tile", xxhash64("group", "number"))


def _prune_to_shared_shingles(
    clustered: DataFrame, percent: int, block_rows: int
) -> DataFrame:
    """Keep only shingles shared across classes, rarest first, and drop rows left with too few.

    A class that fills more than a quarter of a block gets its own group. Other rows are grouped
    with the class they overlap most, to co-locate rows that need the same tiles.
    """
    cells = clustered.select(
        "doc_id", "size", "class", explode("shingles").alias("shingle")
    )
    shingle_stats = cells.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("class").alias("first"),
        F.max("class").alias("last"),
    )
    shared_shingles = checkpoint_to_parquet(
        shingle_stats.filter("first < last").drop("last"), "columns"
    )
    pruned = (
        cells.join(shared_shingles, "shingle")
        .groupBy("doc_id", "size", "class")
        .agg(
            sort_array(collect_set(struct("holders", "shingle", "first"))).alias(
                "cells"
            )
        )
        .filter(100 * F.size("cells").cast("long") >= percent * col("size"))
    )
    median_class = get(sort_array("cells.first"), (F.size("cells") / 2).cast("int"))
    pruned = pruned.withColumns(
        {"shingles": col("cells.shingle"), "neighbour": median_class}
    )
    pruned = checkpoint_to_parquet(pruned.drop("cells"), "contested")

    large_classes = materialize(
        pruned.groupBy("class").count().filter(col("count") > block_rows // 4)
    )
    class_group = when(col("count").isNotNull(), xxhash64("class"))
    joined = pruned.join(broadcast_if_small(large_classes), "class", "left")
    return joined.withColumn("group", coalesce(class_group, "neighbour"))


def _build_cross_class_tiles(
    clustered: DataFrame, percent: int, block_rows: int
) -> DataFrame:
    """Assign rows to tiles so that every matching pair from different classes shares a tile."""
    pruned = _prune_to_shared_shingles(clustered, percent, block_rows)
    # Prefix filter: a pair's first shared shingle must leave each row enough to reach the threshold.
    max_rank = F.size("shingles") - ceil(percent * col("size") / 100)
    prefixes = pruned.select(
        "group",
        "class",
        "size",
        F.size("shingles").cast("long").alias("width"),
        posexplode(F.slice("shingles", 1, (max_rank + 1).cast("int"))).alias(
            "rank", "shingle"
        ),
    )
    postings = prefixes.groupBy("shingle", "group").agg(
        F.max(col("width") - col("rank")).alias("reach"),
        F.min("size").alias("size"),
        F.min("class").alias("first"),
        F.max("class").alias("last"),
    )
    postings = checkpoint_to_parquet(postings, "postings")
    max_overlap = least("a.reach", "b.reach")
    total_size = col("a.size") + col("b.size")
    candidate_pairs = (
        postings.alias("a")
        .join(postings.alias("b"), "shingle")
        .filter(least("a.first", "b.first") < greatest("a.last", "b.last"))
        .filter(100 * max_overlap >= percent * (total_size - max_overlap))
        .select("a.group", col("b.group").alias("partner"))
        .distinct()
    )

    large_groups = _find_large_groups(pruned, block_rows)
    block_indices = explode(sequence(lit(0), coalesce("blocks", lit(1)) - 1))
    candidate_blocks = (
        candidate_pairs.join(
            large_groups.withColumnRenamed("group", "partner"), "partner", "left"
        )
        .select("group", "partner", block_indices.alias("number"))
        .select("group", xxhash64("partner", "number").alias("other"))
    )
    block_id = xxhash64("group", _salted_block_index(0))
    replicated = pruned.join(large_groups, "group", "left").join(
        broadcast_if_small(materialize(candidate_blocks)), "group"
    )
    return replicated.withColumn(
        "tile", xxhash64(least(block_id, "other"), greatest(block_id, "other"))
    )


def _apply_tile_kernel(
    tiles: DataFrame, kernel: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    schema = arrow_schema(ddl)

    def process_tile(tile: pa.Table) -> pa.Table:
        columns = kernel(tile.sort_by("doc_id")) if tile.num_rows > 1 else []
        return pa.Table.from_batches([to_record_batch(columns, schema)])

    return (
        tiles.select("tile", "doc_id", "size", "shingles")
        .groupBy("tile")
        .applyInArrow(process_tile, ddl)
    )
