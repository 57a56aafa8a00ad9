"""Multiset operations on DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, least, lit, sequence

from tillway.functions.keys import row_hash, null_safe_join_condition
from tillway.plans.sizing import (
    get_target_parallelism,
    fits_broadcast,
    measure_size_bytes,
)

_RANGE_BLOCK = 65_536


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply ``union_all`` to named DataFrames, prepending a column with each row's source name."""
    return union_all(
        *(df.select(lit(name).alias(source_col), "*") for name, df in sources.items())
    )


def find_new_rows(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the candidates not in ``stored``, using a null-safe anti join on all their columns.

    If the candidate hashes are small enough to broadcast, ``stored`` is pre-filtered by hash, so the
    large side is scanned but not shuffled. The anti join always compares the actual column values.
    ``candidates`` is read more than once, so it should be cached.
    """
    columns = candidates.columns
    candidate_hashes = candidates.select(row_hash(columns).alias("_hash"))
    if fits_broadcast(measure_size_bytes(candidate_hashes)):
        hashed_df = stored.withColumn("_hash", row_hash(columns))
        stored = hashed_df.join(broadcast(candidate_hashes), "_hash", "left_semi")
    join_condition = null_safe_join_condition("candidate", "stored", columns)
    return candidates.alias("candidate").join(
        stored.alias("stored"), join_condition, "left_anti"
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive.

    The integer is written to ``output_col``. Ranges are split into blocks and repartitioned, so a
    large range is neither built as a single array nor generated by a single task.
    """
    num_partitions = get_target_parallelism(df.sparkSession)
    block_starts = sequence(start.cast("long"), end.cast("long"), lit(_RANGE_BLOCK))
    blocks_df = (
        df.filter(start <= end)
        .withColumn(output_col, explode(block_starts))
        .repartition(num_partitions)
    )
    block_end = least(col(output_col) + (_RANGE_BLOCK - 1), end)
    return blocks_df.withColumn(
        output_col, explode(sequence(col(output_col), block_end))
    )
