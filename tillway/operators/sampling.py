"""Deterministic, fixed-size uniform sampling based on row content."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    ln,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillway.functions.keys import row_hash
from tillway.operators.cleaning import with_column_evaluated_once, count_duplicates
from tillway.operators.ranking import top_k_per_group

_CELLS = 1 << 15


def uniform_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    The result is independent of row order and partitioning, and duplicate rows are sampled
    independently. This needs duplicate counts, which would normally require a full shuffle. To
    avoid it, rows are hashed into a fixed number of buckets, a first sampling pass over the bucket
    sizes assigns quotas, and duplicates are counted only in the few buckets with a nonzero quota.
    """
    columns = df.columns
    bucketed_df = with_column_evaluated_once(
        df, "_cell", pmod(row_hash(columns, seed), lit(_CELLS))
    )

    bucket_counts = bucketed_df.groupBy("_cell").agg(count("*").alias("copies"))
    single_group_df = bucket_counts.withColumns({"_pool": lit(0), "_quota": lit(size)})
    sampled_buckets = _sample_by_quota(
        single_group_df, "_pool", ["_cell"], size, seed + 1
    )
    quotas = sampled_buckets.groupBy("_cell").agg(count("*").alias("_quota"))

    # Broadcast the quotas, which have at most ``size`` rows.
    counts_df = count_duplicates(bucketed_df.join(broadcast(quotas), "_cell"))
    return _sample_by_quota(counts_df, "_cell", columns, size, seed + 2).select(columns)


def _sample_by_quota(
    counts_df: DataFrame, group_col: str, item_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``_quota`` rows per group, treating each input row as ``copies`` identical rows.

    Each copy gets an exponentially distributed arrival time and the earliest are selected. Among n
    copies, the gap before the j-th arrival is exponential with rate n - j + 1, so an item's
    earliest arrivals can be computed without generating all of its copies.
    """

    def interarrival_time(copy_no: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(row_hash(item_cols, seed), copy_no.cast("long")), 11
        )
        return -ln((bits + 1) / float(1 << 53)) / (col("copies") - copy_no + 1)

    def take_earliest(df: DataFrame, arrival_time: Column) -> DataFrame:
        order_by = [col("_wait"), *map(col, item_cols)]
        ranked_df = top_k_per_group(
            df.withColumn("_wait", arrival_time), group_col, order_by, size, "_place"
        )
        return ranked_df.filter(col("_place") <= col("_quota")).drop("_place")

    candidates_df = take_earliest(counts_df, interarrival_time(lit(1)))
    copy_numbers = sequence(lit(1), least("copies", "_quota"))
    exploded_df = candidates_df.withColumn("_unit", explode(copy_numbers))
    item_window = Window.partitionBy(group_col, *item_cols).orderBy("_unit")
    return take_earliest(
        exploded_df, F.sum(interarrival_time(col("_unit"))).over(item_window)
    )
