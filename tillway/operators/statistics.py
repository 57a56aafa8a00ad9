"""Medians, quantiles, frequent values and outlier clipping that scale under key skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    shiftright,
    spark_partition_id,
    sqrt,
    when,
)

from tillway.operators.aggregates import aggregate_by_dimension
from tillway.operators.cleaning import with_column_evaluated_once
from tillway.operators.sets import union_all
from tillway.plans.sizing import broadcast_if_small, row_bytes
from tillway.plans.workspace import materialize_with_metrics

_BLOCK_BITS = 10
# Sketches are merged in this many groups, so that no task receives one from every input file.
_MERGE_GROUPS = 256
# A frequent-items sketch with m counters has a count error below 4/m of the total row count.
_COUNTERS_PER_ERROR = 4


def value_block(value_col: str) -> Column:
    """Return the value's ``block`` index, where each block spans 1,024 consecutive integers."""
    return shiftright(value_col, _BLOCK_BITS).alias("block")


def lower_medians(
    df: DataFrame, block_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact integer ``median`` per non-null key; even counts use the lower median.

    ``block_counts`` is a materialized ``row_count`` per key and ``value_block``. It locates the
    block containing the median, so per-value counts are needed only for that block. Sorts cover
    these counts rather than all of a key's rows or distinct values. Null values are ignored.
    """
    non_null_blocks = block_counts.filter(isnotnull("block"))
    median_rank = shiftright(F.sum("row_count").over(Window.partitionBy(*keys)) + 1, 1)
    median_blocks = _find_bucket_at_rank(
        non_null_blocks.withColumn("rank", median_rank), keys, "block"
    )
    value_counts = (
        with_column_evaluated_once(df, value_col, col(value_col))
        .select(*keys, value_col, value_block(value_col))
        .join(broadcast_if_small(median_blocks), [*keys, "block"])
        .groupBy(*keys, "rank", value_col)
        .agg(F.count("*").alias("row_count"))
    )
    return _find_bucket_at_rank(value_counts, keys, value_col).select(
        *keys, col(value_col).alias("median")
    )


def _find_bucket_at_rank(
    counts_df: DataFrame, keys: Sequence[str], bucket_col: str
) -> DataFrame:
    """Return the bucket containing each key's ``rank``-th row, and that row's rank within it."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_in_bucket = col("rank") - coalesce(
        F.sum("row_count").over(preceding_window), lit(0)
    )
    ranked_df = counts_df.withColumn("rank", rank_in_bucket)
    return ranked_df.filter(col("rank").between(1, col("row_count"))).select(
        *keys, bucket_col, "rank"
    )


def approx_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute the exact ``value_count`` and the named approximate quantiles per non-null key.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the count.
    """
    estimates = percentile_approx(
        value_col, list(quantiles.values()), math.ceil(2 / rank_error)
    )
    return aggregate_by_dimension(
        df.filter(isnotnull(value_col)),
        key,
        F.count("*").alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find the non-null values with a relative frequency of at least ``share``, in one pass.

    ``approx_count`` is off by at most ``error`` times the exact ``total_count``, and no value with
    a frequency below ``share - error`` is reported. Only fixed-size sketches are shuffled.
    """
    # The count error is the sketch error plus at most 1/k of the rows in each group whose top k
    # omits the value. Limiting each to error / 4 keeps frequent values above the cutoff.
    k = math.ceil(4 / error)
    top_items = call_function(
        "approx_top_k", column, lit(k), lit(_COUNTERS_PER_ERROR * k)
    )
    partials_df, [total_count] = materialize_with_metrics(
        df.filter(isnotnull(column))
        .select(column, (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group"))
        .groupBy("_merge_group")
        .agg(top_items.alias("leaders"), F.count("*").alias("size")),
        F.sum("size"),
    )
    return (
        partials_df.select(inline("leaders").alias(column, "count"))
        .groupBy(column)
        .agg(F.sum("count").alias("approx_count"))
        .withColumn("total_count", lit(total_count).cast("long"))
        .filter(col("approx_count") >= col("total_count") * (share - error / 2))
    )


def sigma_clip(
    histogram: DataFrame, key: str, value_col: str, weight_col: str, num_sigmas: float
) -> DataFrame:
    """Iteratively remove values more than ``num_sigmas`` standard deviations from their key's mean.

    Takes a materialized table of counts per key and 32-bit integer value, and runs to convergence.
    For each non-null key, returns ``passes`` (iterations that removed values) and the
    ``kept_count``, ``mean`` and population standard ``deviation`` of the remaining values. These
    always form an interval, so each pass tracks them with just two bounds per key.
    """
    x = col(value_col)
    min_value = col("lowest")
    max_value = col("highest")
    agg_exprs = [
        *_moments(x, col(weight_col)),
        F.min(x).alias("lowest"),
        F.max(x).alias("highest"),
    ]

    def is_inlier(value: Column) -> Column:
        return F.abs(value - col("mean")) <= num_sigmas * col("deviation")

    has_converged = is_inlier(min_value) & is_inlier(max_value)
    is_retained = x.between(min_value, max_value) & is_inlier(x)
    remaining_df = histogram.filter(isnotnull(key)).withColumn("passes", lit(0))
    stats_per_pass = []
    while True:
        stats_df = remaining_df.groupBy(key, "passes").agg(*agg_exprs)
        stats_df, [unconverged_bytes] = materialize_with_metrics(
            stats_df, F.sum(when(~has_converged, row_bytes(stats_df)))
        )
        stats_per_pass.append(stats_df)
        if unconverged_bytes is None:
            return (
                union_all(*stats_per_pass)
                .filter(has_converged)
                .drop("lowest", "highest")
            )
        bounds_df = stats_df.filter(~has_converged).withColumn(
            "passes", col("passes") + 1
        )
        remaining_df = histogram.join(
            broadcast_if_small(bounds_df, unconverged_bytes), key
        ).filter(is_retained)


def _moments(x: Column, weight: Column) -> list[Column]:
    """Build weighted ``kept_count``, ``mean`` and ``deviation`` aggregates for an integer column.

    Sums are computed exactly and centred near the mean before being cast to double. This avoids
    catastrophic cancellation in the variance of large, closely spaced values.
    """
    count = F.sum(weight)
    decimal_weight = weight.cast("decimal(18, 0)")
    total = F.sum(decimal_weight * x)
    sum_squares = F.sum(decimal_weight * (x.cast("long") * x))
    centre = (total.cast("double") / count).cast("long")
    centred_sum = total - centre.cast("decimal(18, 0)") * count
    mean_offset = centred_sum.cast("double") / count
    variance = (sum_squares - centre * (total + centred_sum)).cast(
        "double"
    ) / count - mean_offset * mean_offset
    return [
        count.alias("kept_count"),
        (centre + mean_offset).alias("mean"),
        sqrt(greatest(variance, lit(0.0))).alias("deviation"),
    ]
