"""Time bucketing, gap filling and aggregation of consecutive buckets."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    desc,
    expr,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from tillway.functions.keys import null_safe_join_condition
from tillway.functions.times import DAY, HOUR, MINUTE, bucket_index, bucket_start
from tillway.operators.sets import explode_range
from tillway.plans.workspace import materialize_with_metrics

# Inclusive start and end times of a series.
TimeRange = tuple[datetime, datetime]

_MAX_OCCUPIED_BUCKETS = 5000
_MAX_FILTER_RANGES = 128


def aggregate_by_time_bucket(
    df: DataFrame, bucket_seconds: int, *agg_exprs: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by clock-aligned ``bucket_start``, excluding rows with a null ``timestamp``."""
    start = bucket_start(col("timestamp"), bucket_seconds).alias("bucket_start")
    return df.filter(isnotnull("timestamp")).groupBy(*keys, start).agg(*agg_exprs)


def fill_gaps(
    buckets_df: DataFrame,
    bucket_seconds: int,
    keys: Sequence[str] = (),
    span: TimeRange | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing combination of key and ``bucket_start``.

    By default, the series covers the earliest to the latest bucket across all keys. Pass ``span``
    to set explicit bounds, so that an outlier timestamp cannot extend the series by years.
    """
    if span and any(time.tzinfo is None for time in span):
        raise ValueError("the times of a span need a time zone")
    bounds = span and tuple(int(time.timestamp() // bucket_seconds) for time in span)
    indexed_df = buckets_df.withColumn(
        "bucket_start", bucket_index(col("bucket_start"), bucket_seconds)
    )
    filled_df = _fill_from_spine(indexed_df, "bucket_start", keys, bounds)
    return filled_df.withColumn(
        "bucket_start", timestamp_seconds(col("bucket_start") * bucket_seconds)
    )


def fill_missing_dates(
    daily_df: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill each key's missing dates between the overall earliest and latest date."""
    filled_df = _fill_from_spine(
        daily_df.withColumn(date_col, unix_date(date_col)), date_col, keys, None
    )
    return filled_df.withColumn(
        date_col, date_from_unix_date(col(date_col).cast("int"))
    )


def _fill_from_spine(
    sparse_df: DataFrame,
    index_col: str,
    keys: Sequence[str],
    bounds: Sequence[int] | None,
) -> DataFrame:
    if bounds is None:
        # Compute the bounds while materializing, so the source is scanned only once.
        sparse_df, bounds = materialize_with_metrics(
            sparse_df, F.min(index_col), F.max(index_col)
        )
    min_index, max_index = bounds
    if min_index is None:
        return sparse_df

    if keys:
        spine_df = explode_range(
            sparse_df.select(*keys).distinct(),
            lit(min_index),
            lit(max_index),
            index_col,
        )
    else:
        spine_df = sparse_df.sparkSession.range(min_index, max_index + 1).toDF(
            index_col
        )
    join_condition = null_safe_join_condition("spine", "sparse", spine_df.columns)
    columns = [
        (
            col(f"spine.{name}")
            if name in spine_df.columns
            else coalesce(f"sparse.{name}", lit(0)).alias(name)
        )
        for name in sparse_df.columns
    ]
    return (
        spine_df.alias("spine")
        .join(sparse_df.alias("sparse"), join_condition, "left")
        .select(columns)
    )


def filter_to_latest_buckets(
    df: DataFrame, buckets_df: DataFrame, count_col: str, n: int
) -> DataFrame:
    """Filter rows to the latest buckets whose ``count_col`` values sum to at least n.

    The result always includes the n latest rows. It uses a simple timestamp predicate, so a scan
    can skip most of the data in a lake written in arrival order.
    """
    latest_buckets_df = (
        buckets_df.filter(col(count_col) > 0).orderBy(desc("bucket_start")).limit(n)
    )
    cumulative_count = 0
    for start, row_count in latest_buckets_df.select(
        unix_seconds("bucket_start"), count_col
    ).collect():
        cumulative_count += row_count
        if cumulative_count >= n:
            return df.filter(col("timestamp") >= timestamp_seconds(lit(start)))
    return df


def collect_occupied_ranges(df: DataFrame, time_col: str) -> list[tuple[int, int]]:
    """Return the sorted (min, max) epoch seconds of each minute that contains rows.

    Falls back to hourly, then daily buckets if there are too many non-empty buckets.
    """
    epoch_seconds = unix_seconds(time_col)
    for bucket_seconds in (MINUTE, HOUR, DAY):
        bounds_df = df.groupBy(bucket_index(col(time_col), bucket_seconds)).agg(
            F.min(epoch_seconds), F.max(epoch_seconds)
        )
        bounds = (
            bounds_df
            if bucket_seconds == DAY
            else bounds_df.limit(_MAX_OCCUPIED_BUCKETS)
        ).collect()
        if len(bounds) < _MAX_OCCUPIED_BUCKETS:
            break
    return sorted((start, end) for _, start, end in bounds)


def build_time_range_filter(
    column: str,
    ranges: Sequence[tuple[int, int]],
    unit: Literal["second", "day"] = "second",
) -> Column:
    """Build a predicate that covers the sorted time ranges and supports Parquet page skipping.

    Ranges are in units since the epoch. To limit the predicate's size, only the widest gaps
    between ranges are excluded.
    """
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = (
        [0, *sorted(gap_indices[: _MAX_FILTER_RANGES - 1]), len(ranges)]
        if ranges
        else []
    )
    from_epoch_fn = "timestamp_seconds" if unit == "second" else "date_from_unix_date"
    predicates = [
        f"`{column}` >= {from_epoch_fn}({ranges[start][0]})"
        f" AND `{column}` < {from_epoch_fn}({ranges[end - 1][1] + 1})"
        for start, end in zip(split_indices, split_indices[1:])
    ]
    return expr(" OR ".join(predicates) or "false")


def aggregate_consecutive_buckets(
    buckets_df: DataFrame, bucket_seconds: int, key: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate each key's runs of consecutive buckets, from ``run_start`` to ``run_end``.

    Expects one row per key and ``bucket_start``, so the time range bounds each window's size.
    """
    start = col("bucket_start")
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(start))
    # Gaps and islands: bucket index minus row number is constant in a run and changes at each gap.
    runs_df = buckets_df.withColumn(
        "_run", bucket_index(start, bucket_seconds) - row_number
    )
    end = timestamp_seconds(unix_seconds(F.max(start)) + bucket_seconds)
    return (
        runs_df.groupBy(key, "_run")
        .agg(F.min(start).alias("run_start"), end.alias("run_end"), *agg_exprs)
        .drop("_run")
    )
