"""Cross-feed metrics. Each feed is aggregated before joining, so join keys are unique."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, isnotnull, lit

from tillway.functions.keys import all_of
from tillway.functions.times import HOUR, bucket_start, seconds_between, utc_date
from tillway.operators.cleaning import parse_timestamp
from tillway.operators.sets import union_with_source
from tillway.operators.statistics import lower_medians, value_block
from tillway.plans.workspace import materialize
from tillway.shop.metrics import revenue, transaction_count
from tillway.streaming.ingest import GRACE_SECONDS
from tillway.trips.metrics import timed_trips, total_fare, trip_count


def _full_join_aggregates(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join two aggregates, dropping null keys and filling missing metrics with 0."""
    keys_not_null = all_of(map(isnotnull, join_keys))
    joined_df = left_df.filter(keys_not_null).join(
        right_df.filter(keys_not_null), list(join_keys), "full_outer"
    )
    return joined_df.withColumns(
        {
            name: coalesce(name, lit(0))
            for name in joined_df.columns
            if name not in join_keys
        }
    )


def revenue_by_channel(
    clean_sales_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Return per-product row counts and revenue for sales exports and the shop, plus total revenue."""
    sales_totals_df = clean_sales_df.groupBy("product").agg(
        count("*").alias("sale_rows"), F.sum("total_amount").alias("sales_revenue")
    )
    shop_totals_df = transactions_df.groupBy("product").agg(
        count("*").alias("shop_rows"), revenue().alias("shop_revenue")
    )
    joined_df = _full_join_aggregates(sales_totals_df, shop_totals_df, ["product"])
    return joined_df.withColumn(
        "total_revenue", col("sales_revenue") + col("shop_revenue")
    )


def daily_city_metrics(transactions_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Aggregate shop revenue and trip traffic by city and UTC ``event_date``."""
    event_date = utc_date(col("timestamp")).alias("event_date")
    shop_daily_df = (
        parse_timestamp(transactions_df, on_error="drop")
        .groupBy("city", event_date)
        .agg(transaction_count(), revenue())
    )
    trips_daily_df = (
        timed_trips(trips_df)
        .groupBy(col("location").alias("city"), event_date)
        .agg(trip_count(), total_fare())
    )
    return _full_join_aggregates(shop_daily_df, trips_daily_df, ["city", "event_date"])


def _compute_arrival_delays(df: DataFrame) -> DataFrame:
    return parse_timestamp(df, on_error="null").select(
        bucket_start(col("arrived_at"), HOUR).alias("hour_start"),
        floor(seconds_between(col("timestamp"), col("arrived_at"))).alias("delay"),
    )


def ingest_delays(
    feeds: Mapping[str, DataFrame], grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Compute ingestion delay statistics per feed and arrival hour.

    The delay is ``arrived_at`` minus the event time, in whole seconds. A row is early if its delay
    is negative and late if it exceeds ``grace_seconds``. The median is exact, even for an hour in
    which a backlog arrives.
    """
    group_keys = ["feed", "hour_start"]
    delay = col("delay")
    delays_df = union_with_source(
        {name: _compute_arrival_delays(df) for name, df in feeds.items()}, "feed"
    )
    count_exprs = {
        "row_count": count("*"),
        "invalid_rows": count_if(delay.isNull()),
        "early_rows": count_if(delay < 0),
        "late_rows": count_if(delay > grace_seconds),
    }
    block_stats_df = materialize(
        delays_df.groupBy(*group_keys, value_block("delay")).agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(delay).alias("max_delay")
        )
    )
    hourly_df = block_stats_df.groupBy(group_keys).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.max("max_delay").alias("max_delay")
    )
    with_medians_df = hourly_df.join(
        lower_medians(delays_df, block_stats_df, group_keys, "delay"),
        group_keys,
        "left",
    )
    return with_medians_df.select(
        *group_keys, *count_exprs, col("median").alias("median_delay"), "max_delay"
    )
