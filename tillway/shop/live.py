"""Live views of the shop feed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
)

from tillway.functions.times import DAY, bucket_start, utc_date
from tillway.operators.aggregates import make_totals_combiner, with_share
from tillway.operators.cleaning import parse_timestamp
from tillway.operators.sets import union_all
from tillway.operators.timeseries import TimeRange
from tillway.shop import metrics, visits
from tillway.shop.schema import RECEIVED_TRANSACTION_SCHEMA
from tillway.streaming.views import CombinedView, PartialAggregate, SummaryView

# 2^14 HyperLogLog registers: at most 16 KB per city and day, for a standard error of 0.8%.
_SHOPPER_SKETCH_BITS = 14


def _revenue_per_label(transactions: DataFrame) -> DataFrame:
    # Unpivot so that state grows with products + cities rather than products * cities.
    unpivoted_df = transactions.unpivot(
        "price", ["product", "city"], "breakdown", "label"
    )
    return (
        unpivoted_df.filter(isnotnull("label"))
        .groupBy("breakdown", "label")
        .agg(metrics.revenue())
    )


def _with_city_shares(totals: DataFrame) -> DataFrame:
    is_city = col("breakdown") == "city"
    city_shares = with_share(totals.filter(is_city), "revenue", "revenue_share")
    return union_all(city_shares, totals.filter(~is_city))


def _revenue_chart(
    buckets: DataFrame, city: str | None = None, span: TimeRange | None = None
) -> DataFrame:
    return metrics.revenue_trend_from_totals(
        metrics.bucket_revenue_for_city(buckets, city), span=span
    )


def _shopper_sketches(transactions: DataFrame) -> DataFrame:
    parsed_df = parse_timestamp(transactions.filter(isnotnull("city")), on_error="drop")
    return parsed_df.groupBy(
        "city", bucket_start(col("timestamp"), DAY).alias("day_start")
    ).agg(
        metrics.transaction_count(),
        hll_sketch_agg(col("user_id").cast("long"), _SHOPPER_SKETCH_BITS).alias(
            "sketch"
        ),
    )


def _estimate_shoppers(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "city",
        utc_date(col("day_start")).alias("event_date"),
        "transaction_count",
        hll_sketch_estimate("sketch").alias("approx_shoppers"),
    )


_CITY_BUCKET_PARTIALS = PartialAggregate(
    lambda transactions: metrics.bucket_totals(transactions, "city"),
    make_totals_combiner("city", "bucket_start"),
    time="bucket_start",
)
_LATEST_PARTIALS = PartialAggregate(
    metrics.latest_candidates, metrics.latest_candidates
)
_CITY_PRODUCT_PARTIALS = PartialAggregate(
    lambda transactions: metrics.price_totals(transactions, "city", "product"),
    make_totals_combiner("city", "product"),
)

# Transaction count, revenue, average price and distinct city count.
KPIS = SummaryView(
    RECEIVED_TRANSACTION_SCHEMA,
    lambda transactions: metrics.price_totals(transactions, "city"),
    finish=metrics.kpis_of_totals,
)

# Revenue per product and per city, with each city's revenue share.
BREAKDOWNS = SummaryView(
    RECEIVED_TRANSACTION_SCHEMA, _revenue_per_label, finish=_with_city_shares
)

# Transaction count and revenue per city and 10-second bucket. Late rows update earlier buckets.
REVENUE_TREND = CombinedView(
    RECEIVED_TRANSACTION_SCHEMA,
    lambda transactions: transactions.select("city", "price", "timestamp"),
    {"buckets": _CITY_BUCKET_PARTIALS},
    present=lambda buckets: buckets,
)

# The same buckets as a gap-filled time series, optionally filtered by city.
REVENUE_CHART = replace(REVENUE_TREND, present=_revenue_chart, options=["city", "span"])

# Approximate distinct shoppers per city and day, using one HyperLogLog sketch per group.
CITY_SHOPPERS = CombinedView(
    RECEIVED_TRANSACTION_SCHEMA,
    lambda transactions: transactions.select("user_id", "city", "timestamp"),
    {
        "sketches": PartialAggregate(
            _shopper_sketches,
            make_totals_combiner("city", "day_start", sketch=hll_union_agg),
            time="day_start",
        )
    },
    present=_estimate_shoppers,
)

# Latest transactions per city and overall.
LATEST = CombinedView(
    RECEIVED_TRANSACTION_SCHEMA,
    lambda transactions: transactions.drop("arrived_at"),
    {"newest": _LATEST_PARTIALS},
    present=lambda newest: metrics.latest_per_city_filter(newest),
)

# Visits (sessions) per shopper. A late transaction can extend a visit or merge two visits.
VISITS = CombinedView(
    RECEIVED_TRANSACTION_SCHEMA,
    lambda transactions: transactions.select("user_id", "price", "timestamp"),
    {
        "joined": PartialAggregate(
            visits.shopper_visits, visits.join_visits, time="visit_start"
        )
    },
    present=lambda joined: joined,
)

# State for all dashboard panels. Reading it returns KPIs and ranked products per city and overall.
DASHBOARD = CombinedView(
    RECEIVED_TRANSACTION_SCHEMA,
    lambda transactions: parse_timestamp(
        transactions.drop("arrived_at"), on_error="null"
    ),
    {
        "totals": _CITY_PRODUCT_PARTIALS,
        "buckets": _CITY_BUCKET_PARTIALS,
        "newest": _LATEST_PARTIALS,
    },
    present=lambda totals, **_: metrics.metrics_per_city_filter(totals),
)
