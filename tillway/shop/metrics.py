"""Shop transaction metrics.

All rows are counted, including duplicates and rows without a valid timestamp. Null and NaN prices
are ignored, and an empty sum is 0. Timestamps may be strings or already parsed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
)

from tillway.functions.labels import count_label, money_label
from tillway.functions.measures import nan_as_null, sum_or_zero
from tillway.operators.aggregates import aggregate_by_dimension, with_share
from tillway.operators.cleaning import filter_dimension, parse_timestamp
from tillway.operators.ranking import (
    get_latest_rows,
    newest_first,
    with_row_number,
    rank_by,
    top_k_per_group,
)
from tillway.operators.sets import union_with_source, union_all
from tillway.operators.statistics import frequent_values
from tillway.operators.timeseries import TimeRange, fill_gaps, aggregate_by_time_bucket
from tillway.plans.workspace import materialize
from tillway.shop.schema import LAKE_TRANSACTION_SCHEMA

TREND_SECONDS = 10
LATEST_TRANSACTIONS = 20
HEAVY_SHOPPER_SHARE = 0.005


def transaction_count() -> Column:
    """Return the ``transaction_count`` aggregate expression."""
    return count("*").alias("transaction_count")


def revenue(amount_col: str = "price") -> Column:
    """Sum ``amount_col`` as ``revenue``, ignoring null and NaN values."""
    return sum_or_zero(nan_as_null(amount_col)).alias("revenue")


def price_measures() -> list[Column]:
    """Return the ``transaction_count``, ``priced_count`` and ``revenue`` aggregate expressions."""
    return [
        transaction_count(),
        count(nan_as_null("price")).alias("priced_count"),
        revenue(),
    ]


def price_totals(transactions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``price_measures`` by ``keys`` over a batch or streaming DataFrame."""
    return transactions.groupBy(*keys).agg(*price_measures())


def _kpi_aggregates() -> list[Column]:
    return [
        sum_or_zero("transaction_count").alias("total_transactions"),
        sum_or_zero("revenue").alias("total_revenue"),
        try_divide(F.sum("revenue"), F.sum("priced_count")).alias("avg_transaction"),
        # Wrap city in a struct so that null counts as a distinct value.
        count_distinct(struct("city")).alias("cities_covered"),
    ]


def kpis_of_totals(totals: DataFrame) -> DataFrame:
    """Compute ``transaction_kpis`` from ``price_totals`` whose grouping keys include ``city``."""
    return totals.agg(*_kpi_aggregates())


def transaction_kpis(transactions: DataFrame) -> DataFrame:
    """Return one row with the transaction count, revenue, average price and distinct city count."""
    return kpis_of_totals(price_totals(transactions, "city"))


def cities_covered(transactions: DataFrame) -> DataFrame:
    """Return one row with the exact distinct city count, treating null as a value."""
    return transaction_kpis(transactions).select("cities_covered")


def with_labels(kpis: DataFrame) -> DataFrame:
    """Add formatted labels for the dashboard tiles to ``transaction_kpis``."""
    return kpis.withColumns(
        {
            "transactions_label": count_label(col("total_transactions")),
            "revenue_label": money_label(col("total_revenue")),
            "avg_label": money_label(col("avg_transaction")),
        }
    )


def kpis_by_city(transactions: DataFrame) -> DataFrame:
    """Return KPIs per city, plus a grand total row flagged ``all_cities``."""
    return _kpis_per_city_filter(materialize(price_totals(transactions, "city")))


def _kpis_per_city_filter(totals: DataFrame) -> DataFrame:
    return union_all(
        aggregate_by_dimension(totals, "city", *_kpi_aggregates()).select(
            lit(False).alias("all_cities"), "*"
        ),
        kpis_of_totals(totals).withColumn("all_cities", lit(True)),
    )


def metrics_per_city_filter(totals: DataFrame) -> DataFrame:
    """Compute KPIs and ranked products per city and overall from totals by city and product."""
    kpis = _kpis_per_city_filter(totals).unpivot(
        ["all_cities", "city"], None, "label", "amount"
    )
    product_totals = totals.filter(isnotnull("product")).select(
        "city", "product", "revenue"
    )
    totals_per_filter = union_all(
        product_totals.filter(isnotnull("city")),
        aggregate_by_dimension(product_totals, "product", revenue("revenue")),
    )
    # Each window partition is bounded by the size of the product catalogue.
    rank = row_number().over(Window.partitionBy("city").orderBy("revenue", "product"))
    ranked_products = totals_per_filter.select(
        isnull("city").alias("all_cities"),
        "city",
        col("product").alias("label"),
        col("revenue").alias("amount"),
        rank.alias("rank_no"),
    )
    metrics_df = union_with_source({"kpi": kpis, "product": ranked_products}, "section")
    return metrics_df.select(
        "all_cities", "city", "section", "label", "amount", "rank_no"
    )


def product_revenue(transactions: DataFrame, amount_col: str = "price") -> DataFrame:
    """Rank products by ascending ``revenue``, the plotting order of a horizontal bar chart."""
    return rank_by(
        aggregate_by_dimension(transactions, "product", revenue(amount_col)),
        "revenue",
        "product",
        ascending=True,
    )


def city_revenue(transactions: DataFrame, amount_col: str = "price") -> DataFrame:
    """Return ``revenue`` per city, with row numbers ordered by city name."""
    return with_row_number(
        aggregate_by_dimension(transactions, "city", revenue(amount_col)), [asc("city")]
    )


def city_revenue_share(transactions: DataFrame, amount_col: str = "price") -> DataFrame:
    """Return ``city_revenue`` with each city's ``revenue_share``, excluding null cities."""
    return with_share(
        city_revenue(transactions, amount_col), "revenue", "revenue_share"
    )


def bucket_totals(
    transactions: DataFrame, *keys: str, seconds: int = TREND_SECONDS
) -> DataFrame:
    """Aggregate ``transaction_count`` and ``revenue`` per key and non-empty time bucket."""
    parsed_df = parse_timestamp(transactions, on_error="drop")
    return aggregate_by_time_bucket(
        parsed_df, seconds, transaction_count(), revenue(), keys=keys
    )


def revenue_trend_from_totals(
    buckets: DataFrame, seconds: int = TREND_SECONDS, span: TimeRange | None = None
) -> DataFrame:
    """Compute ``revenue_trend`` from ``bucket_totals`` grouped by time bucket only."""
    return fill_gaps(buckets.select("bucket_start", "revenue"), seconds, span=span)


def bucket_revenue_for_city(city_buckets: DataFrame, city: str | None) -> DataFrame:
    """Sum ``revenue`` per bucket from per-city ``bucket_totals``, optionally filtered by city."""
    filtered_df = filter_dimension(city_buckets, "city", city)
    return filtered_df.groupBy("bucket_start").agg(F.sum("revenue").alias("revenue"))


def revenue_trend(
    transactions: DataFrame, seconds: int = TREND_SECONDS, span: TimeRange | None = None
) -> DataFrame:
    """Return gap-filled ``revenue`` per time bucket over ``span`` or the data's full range."""
    return revenue_trend_from_totals(
        bucket_totals(transactions, seconds=seconds), seconds, span
    )


def _select_display_columns(transactions: DataFrame) -> DataFrame:
    return parse_timestamp(
        transactions.select(LAKE_TRANSACTION_SCHEMA.names), on_error="null"
    )


def latest_transactions(
    transactions: DataFrame, n: int = LATEST_TRANSACTIONS
) -> DataFrame:
    """Return the latest ``n`` transactions, newest first. Null or invalid timestamps sort last."""
    return get_latest_rows(_select_display_columns(transactions), n)


def latest_per_city(transactions: DataFrame, n: int = LATEST_TRANSACTIONS) -> DataFrame:
    """Return ``latest_transactions`` for each city."""
    return _rank_latest_per_city(transactions.filter(isnotnull("city")), n)


def _rank_latest_per_city(transactions: DataFrame, n: int) -> DataFrame:
    df = _select_display_columns(transactions)
    return top_k_per_group(
        df, "city", newest_first(df.drop("city").columns), n, "row_no"
    )


def latest_candidates(
    transactions: DataFrame, n: int = LATEST_TRANSACTIONS
) -> DataFrame:
    """Return the latest ``n`` transactions per city, treating null as its own group.

    The result contains the latest ``n`` for any city filter, including all cities.
    """
    return _rank_latest_per_city(transactions, n).select(LAKE_TRANSACTION_SCHEMA.names)


def latest_per_city_filter(
    transactions: DataFrame, n: int = LATEST_TRANSACTIONS
) -> DataFrame:
    """Return the latest ``n`` rows per ``chosen_city`` and overall (flagged ``all_cities``)."""
    per_city_df = latest_per_city(transactions, n).withColumn(
        "chosen_city", col("city")
    )
    combined_df = union_all(per_city_df, latest_transactions(transactions, n))
    all_cities = isnull("chosen_city").alias("all_cities")
    return combined_df.select(
        all_cities, "chosen_city", "row_no", *LAKE_TRANSACTION_SCHEMA.names
    )


def heavy_shoppers(
    transactions: DataFrame, min_share: float = HEAVY_SHOPPER_SHARE
) -> DataFrame:
    """Find users with at least ``min_share`` of all transactions that have a ``user_id``.

    Counts are approximate, with an error of at most ``min_share / 5`` of that total.
    """
    heavy_hitters = frequent_values(
        transactions, "user_id", min_share, error=min_share / 5
    )
    return heavy_hitters.toDF("user_id", "approx_transactions", "total_transactions")
