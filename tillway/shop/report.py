"""Shop dashboard tables, built from a single snapshot of the lake or its live view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tillway.functions.times import bucket_start
from tillway.operators.aggregates import dimension_values, aggregate_grouping_sets
from tillway.operators.cleaning import filter_dimension
from tillway.operators.timeseries import TimeRange, filter_to_latest_buckets
from tillway.plans.workspace import materialize
from tillway.shop import live, metrics
from tillway.shop.lake import ingest_transactions, read_transactions
from tillway.sources.reports import Panels, write_report_tables
from tillway.streaming.sinks import AVAILABLE_NOW_TRIGGER


def _build_panels(
    all_totals: DataFrame, buckets: DataFrame, city: str | None, span: TimeRange | None
) -> Panels:
    totals = filter_dimension(all_totals, "city", city)
    return {
        "kpis": lambda: metrics.with_labels(metrics.kpis_of_totals(totals)),
        "cities": lambda: dimension_values(all_totals, "city"),
        "product_revenue": lambda: metrics.product_revenue(totals, "revenue"),
        "city_revenue": lambda: metrics.city_revenue_share(totals, "revenue"),
        "revenue_trend": lambda: metrics.revenue_trend_from_totals(buckets, span=span),
    }


def run_transaction_report(
    spark: SparkSession,
    lake: str,
    output: str,
    city: str | None = None,
    span: TimeRange | None = None,
) -> dict[str, DataFrame]:
    """Write the dashboard tables under ``output`` and return them by name.

    ``city`` filters every table except ``cities``, and ``span`` sets the time range of the trend.
    A missing or empty lake yields zero KPIs and empty tables. The lake is fully scanned only once:
    the per-bucket counts identify the buckets holding the latest transactions, and only those are
    read again.
    """
    transactions = read_transactions(spark, lake)
    matches_city = lit(True) if city is None else col("city") == city
    bucket = when(matches_city, bucket_start(col("timestamp"), metrics.TREND_SECONDS))
    totals, buckets = aggregate_grouping_sets(
        transactions.withColumn("bucket_start", bucket),
        ["city", "product"],
        ["bucket_start"],
        *metrics.price_measures(),
        # Force a read of every column, so this scan skips the same files as the latest-rows scan.
        count("user_id").alias("with_account"),
    )
    buckets = buckets.filter(isnotnull("bucket_start"))

    def build_latest_panel() -> DataFrame:
        filtered_df = filter_dimension(transactions, "city", city)
        recent_df = filter_to_latest_buckets(
            filtered_df, buckets, "transaction_count", metrics.LATEST_TRANSACTIONS
        )
        return metrics.latest_transactions(recent_df)

    panels = {
        **_build_panels(totals, buckets, city, span),
        "latest_transactions": build_latest_panel,
    }
    return write_report_tables(spark, output, panels)


def run_live_transaction_report(
    spark: SparkSession,
    folder: str,
    output: str,
    city: str | None = None,
    span: TimeRange | None = None,
) -> dict[str, DataFrame]:
    """Write the ``run_transaction_report`` tables from the ``live.DASHBOARD`` view in ``folder``."""
    snapshot = live.DASHBOARD.snapshot(spark, folder)
    buckets = metrics.bucket_revenue_for_city(snapshot["buckets"], city)
    recent_df = filter_dimension(snapshot["newest"], "city", city)
    panels = {
        **_build_panels(materialize(snapshot["totals"]), buckets, city, span),
        "latest_transactions": lambda: metrics.latest_transactions(recent_df),
    }
    return write_report_tables(spark, output, panels)


def refresh_transaction_kpis(
    spark: SparkSession, landing_dir: str, lake: str, checkpoint_dir: str
) -> DataFrame:
    """Ingest files that landed since the last run and return KPIs for the updated lake."""
    ingest_transactions(
        spark, landing_dir, lake, checkpoint_dir, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return metrics.transaction_kpis(read_transactions(spark, lake))
