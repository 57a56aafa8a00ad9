"""Predefined shop queries over a data directory containing ``shop_transactions``.

Queries that write output use a new working directory and return the stored result. Live queries
read the table as a stream until all available data has been processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tillway.operators.aggregates import dimension_values
from tillway.operators.sets import union_with_source, union_all
from tillway.plans.workspace import create_working_dir
from tillway.shop import live, metrics
from tillway.shop.lake import (
    InvalidTimestampError,
    load_transactions,
    find_invalid_timestamps,
)
from tillway.shop.report import run_live_transaction_report, run_transaction_report
from tillway.shop.schema import RECEIVED_TRANSACTION_SCHEMA
from tillway.sources.catalog import Table
from tillway.streaming.views import LiveView

TRANSACTIONS = Table("shop_transactions", RECEIVED_TRANSACTION_SCHEMA)


def _run_report(
    spark: SparkSession, data_dir: str, city: str | None
) -> dict[str, DataFrame]:
    working_dir = create_working_dir(spark, "shop-report")
    load_transactions(TRANSACTIONS.read(spark, data_dir), f"{working_dir}/lake")
    return run_transaction_report(
        spark, f"{working_dir}/lake", f"{working_dir}/report", city
    )


def _catch_up_view(view: LiveView, spark: SparkSession, data_dir: str) -> DataFrame:
    return view.catch_up(
        TRANSACTIONS.stream(spark, data_dir), create_working_dir(spark, "shop-view")
    )


def transaction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, revenue, average price and distinct city count."""
    return metrics.transaction_kpis(TRANSACTIONS.read(spark, data_dir))


def transaction_kpis_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each city filter option, including all cities combined."""
    return metrics.kpis_by_city(TRANSACTIONS.read(spark, data_dir))


def transaction_city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of cities for the dashboard filter."""
    return dimension_values(TRANSACTIONS.read(spark, data_dir), "city")


def transaction_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product in ascending order."""
    return metrics.product_revenue(TRANSACTIONS.read(spark, data_dir))


def transaction_city_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's revenue and its share of the total across cities."""
    return metrics.city_revenue_share(TRANSACTIONS.read(spark, data_dir))


def transaction_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled revenue per 10-second bucket."""
    return metrics.revenue_trend(TRANSACTIONS.read(spark, data_dir))


def transaction_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 transactions."""
    return metrics.latest_transactions(TRANSACTIONS.read(spark, data_dir))


def transaction_latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 transactions per city."""
    return metrics.latest_per_city(TRANSACTIONS.read(spark, data_dir))


def approx_heavy_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter users whose transaction volume skews the KPIs."""
    return metrics.heavy_shoppers(TRANSACTIONS.read(spark, data_dir))


def transaction_strict_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load and return any invalid timestamps that caused it to fail."""
    received = TRANSACTIONS.read(spark, data_dir)
    try:
        load_transactions(
            received, f"{create_working_dir(spark, 'shop-load')}/lake", strict=True
        )
    except InvalidTimestampError as exc:
        return exc.offenders
    return find_invalid_timestamps(received.limit(0))


def transaction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full dashboard report for all cities and return its KPI table."""
    return _run_report(spark, data_dir, None)["kpis"]


def transaction_city_report_job(
    spark: SparkSession, data_dir: str, city: str = "Teluvara"
) -> DataFrame:
    """Write one city's dashboard report and return the union of its KPIs, products and trend."""
    tables = _run_report(spark, data_dir, city)
    kpi_cols = [
        "total_transactions",
        "total_revenue",
        "avg_transaction",
        "cities_covered",
    ]
    sections = {
        "kpi": tables["kpis"].unpivot([], kpi_cols, "label", "amount"),
        "product": tables["product_revenue"].drop("rank_no").toDF("label", "amount"),
        "trend": tables["revenue_trend"].toDF("bucket_start", "amount"),
    }
    return union_with_source(sections, "section").select(
        "section", "label", "bucket_start", "amount"
    )


def live_transaction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs from a live view."""
    return _catch_up_view(live.KPIS, spark, data_dir)


def live_transaction_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product and per city, with city revenue shares, from a live view."""
    return _catch_up_view(live.BREAKDOWNS, spark, data_dir)


def live_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city and 10-second bucket from a live view."""
    return _catch_up_view(live.REVENUE_TREND, spark, data_dir)


def live_approx_city_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct shopper counts per city and day from a live view."""
    return _catch_up_view(live.CITY_SHOPPERS, spark, data_dir)


def live_transaction_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 transactions per city and overall from a live view."""
    return _catch_up_view(live.LATEST, spark, data_dir)


def live_revenue_chart_series(
    spark: SparkSession, data_dir: str, city: str = "Teluvara"
) -> DataFrame:
    """Return gap-filled 10-second revenue series, overall and for ``city``, from a live view."""
    working_dir = create_working_dir(spark, "shop-view")
    overall_series = live.REVENUE_CHART.catch_up(
        TRANSACTIONS.stream(spark, data_dir), working_dir
    )
    city_series = live.REVENUE_CHART.read(spark, working_dir, city=city).withColumn(
        "city", lit(city)
    )
    all_cities = isnull("city").alias("all_cities")
    return union_all(overall_series, city_series).select(
        all_cities, "city", "bucket_start", "revenue"
    )


def live_shopper_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shopper visits, sessionized with a 30-minute inactivity gap, from a live view."""
    return _catch_up_view(live.VISITS, spark, data_dir)


def live_transaction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the live dashboard view and write its report.

    Returns the KPIs and ranked products per city and overall.
    """
    working_dir = create_working_dir(spark, "shop-dashboard")
    metrics_df = live.DASHBOARD.catch_up(
        TRANSACTIONS.stream(spark, data_dir), f"{working_dir}/view"
    )
    run_live_transaction_report(spark, f"{working_dir}/view", f"{working_dir}/report")
    return metrics_df
