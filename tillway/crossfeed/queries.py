"""Predefined queries that read multiple feeds from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillway.crossfeed import metrics
from tillway.sales.queries import sales_clean
from tillway.shop.queries import TRANSACTIONS
from tillway.trips.queries import TRIPS


def product_revenue_both_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue from the sales exports and from the shop."""
    transactions_df = TRANSACTIONS.read(spark, data_dir)
    return metrics.revenue_by_channel(sales_clean(spark, data_dir), transactions_df)


def city_revenue_and_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop revenue and trip traffic per city and day."""
    return metrics.daily_city_metrics(
        TRANSACTIONS.read(spark, data_dir), TRIPS.read(spark, data_dir)
    )


def ingest_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both streams' hourly ingestion delays, to spot backlogs and choose a grace period."""
    return metrics.ingest_delays(
        {table.name: table.read(spark, data_dir) for table in (TRIPS, TRANSACTIONS)}
    )
