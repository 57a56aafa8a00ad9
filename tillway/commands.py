"""CLI commands.

Each command takes the SparkSession as its first parameter. The remaining parameters become its
CLI options, and its docstring becomes its help text.
"""

import inspect
from dataclasses import asdict
from datetime import date
from pprint import pprint

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillway.crossfeed import queries as crossfeed_queries
from tillway.operators.timeseries import TimeRange
from tillway.sales import batch, incremental, serving
from tillway.sales import queries as sales_queries
from tillway.sales.lake import SalesLake
from tillway.shop import lake as shop_lake
from tillway.shop import live as shop_live
from tillway.shop import queries as shop_queries
from tillway.shop.report import (
    refresh_transaction_kpis,
    run_live_transaction_report,
    run_transaction_report,
)
from tillway.shop.schema import RECEIVED_TRANSACTION_SCHEMA, TRANSACTION_MESSAGE_SCHEMA
from tillway.sources.writers import create_table, overwrite_and_read_table
from tillway.streaming.ingest import read_landing, read_raw_landing
from tillway.streaming.sinks import ZERO_INTERVAL_TRIGGER, Pace
from tillway.trips import fares, summary, validation
from tillway.trips import lake as trip_lake
from tillway.trips import live as trip_live
from tillway.trips import queries as trip_queries
from tillway.trips.reconcile import reconcile_trips
from tillway.trips.report import (
    refresh_trip_kpis,
    run_live_trip_report,
    run_trip_report,
)
from tillway.trips.schema import TRIP_MESSAGE

QUERIES = {
    name: function
    for module in (sales_queries, shop_queries, trip_queries, crossfeed_queries)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

VIEWS = {
    "shop-kpis": shop_live.KPIS,
    "shop-breakdowns": shop_live.BREAKDOWNS,
    "shop-revenue-trend": shop_live.REVENUE_TREND,
    "shop-revenue-chart": shop_live.REVENUE_CHART,
    "shop-latest": shop_live.LATEST,
    "shop-visits": shop_live.VISITS,
    "shop-dashboard": shop_live.DASHBOARD,
    "shop-city-shoppers": shop_live.CITY_SHOPPERS,
    "trip-kpis": trip_live.KPIS,
    "trip-breakdowns": trip_live.BREAKDOWNS,
    "trip-alerts": trip_live.ALERTS,
    "trip-location-hour-alerts": trip_live.LOCATION_HOUR_ALERTS,
    "trip-location-status": trip_live.LOCATION_STATUS,
    "trip-traffic": trip_live.TRAFFIC_PER_MINUTE,
    "trip-mobility-trend": trip_live.MOBILITY_TREND,
    "trip-closed-windows": trip_live.build_closed_window_view(),
    "trip-recent": trip_live.RECENT_TRIPS,
    "trip-anomalies": trip_live.FARE_ANOMALIES,
    "trip-distinct": trip_live.DISTINCT_TRIPS,
    "trip-dashboard": trip_live.DASHBOARD,
}


def sales_batch(spark: SparkSession, source: str, lake: str) -> None:
    """Rebuild the clean and curated sales tables from CSV exports."""
    pprint(asdict(batch.run_sales_batch(spark, source, lake)), sort_dicts=False)


def sales_serving(spark: SparkSession, lake: str) -> None:
    """Publish the four serving CSV tables from the clean sales table."""
    print(f"published the KPIs of {serving.run_sales_serving(spark, lake):,} sales")


def sales_chart(spark: SparkSession, lake: str) -> DataFrame:
    """Rank the categories in the clean sales table by revenue."""
    return serving.run_category_chart(spark, lake)


def sales_all(spark: SparkSession, source: str, lake: str) -> DataFrame:
    """Run the batch and serving stages in order, and reconcile their outputs."""
    return serving.run_sales_lake(spark, source, lake)


def sales_merge(spark: SparkSession, source: str, lake: str, export_id: str) -> None:
    """Incrementally merge a CSV export into the clean and curated tables."""
    incremental.run_sales_merge(spark, source, lake, export_id)


def sales_compact(spark: SparkSession, lake: str) -> None:
    """Compact the merged exports in the curated customer table to one row per customer."""
    incremental.compact_customers(SalesLake(spark, lake))


def sales_quarantine(spark: SparkSession, source: str, lake: str) -> DataFrame:
    """Quarantine the rows rejected during cleaning, and count them by reason."""
    rejected_df = batch.write_quarantine(
        batch.read_exports(spark, source), SalesLake(spark, lake)
    )
    return rejected_df.groupBy("reason").count()


def shop_ingest(
    spark: SparkSession,
    landing: str,
    lake: str,
    checkpoint: str,
    pace: Pace = shop_lake.LIVE_TRIGGER,
) -> StreamingQuery:
    """Stream transaction JSON from the landing directory into the Parquet lake."""
    return shop_lake.ingest_transactions(spark, landing, lake, checkpoint, pace)


def shop_load(
    spark: SparkSession, source: str, lake: str, strict: bool = False
) -> None:
    """Load a Parquet table of received transactions into a new transaction lake."""
    shop_lake.load_transactions(spark.read.parquet(source), lake, strict)


def shop_report(
    spark: SparkSession,
    lake: str,
    output: str,
    city: str | None = None,
    span: TimeRange | None = None,
) -> DataFrame:
    """Write the shop dashboard tables, optionally filtered to one city."""
    return run_transaction_report(spark, lake, output, city, span)["kpis"]


def shop_live_report(
    spark: SparkSession,
    folder: str,
    output: str,
    city: str | None = None,
    span: TimeRange | None = None,
) -> DataFrame:
    """Store the shop dashboard's tables from the live view shop-dashboard."""
    view_path = f"{folder}/shop-dashboard"
    return run_live_transaction_report(spark, view_path, output, city, span)["kpis"]


def shop_refresh(
    spark: SparkSession, landing: str, lake: str, checkpoint: str
) -> DataFrame:
    """Ingest new transactions from the landing directory, then show the KPIs."""
    return refresh_transaction_kpis(spark, landing, lake, checkpoint)


def trips_ingest(
    spark: SparkSession,
    landing: str,
    lake: str,
    checkpoint: str,
    pace: Pace = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Stream trip JSON from the landing directory into the Parquet lake."""
    return trip_lake.ingest_trips(spark, landing, lake, checkpoint, pace)


def trips_validate(
    spark: SparkSession,
    landing: str,
    lake: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Stream valid trip messages into the lake and quarantine invalid ones."""
    messages_df = read_raw_landing(spark, landing, pace)
    return validation.validate_trips(messages_df, lake, quarantine, checkpoint, pace)


def trips_report(
    spark: SparkSession, lake: str, output: str, span: TimeRange | None = None
) -> DataFrame:
    """Write the transport dashboard tables."""
    return run_trip_report(spark, lake, output, span)["kpis"]


def trips_live_report(
    spark: SparkSession, folder: str, output: str, span: TimeRange | None = None
) -> DataFrame:
    """Store the transport dashboard's tables from the live view trip-dashboard."""
    return run_live_trip_report(spark, f"{folder}/trip-dashboard", output, span)["kpis"]


def trips_reconcile(spark: SparkSession, landing: str, lake: str) -> DataFrame:
    """Reconcile the trip lake against the landing directory and repair discrepancies."""
    return reconcile_trips(spark, landing, lake)


def trips_refresh(
    spark: SparkSession, landing: str, lake: str, checkpoint: str
) -> DataFrame:
    """Ingest new trips from the landing directory, then show the KPIs."""
    return refresh_trip_kpis(spark, landing, lake, checkpoint)


def trips_compact(
    spark: SparkSession, lake: str, output: str, since: date | None = None
) -> DataFrame:
    """Compact the trip lake's small files into a few large files per day."""
    return trip_lake.compact_trips(spark, lake, output, since)


def trips_summarize(
    spark: SparkSession, source: str, output: str, load_id: str
) -> DataFrame:
    """Merge a Parquet directory of new trips into the daily summary."""
    changes_df = summary.merge_into_daily_summary(
        spark.read.parquet(source), output, load_id
    )
    return changes_df.groupBy("change_kind").count()


def trips_fit_fares(spark: SparkSession, lake: str, models: str) -> DataFrame:
    """Fit and save each vehicle type's base fare and price per kilometre."""
    return fares.store_fare_models(trip_lake.read_trips(spark, lake), models)


def trips_score_fares(
    spark: SparkSession,
    landing: str,
    models: str,
    folder: str,
    pace: Pace = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Flag incoming trips that cost far more than the saved fare models predict."""
    view_path = f"{folder}/trip-overpriced"
    # Score against a snapshot so the models can be refitted while the stream is running.
    snapshot_df = overwrite_and_read_table(
        fares.read_fare_models(spark, models), f"{view_path}/models"
    )
    trips_df = read_landing(spark, landing, TRIP_MESSAGE, pace)
    return trip_live.build_overpriced_view(snapshot_df).start(trips_df, view_path, pace)


def live_start(
    spark: SparkSession,
    view: str,
    landing: str,
    folder: str,
    pace: Pace = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Start a stream that updates a live view from JSON in the landing directory."""
    schema = (
        TRANSACTION_MESSAGE_SCHEMA
        if VIEWS[view].feed == RECEIVED_TRANSACTION_SCHEMA
        else TRIP_MESSAGE
    )
    return VIEWS[view].start(
        read_landing(spark, landing, schema, pace), f"{folder}/{view}", pace
    )


def live_show(
    spark: SparkSession,
    view: str,
    folder: str,
    city: str | None = None,
    span: TimeRange | None = None,
) -> DataFrame:
    """Show the current result of a live view."""
    options = {
        name: value
        for name, value in (("city", city), ("span", span))
        if value is not None
    }
    if unsupported := options.keys() - getattr(VIEWS[view], "options", ()):
        raise ValueError(f"the view {view} takes no {min(unsupported)}")
    return VIEWS[view].read(spark, f"{folder}/{view}", **options)


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query on a directory of Parquet tables, and show or write the result."""
    result_df = QUERIES[name](spark, data)
    return result_df if output is None else create_table(result_df, output)


COMMANDS = (
    sales_batch,
    sales_serving,
    sales_chart,
    sales_all,
    sales_merge,
    sales_compact,
    sales_quarantine,
    shop_ingest,
    shop_load,
    shop_report,
    shop_live_report,
    shop_refresh,
    trips_ingest,
    trips_validate,
    trips_report,
    trips_live_report,
    trips_reconcile,
    trips_refresh,
    trips_compact,
    trips_summarize,
    trips_fit_fares,
    trips_score_fares,
    live_start,
    live_show,
    query,
)
