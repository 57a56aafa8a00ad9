"""Build the transport dashboard tables from a single snapshot of the lake or live view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillway.functions.labels import count_label, hour_label, money_label
from tillway.functions.times import MINUTE, bucket_start, utc_hour
from tillway.operators.aggregates import aggregate_grouping_sets
from tillway.operators.timeseries import TimeRange, fill_gaps, filter_to_latest_buckets
from tillway.plans.workspace import materialize
from tillway.sources.reports import Panels, write_report_tables
from tillway.streaming.sinks import AVAILABLE_NOW_TRIGGER
from tillway.trips import charts, live, metrics
from tillway.trips.alerts import fare_alert, volume_alert
from tillway.trips.lake import ingest_trips, read_trips


def build_headline(totals: DataFrame) -> DataFrame:
    """Build one row of KPIs, alert flags and tile labels from ``location_hour_totals``."""
    return (
        metrics.compute_overview_from_totals(totals)
        .withColumn("trip_count", col("total_trips"))
        .select(
            *metrics.KPI_COLUMNS,
            volume_alert().fires().alias("volume_alert"),
            fare_alert().fires().alias("fare_alert"),
            count_label(col("total_trips")).alias("trips_label"),
            money_label(col("total_fare")).alias("fare_label"),
            hour_label(col("peak_hour")).alias("peak_label"),
        )
    )


def _build_panels(
    totals: DataFrame,
    minute_totals: DataFrame,
    recent_trips: DataFrame,
    span: TimeRange | None,
) -> Panels:
    counts = minute_totals.select("bucket_start", "trip_count")
    return {
        "kpis": lambda: build_headline(totals),
        "traffic_per_minute": lambda: fill_gaps(counts, MINUTE, span=span),
        "recent_breakdowns": lambda: charts.recent_breakdowns(recent_trips),
        "recent_fare_series": lambda: charts.recent_fare_series(recent_trips),
        "latest_trips": lambda: charts.latest_trips(recent_trips),
    }


def run_trip_report(
    spark: SparkSession, lake: str, output: str, span: TimeRange | None = None
) -> dict[str, DataFrame]:
    """Write the dashboard tables under ``output`` and return them keyed by name.

    ``span`` sets the time range of the traffic series. A missing or empty lake yields zero KPIs
    and empty tables. A single column-pruned scan of the lake produces per-minute counts, which
    locate the latest trips so that only those are read with all columns.
    """
    trips = read_trips(spark, lake)
    event_time = col("timestamp")
    time_columns = {
        "hour_of_day": utc_hour(event_time),
        "bucket_start": bucket_start(event_time, MINUTE),
    }
    totals, minute_totals = aggregate_grouping_sets(
        trips.withColumns(time_columns),
        ["location", "hour_of_day"],
        ["bucket_start"],
        *metrics.overview_measures(),
    )
    candidate_trips = filter_to_latest_buckets(
        trips, minute_totals, "trip_count", charts.CHART_POINTS
    )
    recent_trips = materialize(charts.recent_sample(candidate_trips).drop("row_no"))
    panels = {
        **_build_panels(totals, minute_totals, recent_trips, span),
        "latest_anomalies": lambda: charts.latest_anomalies(
            filter_to_latest_buckets(
                trips, minute_totals, "anomalies", charts.LATEST_ANOMALIES
            )
        ),
    }
    return write_report_tables(spark, output, panels)


def run_live_trip_report(
    spark: SparkSession, folder: str, output: str, span: TimeRange | None = None
) -> dict[str, DataFrame]:
    """Write the ``run_trip_report`` tables from the ``live.DASHBOARD`` view in ``folder``."""
    snapshot = live.DASHBOARD.snapshot(spark, folder)
    panels = {
        **_build_panels(
            snapshot["totals"], snapshot["minutes"], snapshot["newest"], span
        ),
        "latest_anomalies": lambda: charts.latest_anomalies(snapshot["anomalies"]),
    }
    return write_report_tables(spark, output, panels)


def refresh_trip_kpis(
    spark: SparkSession, landing: str, lake: str, checkpoint: str
) -> DataFrame:
    """Ingest messages landed since the last run and return the lake's KPIs and anomaly count."""
    ingest_trips(
        spark, landing, lake, checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return metrics.compute_overview(read_trips(spark, lake)).drop("max_fare")
