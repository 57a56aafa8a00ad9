"""Predefined trip queries over a data directory containing ``trips`` and ``trip_messages``.

Queries that persist output write to a new working directory and return the persisted result. Live
queries read the table as a stream until all available data has been processed.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillway.plans.workspace import materialize, create_working_dir
from tillway.sources.catalog import Table
from tillway.streaming.views import LiveView
from tillway.trips import alerts, charts, fares, live, metrics, patterns, validation
from tillway.trips.forecast import forecast_demand
from tillway.trips.lake import load_trips
from tillway.trips.report import run_live_trip_report, run_trip_report
from tillway.trips.schema import RAW_MESSAGE, RECEIVED_TRIP
from tillway.trips.summary import merge_into_daily_summary

TRIPS = Table("trips", RECEIVED_TRIP)
TRIP_MESSAGES = Table("trip_messages", RAW_MESSAGE)


def _read_timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.timed_trips(TRIPS.read(spark, data_dir))


def _refresh_view(view: LiveView, spark: SparkSession, data_dir: str) -> DataFrame:
    return view.catch_up(
        TRIPS.stream(spark, data_dir), create_working_dir(spark, "trip-view")
    )


def trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, total fare, top location and peak hour."""
    return metrics.compute_trip_kpis(_read_timed_trips(spark, data_dir))


def trip_kpis_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, total fare, peak hour and top vehicle type per location."""
    return metrics.compute_kpis_by_location(_read_timed_trips(spark, data_dir))


def trip_peak_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour of day and flag the peak hour."""
    return metrics.compute_peak_hour_profile(_read_timed_trips(spark, data_dir))


def trip_fare_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by total fare."""
    return metrics.compute_fare_per_location(_read_timed_trips(spark, data_dir))


def trip_vehicle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle types by trip count."""
    return metrics.compute_vehicle_distribution(_read_timed_trips(spark, data_dir))


def trip_traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled series of trip counts per minute."""
    return metrics.compute_traffic_per_window(_read_timed_trips(spark, data_dir))


def trip_mobility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled series of fare totals per 10-second window."""
    return metrics.compute_mobility_trend(_read_timed_trips(spark, data_dir))


def trip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active traffic volume and high fare alerts, evaluated over all trips."""
    return alerts.active_alerts(_read_timed_trips(spark, data_dir))


def trip_fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with an abnormally high fare."""
    return alerts.fare_anomalies(_read_timed_trips(spark, data_dir))


def trip_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare anomaly rates by location and vehicle type."""
    return alerts.anomaly_rates(_read_timed_trips(spark, data_dir))


def trip_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive high-traffic hours for each location."""
    return alerts.congestion_episodes(_read_timed_trips(spark, data_dir))


def trip_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 trips."""
    return charts.latest_trips(_read_timed_trips(spark, data_dir))


def trip_latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10 trips with an abnormally high fare."""
    return charts.latest_anomalies(_read_timed_trips(spark, data_dir))


def trip_recent_fare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fares of the latest 1,000 trips in chronological order."""
    return charts.recent_fare_series(_read_timed_trips(spark, data_dir))


def trip_recent_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fare by location and trip count by vehicle type for the latest 1,000 trips."""
    return charts.recent_breakdowns(_read_timed_trips(spark, data_dir))


def trip_chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased sample of 1,000 trips from the full history."""
    return charts.sample_trips(_read_timed_trips(spark, data_dir))


def trip_fare_series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the full fare history to at most 1,000 chart points, preserving spikes."""
    return charts.downsample_fares(_read_timed_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail fare quantiles per location."""
    return fares.estimate_fare_quantiles(_read_timed_trips(spark, data_dir))


def trip_fare_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly threshold to each vehicle type's fare distribution."""
    return fares.compute_fare_thresholds(_read_timed_trips(spark, data_dir))


def trip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each vehicle type's base fare and price per kilometre, and persist them for scoring."""
    return fares.store_fare_models(
        _read_timed_trips(spark, data_dir), create_working_dir(spark, "models")
    )


def trip_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week forecast of hourly trip counts per location, alongside the actuals."""
    return forecast_demand(_read_timed_trips(spark, data_dir))


def trip_unusual_pattern_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its anomaly score relative to all trips and the main reason for it."""
    trips = _read_timed_trips(spark, data_dir)
    return patterns.score_patterns(trips, materialize(patterns.fit_patterns(trips)))


def trip_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip IDs caused by resent messages, ID reuse, or both."""
    return validation.find_id_collisions(TRIPS.read(spark, data_dir))


def trip_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages to the lake or quarantine and return each message's status."""
    working_dir = create_working_dir(spark, "trip-validation")
    lake = f"{working_dir}/lake"
    quarantine = f"{working_dir}/quarantine"
    messages = TRIP_MESSAGES.stream(spark, data_dir)
    validation.validate_trips(
        messages, lake, quarantine, f"{working_dir}/checkpoint"
    ).awaitTermination()
    return validation.read_message_outcomes(spark, lake, quarantine)


def trip_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all transport dashboard tables and return the KPI tiles and alerts."""
    working_dir = create_working_dir(spark, "trip-report")
    load_trips(TRIPS.read(spark, data_dir), f"{working_dir}/lake")
    return run_trip_report(spark, f"{working_dir}/lake", f"{working_dir}/report")[
        "kpis"
    ]


def trip_daily_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 12, 17, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the daily summary after upserting trips received before ``cutoff``, then the rest."""
    trips = TRIPS.read(spark, data_dir)
    path = f"{create_working_dir(spark, 'trip-summary')}/summary"
    is_before_cutoff = col("arrived_at") < lit(cutoff)
    merge_into_daily_summary(trips.filter(is_before_cutoff), path, "before-cutoff")
    return merge_into_daily_summary(
        trips.filter(~is_before_cutoff), path, "from-cutoff"
    )


def live_trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of total trips, total fare, top location and peak hour."""
    return _refresh_view(live.KPIS, spark, data_dir)


def live_trip_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of total fare by location and trip count by vehicle type."""
    return _refresh_view(live.BREAKDOWNS, spark, data_dir)


def live_trip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of active alerts."""
    return _refresh_view(live.ALERTS, spark, data_dir)


def live_location_hour_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of alerts per location and hour."""
    return _refresh_view(live.LOCATION_HOUR_ALERTS, spark, data_dir)


def live_location_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of each location's running totals and latest trip."""
    return _refresh_view(live.LOCATION_STATUS, spark, data_dir)


def live_traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of trip counts per minute; late data updates past windows."""
    return _refresh_view(live.TRAFFIC_PER_MINUTE, spark, data_dir)


def live_mobility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of fare totals per 10-second window; late data updates past windows."""
    return _refresh_view(live.MOBILITY_TREND, spark, data_dir)


def live_mobility_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of 10-second fare totals finalized after their grace period."""
    return _refresh_view(live.build_closed_window_view(), spark, data_dir)


def live_recent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of the latest 1,000 trips."""
    return _refresh_view(live.RECENT_TRIPS, spark, data_dir)


def live_fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of trips with abnormally high fares."""
    return _refresh_view(live.FARE_ANOMALIES, spark, data_dir)


def live_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of trips, deduplicated because producers resend messages."""
    return _refresh_view(live.DISTINCT_TRIPS, spark, data_dir)


def live_fare_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of trips priced far above the stored fare models' predictions."""
    return _refresh_view(
        live.build_overpriced_view(trip_fare_model(spark, data_dir)), spark, data_dir
    )


def live_trip_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the live dashboard, write its tables, and return recent breakdowns and anomalies."""
    working_dir = create_working_dir(spark, "trip-dashboard")
    panels = live.DASHBOARD.catch_up(
        TRIPS.stream(spark, data_dir), f"{working_dir}/view"
    )
    run_live_trip_report(spark, f"{working_dir}/view", f"{working_dir}/report")
    return panels
