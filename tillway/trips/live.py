"""Streaming trip views. Only trips with a valid timestamp count, including late arrivals."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, row_number, window

from tillway.functions.keys import hash_bucket
from tillway.functions.times import MINUTE, seconds_between, utc_date
from tillway.operators.aggregates import make_totals_combiner, aggregate_by_dimension
from tillway.operators.alerts import evaluate_alert_rules
from tillway.operators.ranking import measure_sort_order, newest_row
from tillway.operators.timeseries import TimeRange, fill_gaps, aggregate_by_time_bucket
from tillway.streaming.ingest import GRACE_SECONDS
from tillway.streaming.views import (
    AppendView,
    ClosedWindowView,
    CombinedView,
    DistinctView,
    PartialAggregate,
    RecentView,
    RollupView,
    SummaryView,
    UpsertView,
)
from tillway.trips import alerts, charts, metrics
from tillway.trips.fares import find_overpriced_trips
from tillway.trips.metrics import timed_trips, total_fare, trip_count
from tillway.trips.schema import RECEIVED_TRIP

_LOCATION_BUCKETS = 8


def _rank_breakdowns(amounts: DataFrame) -> DataFrame:
    # A chart has one row per streaming state key, and each micro-batch re-emits the full state.
    rank_window = Window.partitionBy("breakdown").orderBy(
        *measure_sort_order("amount", "label")
    )
    return amounts.withColumn("rank_no", row_number().over(rank_window))


def _build_bucket_sum_partials(
    bucket_seconds: int, measure: Callable[[], Column]
) -> PartialAggregate:
    return PartialAggregate(
        lambda trips: aggregate_by_time_bucket(trips, bucket_seconds, measure()),
        make_totals_combiner("bucket_start"),
        time="bucket_start",
    )


def _build_time_series_view(
    bucket_seconds: int, measure: Callable[[], Column], *columns: str
) -> CombinedView:
    """Build a time series view that stores only non-empty buckets and fills gaps on read."""

    def fill_bucket_gaps(
        buckets: DataFrame, span: TimeRange | None = None
    ) -> DataFrame:
        return fill_gaps(buckets, bucket_seconds, span=span)

    return CombinedView(
        RECEIVED_TRIP,
        lambda trips: timed_trips(trips.select(*columns, "timestamp")),
        {"buckets": _build_bucket_sum_partials(bucket_seconds, measure)},
        fill_bucket_gaps,
        options=["span"],
    )


def _build_latest_partials(
    select_latest: Callable[[DataFrame], DataFrame],
) -> PartialAggregate:
    def select_without_row_no(trips: DataFrame) -> DataFrame:
        return select_latest(trips).drop("row_no")

    return PartialAggregate(select_without_row_no, select_without_row_no)


def _aggregate_location_hours(trips: DataFrame) -> DataFrame:
    hourly_metrics = alerts.hourly_alert_metrics(timed_trips(trips))
    return hourly_metrics.withColumn("trip_date", utc_date(col("bucket_start")))


def _explode_alerts(hours: DataFrame) -> DataFrame:
    hour_start = col("bucket_start").alias("hour_start")
    return hours.select("location", hour_start, inline("alerts")).drop(
        "alert_no", "threshold"
    )


def _compute_location_status(trips: DataFrame) -> DataFrame:
    latest_trip = newest_row(
        ["timestamp", "trip_id", "vehicle_type", "distance", "fare"]
    )
    status = aggregate_by_dimension(
        timed_trips(trips),
        "location",
        trip_count(),
        total_fare(),
        latest_trip["timestamp"].alias("last_time"),
        latest_trip["trip_id"].alias("last_trip_id"),
        latest_trip["fare"].alias("last_fare"),
    )
    return status.withColumn("bucket", hash_bucket("location", _LOCATION_BUCKETS))


def build_closed_window_view(
    window_seconds: int = metrics.TREND_SECONDS, grace_seconds: int = GRACE_SECONDS
) -> ClosedWindowView:
    """Build a view that emits each window's trip count and total fare once, after its grace period.

    Only trips that arrive within ``grace_seconds`` of their event time are counted. When read in
    arrival order, none of them can fall behind the watermark, so the result does not depend on
    micro-batch boundaries. Only open windows are kept in state.
    """

    def transform(trips: DataFrame) -> DataFrame:
        arrival_delay = seconds_between(col("timestamp"), col("arrived_at"))
        return (
            timed_trips(trips, keep_arrival=True)
            .filter(arrival_delay.between(0, grace_seconds))
            .withWatermark("timestamp", f"{grace_seconds} seconds")
            .groupBy(window("timestamp", f"{window_seconds} seconds"))
            .agg(trip_count(), total_fare())
            .select(
                col("window.start").alias("bucket_start"), "trip_count", "total_fare"
            )
        )

    return ClosedWindowView(RECEIVED_TRIP, transform)


def build_overpriced_view(models: DataFrame) -> AppendView:
    """Build a view of trips whose fares far exceed the given models' predictions."""
    return AppendView(
        RECEIVED_TRIP, lambda trips: find_overpriced_trips(timed_trips(trips), models)
    )


# Total trips, total fare, top location and peak hour.
KPIS = SummaryView(
    RECEIVED_TRIP,
    lambda trips: metrics.location_hour_totals(timed_trips(trips)),
    finish=lambda totals: metrics.compute_overview_from_totals(totals).select(
        metrics.KPI_COLUMNS
    ),
)

# Locations ranked by total fare and vehicle types ranked by trip count.
BREAKDOWNS = SummaryView(
    RECEIVED_TRIP,
    lambda trips: metrics.compute_breakdown_amounts(timed_trips(trips)),
    finish=_rank_breakdowns,
)

# Alerts evaluated over all trips since the stream started.
ALERTS = SummaryView(
    RECEIVED_TRIP,
    lambda trips: alerts.alert_metrics(timed_trips(trips)),
    finish=alerts.alerts_of_figures,
)

# Alerts per location and hour. Each stored row holds that hour's metrics and fired alerts.
LOCATION_HOUR_ALERTS = RollupView(
    RECEIVED_TRIP,
    _aggregate_location_hours,
    columns=["location", "fare", "timestamp"],
    keys=["location", "bucket_start"],
    partition="trip_date",
    rules={"trip_count": operator.add, "max_fare": greatest},
    derive=lambda hours: hours.withColumn(
        "alerts", evaluate_alert_rules(alerts.DEFAULT_RULES)
    ),
    present=_explode_alerts,
)

# Trip count per minute and total fare per 10 seconds.
TRAFFIC_PER_MINUTE = _build_time_series_view(MINUTE, trip_count)
MOBILITY_TREND = _build_time_series_view(metrics.TREND_SECONDS, total_fare, "fare")

# Running totals and the latest trip for each location.
LOCATION_STATUS = UpsertView(
    RECEIVED_TRIP,
    _compute_location_status,
    keys=["location"],
    partition="bucket",
    present=lambda status: status.drop("bucket"),
)

# The latest trips, used by the recent charts and the live table.
RECENT_TRIPS = RecentView(RECEIVED_TRIP, timed_trips, size=charts.CHART_POINTS)

# Every trip with an anomalous fare, including its arrival time.
FARE_ANOMALIES = AppendView(
    RECEIVED_TRIP,
    lambda trips: alerts.fare_anomalies(timed_trips(trips, keep_arrival=True)),
)

# Trips deduplicated on all columns, since producers reuse IDs after a restart.
DISTINCT_TRIPS = DistinctView(RECEIVED_TRIP, timed_trips)

# Partial aggregates for all dashboard panels. Reads return the recent breakdowns and anomalies.
DASHBOARD = CombinedView(
    RECEIVED_TRIP,
    timed_trips,
    {
        "totals": PartialAggregate(
            metrics.location_hour_totals,
            make_totals_combiner("location", "hour_of_day", max_fare=F.max),
        ),
        "minutes": _build_bucket_sum_partials(MINUTE, trip_count),
        "newest": _build_latest_partials(charts.recent_sample),
        "anomalies": _build_latest_partials(charts.latest_anomalies),
    },
    present=lambda newest, anomalies, **_: charts.build_recent_panels(
        newest, anomalies
    ),
)
