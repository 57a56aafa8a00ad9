"""Fare anomalies, alert rules and congestion. Trips must come from ``metrics.timed_trips``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull

from tillway.functions.times import HOUR
from tillway.operators.alerts import AlertRule, evaluate_alert_rules
from tillway.operators.timeseries import (
    aggregate_by_time_bucket,
    aggregate_consecutive_buckets,
)
from tillway.trips.metrics import (
    ANOMALY_FARE_THRESHOLD,
    anomaly_count,
    max_fare,
    trip_count,
)

# An alert fires when the trip count or the maximum fare exceeds its threshold.
VOLUME_THRESHOLD = 50
FARE_THRESHOLD = 100_000


def volume_alert(threshold: int = VOLUME_THRESHOLD) -> AlertRule:
    """Build a rule that fires when the trip count exceeds ``threshold``."""
    return AlertRule("high_traffic_volume", "trip_count", threshold)


def fare_alert(threshold: int = FARE_THRESHOLD) -> AlertRule:
    """Build a rule that fires when any fare exceeds ``threshold``."""
    return AlertRule("high_fare", "max_fare", threshold)


DEFAULT_RULES = (volume_alert(), fare_alert())


def alert_metrics(trips: DataFrame) -> DataFrame:
    """Aggregate batch or streaming trips into a single row of alert metrics."""
    return trips.agg(trip_count(), max_fare())


def hourly_alert_metrics(trips: DataFrame) -> DataFrame:
    """Compute the alert metrics per location and hourly bucket."""
    trips_with_location = trips.filter(isnotnull("location"))
    return aggregate_by_time_bucket(
        trips_with_location, HOUR, trip_count(), max_fare(), keys=["location"]
    )


def alerts_of_figures(
    figures: DataFrame, rules: Sequence[AlertRule] = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the rules on the output of ``alert_metrics`` and return the active alerts."""
    return figures.select(inline(evaluate_alert_rules(rules)))


def active_alerts(
    trips: DataFrame, rules: Sequence[AlertRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row for each rule that fires over the full trip history."""
    return alerts_of_figures(alert_metrics(trips), rules)


def fare_anomalies(
    trips: DataFrame, threshold: int = ANOMALY_FARE_THRESHOLD
) -> DataFrame:
    """Filter batch or streaming trips to those with a fare strictly above the threshold."""
    return trips.filter(col("fare") > threshold)


def anomaly_rates(trips: DataFrame) -> DataFrame:
    """Compute the count and rate of fare anomalies per location and vehicle type."""
    return (
        trips.filter(isnotnull("location") & isnotnull("vehicle_type"))
        .groupBy("location", "vehicle_type")
        .agg(
            trip_count(),
            anomaly_count(),
            anomaly_count(FARE_THRESHOLD).alias("high_fares"),
            (anomaly_count() / trip_count()).alias("anomaly_rate"),
            max_fare(),
        )
    )


def congestion_episodes(
    trips: DataFrame, threshold: int = VOLUME_THRESHOLD
) -> DataFrame:
    """Find each location's runs of consecutive hourly buckets with over ``threshold`` trips."""
    episodes = aggregate_consecutive_buckets(
        hourly_alert_metrics(trips).filter(volume_alert(threshold).fires()),
        HOUR,
        "location",
        F.sum("trip_count").alias("trip_count"),
        F.max("trip_count").alias("peak_trips"),
    )
    return episodes.withColumnsRenamed(
        {"run_start": "episode_start", "run_end": "episode_end"}
    )
