"""Trip samples and aggregates for charts. Trips must come from ``metrics.timed_trips``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from tillway.operators.ranking import (
    measure_sort_order,
    get_latest_rows_ascending,
    top_k_per_group,
)
from tillway.operators.sampling import uniform_sample
from tillway.operators.sets import union_all
from tillway.plans.workspace import materialize_with_metrics
from tillway.trips.alerts import fare_anomalies
from tillway.trips.metrics import (
    compute_breakdown_amounts,
    max_fare,
    total_fare,
    trip_count,
)

CHART_POINTS = 1000
LATEST_TRIPS = 50
LATEST_ANOMALIES = 10


def recent_sample(trips: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """Return the latest n trips, numbered in ascending event-time order."""
    return get_latest_rows_ascending(trips, n)


def latest_trips(trips: DataFrame, n: int = LATEST_TRIPS) -> DataFrame:
    """Return the latest n trips with all columns, for the live table."""
    return recent_sample(trips, n)


def latest_anomalies(trips: DataFrame, n: int = LATEST_ANOMALIES) -> DataFrame:
    """Return the latest n trips with an anomalous fare from the full history."""
    return recent_sample(fare_anomalies(trips), n)


def recent_fare_series(trips: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """Return the fares of the latest n trips in chronological order."""
    return recent_sample(trips, n).select("row_no", "timestamp", "trip_id", "fare")


def recent_breakdowns(trips: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """Rank locations by total fare and vehicle types by trip count over the latest n trips."""
    amounts = compute_breakdown_amounts(recent_sample(trips, n))
    # n trips have at most n labels per breakdown, so the top n includes every label.
    ranked = top_k_per_group(
        amounts, "breakdown", measure_sort_order("amount", "label"), n
    )
    return ranked.select(*amounts.columns, "rank_no")


def build_recent_panels(recent_trips: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Union the breakdowns of ``recent_trips`` with the latest ``anomalies``."""
    breakdown_rows = recent_breakdowns(recent_trips).select(
        col("breakdown").alias("section"),
        col("rank_no").alias("row_no"),
        "label",
        "amount",
    )
    anomaly_rows = latest_anomalies(anomalies).withColumnsRenamed(
        {"trip_id": "label", "fare": "amount"}
    )
    return union_all(breakdown_rows, anomaly_rows.withColumn("section", lit("anomaly")))


def sample_trips(trips: DataFrame, n: int = CHART_POINTS, seed: int = 0) -> DataFrame:
    """Return a reproducible uniform sample of n trips from the full history."""
    return uniform_sample(trips, n, seed)


def downsample_fares(trips: DataFrame, points: int = CHART_POINTS) -> DataFrame:
    """Downsample the full fare history to at most ``points`` equal-width time slices.

    Each slice includes its min and max fare as well as the mean, to preserve spikes. Slices are
    built from per-second aggregates, which avoids an extra scan to find the time range.
    """
    per_second_totals, time_bounds = materialize_with_metrics(
        trips.filter(isnotnull("fare"))
        .groupBy(unix_seconds("timestamp").alias("second"))
        .agg(trip_count(), total_fare(), F.min("fare").alias("min_fare"), max_fare()),
        F.min("second"),
        F.max("second"),
    )
    start, end = (bound or 0 for bound in time_bounds)
    slice_no = call_function(
        "div", (col("second") - start) * points, lit(end - start + 1)
    )
    return per_second_totals.groupBy(slice_no.cast("int").alias("slice_no")).agg(
        timestamp_seconds(F.min("second")).alias("first_time"),
        timestamp_seconds(F.max("second")).alias("last_time"),
        F.sum("trip_count").alias("trip_count"),
        F.min("min_fare").alias("min_fare"),
        F.max("max_fare").alias("max_fare"),
        (F.sum("total_fare") / F.sum("trip_count")).alias("mean_fare"),
    )
