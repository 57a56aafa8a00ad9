"""One-week forecast of hourly trips per location, backtested on the last week of data.

The forecast is a location's expected trip count for the hour of day, multiplied by a global
weekday factor. Outliers are capped before training so that one-off spikes are not predicted for
every day, and low-volume locations are smoothed toward the global hourly profile.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_element_at,
)

from tillway.functions.times import HOUR, bucket_index
from tillway.plans.workspace import materialize, materialize_with_metrics

MIN_TRAINING_TRIPS = 20

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
_HOURS_PER_WEEK = _HOURS_PER_DAY * _DAYS_PER_WEEK
# Smoothing pseudocount: the global prior has the weight of this many observed trips.
_PRIOR_TRIPS = 10


def forecast_demand(trips: DataFrame) -> DataFrame:
    """Return ``actual_trips``, ``baseline_trips`` and ``predicted_trips`` per location and test hour.

    The test week is the seven UTC dates ending on the latest trip's date; only earlier hours are
    used for training. The baseline is the location's mean trip count per training hour. Expects
    the output of ``metrics.timed_trips`` and scans it once.
    """
    hour = col("hour")
    grouped = trips.groupBy(
        "location", bucket_index(col("timestamp"), HOUR).alias("hour")
    )
    counts = grouped.agg(F.count("*").alias("trips"))
    hourly_counts, hour_bounds = materialize_with_metrics(
        counts, F.min(hour), F.max(hour)
    )
    min_hour, max_hour = (bound or 0 for bound in hour_bounds)
    training_days = range(
        min_hour // _HOURS_PER_DAY, max_hour // _HOURS_PER_DAY + 1 - _DAYS_PER_WEEK
    )
    is_training = hour < training_days.stop * _HOURS_PER_DAY

    forecast = forecast_week(
        hourly_counts.filter(isnotnull("location") & is_training), training_days
    )
    return forecast.join(
        hourly_counts.filter(~is_training), ["location", "hour"], "left"
    ).select(
        "location",
        timestamp_seconds(hour * HOUR).alias("hour_start"),
        coalesce("trips", lit(0)).alias("actual_trips"),
        "baseline_trips",
        "predicted_trips",
    )


def forecast_week(training_counts: DataFrame, training_days: range) -> DataFrame:
    """Forecast the week after the training days, from ``trips`` per ``location`` and ``hour``.

    Hours and days are indexed from the Unix epoch.
    """
    num_days = max(len(training_days), 1)
    capped_counts = materialize(_cap_outliers(training_counts, num_days))
    hour_shares, weekday_factors = _compute_global_seasonality(
        capped_counts, training_days
    )

    start = lit(training_days.stop * _HOURS_PER_DAY).cast("long")
    forecast_hours = explode(sequence(start, start + (_HOURS_PER_WEEK - 1)))
    hour_of_day = pmod("hour", lit(_HOURS_PER_DAY))
    weekday = floor(pmod("hour", lit(_HOURS_PER_WEEK)) / _HOURS_PER_DAY)

    expected = col("calm_trips") * lit(hour_shares)[hour_of_day]
    observed = coalesce(try_element_at("per_hour", hour_of_day), lit(0))
    smoothed_mean = (
        expected * (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS) / num_days
    )
    return (
        _build_location_profiles(capped_counts)
        .withColumn("hour", forecast_hours)
        .select(
            "location",
            "hour",
            (col("trips") / (num_days * _HOURS_PER_DAY)).alias("baseline_trips"),
            (smoothed_mean * lit(weekday_factors)[weekday]).alias("predicted_trips"),
        )
    )


def _cap_outliers(training_counts: DataFrame, num_days: int) -> DataFrame:
    """Add ``calm_trips``: trips capped well above that hour's mean, excluding its peak day."""
    with_hour_of_day = training_counts.withColumn(
        "hour_of_day", pmod("hour", lit(_HOURS_PER_DAY))
    )
    if num_days == 1:
        return with_hour_of_day.withColumn("calm_trips", col("trips"))
    hour_window = Window.partitionBy("location", "hour_of_day")
    trimmed_mean = (
        F.sum("trips").over(hour_window) - F.max("trips").over(hour_window)
    ) / (num_days - 1)
    cap = ceil(2 * trimmed_mean + 3 * sqrt(trimmed_mean) + 1)
    return with_hour_of_day.withColumn("calm_trips", least("trips", cap))


def _compute_global_seasonality(
    capped_counts: DataFrame, training_days: range
) -> tuple[list[float], list[float]]:
    """Compute each hour's share of daily trips and each weekday's factor across all locations."""
    week_counts = np.zeros(_HOURS_PER_WEEK)
    for hour, count in (
        capped_counts.groupBy(pmod("hour", lit(_HOURS_PER_WEEK)))
        .sum("calm_trips")
        .collect()
    ):
        week_counts[hour] = count
    week_counts = week_counts.reshape(_DAYS_PER_WEEK, _HOURS_PER_DAY)

    weekday_occurrences = np.bincount(
        np.array(training_days, int) % _DAYS_PER_WEEK, minlength=_DAYS_PER_WEEK
    )
    expected_if_uniform = (
        week_counts.sum() * weekday_occurrences / max(len(training_days), 1)
    )
    weekday_factors = (week_counts.sum(axis=1) + _PRIOR_TRIPS) / (
        expected_if_uniform + _PRIOR_TRIPS
    )
    return (
        week_counts.sum(axis=0) / max(week_counts.sum(), 1)
    ).tolist(), weekday_factors.tolist()


def _build_location_profiles(capped_counts: DataFrame) -> DataFrame:
    """Return totals and capped ``per_hour`` counts for each location with enough training trips."""
    totals = [F.sum("trips").alias("trips"), F.sum("calm_trips").alias("calm_trips")]
    # The first aggregation limits each location's map to at most 24 entries.
    per_hour = map_from_entries(collect_list(struct("hour_of_day", "calm_trips")))
    return (
        capped_counts.groupBy("location", "hour_of_day")
        .agg(*totals)
        .groupBy("location")
        .agg(*totals, per_hour.alias("per_hour"))
        .filter(col("trips") >= MIN_TRAINING_TRIPS)
    )
