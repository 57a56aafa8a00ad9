"""Fare quantiles, thresholds and regression models. Trips must come from ``metrics.timed_trips``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    isnotnull,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillway.functions.measures import sum_or_zero
from tillway.operators.aggregates import aggregate_by_dimension
from tillway.operators.statistics import approx_quantiles, sigma_clip
from tillway.plans.sizing import broadcast_if_small
from tillway.plans.workspace import materialize
from tillway.sources.readers import read_table
from tillway.sources.writers import overwrite_and_read_table
from tillway.trips.metrics import trip_count

# Minimum trips per vehicle type required to fit a threshold or model.
MIN_TRIPS = 30
# A fare more than this many standard deviations above the expected fare is anomalous.
DEFAULT_SIGMAS = 3

_QUANTILES = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}
_MODEL_TABLE = "fare_models"
_ROUNDING_TOLERANCE = 1e-13


def estimate_fare_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute ``fare_count`` and the approximate p50, p90 and p99 fares per location."""
    quantiles = approx_quantiles(trips, "location", "fare", _QUANTILES, rank_error)
    return quantiles.withColumnRenamed("value_count", "fare_count")


def compute_fare_thresholds(
    trips: DataFrame, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Compute an anomaly ``threshold`` per vehicle type by sigma clipping its positive fares.

    Scans the trips once. Every clipping iteration runs on the counts per distinct fare.
    """
    valid_trips = trips.filter(isnotnull("vehicle_type") & (col("fare") > 0))
    histogram = materialize(
        valid_trips.groupBy("vehicle_type", "fare").agg(trip_count())
    )
    thresholds = sigma_clip(
        histogram, "vehicle_type", "fare", "trip_count", sigmas
    ).select(
        "vehicle_type",
        col("passes").alias("rounds"),
        "kept_count",
        col("mean").alias("mean_fare"),
        (col("mean") + sigmas * col("deviation")).alias("threshold"),
    )
    count_above_threshold = when(col("fare") > col("threshold"), col("trip_count"))
    return (
        histogram.join(broadcast_if_small(thresholds), "vehicle_type")
        .groupBy(thresholds.columns)
        .agg(
            F.sum("trip_count").alias("fare_count"),
            sum_or_zero(count_above_threshold).alias("anomalies"),
        )
        .filter(col("fare_count") >= MIN_TRIPS)
        .select("vehicle_type", "fare_count", *thresholds.columns[1:], "anomalies")
    )


def _filter_valid_trips(trips: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    distance = col("distance")
    return trips.filter((col("fare") > 0) & (distance > 0) & (distance < float("inf")))


def fit_fare_models(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fare on distance per vehicle type, with its ``rmse``."""
    fare = col("fare").cast("double")
    distance = col("distance")
    covariance = covar_pop(fare, distance)
    slope = try_divide(covariance, var_pop(distance))
    residual_variance = var_pop(fare) - slope * covariance
    is_exact_fit = residual_variance <= _ROUNDING_TOLERANCE * var_pop(fare)
    models = aggregate_by_dimension(
        _filter_valid_trips(trips),
        "vehicle_type",
        trip_count(),
        (avg(fare) - slope * avg(distance)).alias("base_fare"),
        slope.alias("fare_per_km"),
        when(is_exact_fit, 0.0).otherwise(sqrt(residual_variance)).alias("rmse"),
        (F.min(distance) < F.max(distance)).alias("has_slope"),
    )
    return models.filter((col("trip_count") >= MIN_TRIPS) & col("has_slope")).drop(
        "has_slope"
    )


def store_fare_models(trips: DataFrame, model_dir: str) -> DataFrame:
    """Fit the fare models, overwrite their table in ``model_dir``, and read it back."""
    return overwrite_and_read_table(
        fit_fare_models(trips), f"{model_dir}/{_MODEL_TABLE}"
    )


def read_fare_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the fare models stored in ``model_dir``."""
    return read_table(spark, f"{model_dir}/{_MODEL_TABLE}")


def find_overpriced_trips(
    trips: DataFrame, models: DataFrame, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Return batch or streaming trips priced more than ``sigmas`` RMSEs above ``expected_fare``.

    ``score`` is the residual divided by the RMSE. Models with an RMSE below one currency unit
    flag no trips, because their error is too small to give a meaningful score.
    """
    expected = col("base_fare") + col("fare_per_km") * col("distance")
    residual = col("fare") - expected
    rmse = col("rmse")
    return (
        _filter_valid_trips(trips)
        .join(broadcast_if_small(models.filter(rmse >= 1)), "vehicle_type")
        .filter(residual > sigmas * rmse)
        .select(
            *trips.columns,
            expected.alias("expected_fare"),
            (residual / rmse).alias("score"),
        )
    )
