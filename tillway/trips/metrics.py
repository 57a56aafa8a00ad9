"""Trip metrics. Pass trips through ``timed_trips`` before calling the other functions.

Trips are not deduplicated. Null fares are ignored, and an empty fare sum is 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillway.functions.measures import top_label, sum_or_zero
from tillway.functions.times import MINUTE, utc_hour
from tillway.operators.aggregates import aggregate_by_dimension
from tillway.operators.cleaning import parse_timestamp
from tillway.operators.ranking import measure_sort_order, rank_by, top_k
from tillway.operators.timeseries import TimeRange, fill_gaps, aggregate_by_time_bucket

# Fares above this threshold are anomalous.
ANOMALY_FARE_THRESHOLD = 80_000
TREND_SECONDS = 10
NO_LOCATION = "-"

KPI_COLUMNS = ["total_trips", "total_fare", "top_location", "peak_hour"]


def timed_trips(trips: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Parse the timestamps of batch or streaming trips, dropping rows without a valid one.

    ``arrived_at`` is ingestion metadata, so it is dropped unless ``keep_arrival`` is set.
    """
    return parse_timestamp(
        trips if keep_arrival else trips.drop("arrived_at"), on_error="drop"
    )


def trip_count() -> Column:
    """Return the ``trip_count`` aggregate expression."""
    return count("*").alias("trip_count")


def total_fare() -> Column:
    """Return the ``total_fare`` aggregate expression."""
    return sum_or_zero("fare").alias("total_fare")


def max_fare() -> Column:
    """Return the ``max_fare`` aggregate expression."""
    return F.max("fare").alias("max_fare")


def anomaly_count(threshold: int = ANOMALY_FARE_THRESHOLD) -> Column:
    """Return the ``anomalies`` aggregate, which counts fares strictly above the threshold."""
    return count_if(col("fare") > threshold).alias("anomalies")


def _hour_of_day() -> Column:
    return utc_hour(col("timestamp")).alias("hour_of_day")


def overview_measures() -> list[Column]:
    """Return the aggregate expressions required by ``compute_overview_from_totals``."""
    return [trip_count(), total_fare(), max_fare(), anomaly_count()]


def location_hour_totals(trips: DataFrame) -> DataFrame:
    """Aggregate batch or streaming trips by location and hour of day for ``compute_overview``."""
    return trips.groupBy("location", _hour_of_day()).agg(*overview_measures())


def compute_overview_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the overview row from the output of ``location_hour_totals``."""
    subtotals = totals.groupingSets(
        [["location"], ["hour_of_day"]], "location", "hour_of_day"
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("trip_count", "total_fare", "anomalies")
        ),
        F.max("max_fare").alias("max_fare"),
    )

    def sum_hourly_subtotals(name: str) -> Column:
        return sum_or_zero(when(isnotnull("hour_of_day"), col(name)))

    top_location = top_label(col("location"), col("total_fare"))
    return subtotals.agg(
        sum_hourly_subtotals("trip_count").alias("total_trips"),
        sum_hourly_subtotals("total_fare").alias("total_fare"),
        sum_hourly_subtotals("anomalies").alias("anomalies"),
        coalesce(top_location, lit(NO_LOCATION)).alias("top_location"),
        top_label(col("hour_of_day"), col("trip_count")).alias("peak_hour"),
        F.max("max_fare").alias("max_fare"),
    )


def compute_overview(trips: DataFrame) -> DataFrame:
    """Compute one row with the KPIs, the ``anomalies`` count and ``max_fare`` in a single scan."""
    return compute_overview_from_totals(location_hour_totals(trips))


def compute_trip_kpis(trips: DataFrame) -> DataFrame:
    """Return one row with ``total_trips``, ``total_fare``, ``top_location`` and ``peak_hour``."""
    return compute_overview(trips).select(KPI_COLUMNS)


def get_top_location(trips: DataFrame) -> DataFrame:
    """Return one row with the location that has the highest total fare, or '-' if there is none.

    Ties are broken by location in ascending order.
    """
    return compute_overview(trips).select("top_location")


def compute_peak_hour_profile(trips: DataFrame) -> DataFrame:
    """Count trips per UTC ``hour_of_day``; ``is_peak`` flags the busiest (earliest on a tie)."""
    hourly_counts = trips.groupBy(_hour_of_day()).agg(trip_count())
    ranked = top_k(hourly_counts, measure_sort_order("trip_count", "hour_of_day"), 24)
    return ranked.select(*hourly_counts.columns, (col("rank_no") == 1).alias("is_peak"))


def get_peak_hour(trips: DataFrame) -> DataFrame:
    """Return the busiest hour of day and its ``trip_count``, or no rows for empty input."""
    return compute_peak_hour_profile(trips).filter("is_peak").drop("is_peak")


def compute_fare_per_location(trips: DataFrame) -> DataFrame:
    """Rank locations by ``total_fare`` in descending order."""
    return rank_by(
        aggregate_by_dimension(trips, "location", total_fare()),
        "total_fare",
        "location",
    )


def compute_vehicle_distribution(trips: DataFrame) -> DataFrame:
    """Rank vehicle types by ``trip_count`` in descending order."""
    return rank_by(
        aggregate_by_dimension(trips, "vehicle_type", trip_count()),
        "trip_count",
        "vehicle_type",
    )


def compute_breakdown_amounts(trips: DataFrame) -> DataFrame:
    """Compute ``(breakdown, label, amount)`` for both bar charts in a single aggregation.

    Supports batch and streaming input.
    """

    def build_entry(breakdown: str, label_column: str, amount: Column) -> Column:
        return struct(
            lit(breakdown).alias("breakdown"),
            col(label_column).alias("label"),
            amount.alias("amount"),
        )

    entries = array(
        build_entry("fare_per_location", "location", col("fare")),
        build_entry("vehicle_distribution", "vehicle_type", lit(1)),
    )
    exploded = trips.select(inline(entries)).filter(isnotnull("label"))
    return exploded.groupBy("breakdown", "label").agg(
        sum_or_zero("amount").alias("amount")
    )


def compute_kpis_by_location(trips: DataFrame) -> DataFrame:
    """Compute the trip count, total fare, peak hour and most used vehicle type per location."""
    base_totals = (
        trips.filter(isnotnull("location"))
        .groupBy("location", _hour_of_day(), "vehicle_type")
        .agg(trip_count(), total_fare())
    )
    grouping_sets = [["location", "hour_of_day"], ["location", "vehicle_type"]]
    subtotals = base_totals.groupingSets(
        grouping_sets, "location", "hour_of_day", "vehicle_type"
    ).agg(F.sum("trip_count").alias("trips"), F.sum("total_fare").alias("fares"))

    is_hourly_subtotal = isnotnull("hour_of_day")
    return subtotals.groupBy("location").agg(
        F.sum(when(is_hourly_subtotal, col("trips"))).alias("total_trips"),
        F.sum(when(is_hourly_subtotal, col("fares"))).alias("total_fare"),
        top_label(col("hour_of_day"), col("trips")).alias("peak_hour"),
        F.max(when(is_hourly_subtotal, col("trips"))).alias("peak_hour_trips"),
        top_label(col("vehicle_type"), col("trips")).alias("top_vehicle_type"),
    )


def compute_traffic_per_window(
    trips: DataFrame, bucket_seconds: int = MINUTE, span: TimeRange | None = None
) -> DataFrame:
    """Compute a gap-filled ``trip_count`` time series over ``span`` or the full history."""
    return fill_gaps(
        aggregate_by_time_bucket(trips, bucket_seconds, trip_count()),
        bucket_seconds,
        span=span,
    )


def compute_mobility_trend(
    trips: DataFrame, bucket_seconds: int = TREND_SECONDS, span: TimeRange | None = None
) -> DataFrame:
    """Compute a gap-filled ``total_fare`` time series over ``span`` or the full history."""
    return fill_gaps(
        aggregate_by_time_bucket(trips, bucket_seconds, total_fare()),
        bucket_seconds,
        span=span,
    )
