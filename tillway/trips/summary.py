"""A summary table of trips by date and location, updated incrementally with each load."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillway.functions.keys import row_hash
from tillway.functions.times import utc_date
from tillway.operators.merging import change_kind, keep_stored, with_load_ids
from tillway.plans.workspace import materialize_with_metrics
from tillway.sources.readers import read_lake
from tillway.sources.upsert import UpsertTable
from tillway.trips.metrics import anomaly_count, timed_trips, total_fare, trip_count
from tillway.trips.schema import LAKE_TRIP

_KEY_COLUMNS = ["trip_date", "location"]
_SUM_COLUMNS = ["trip_count", "total_fare", "anomalies"]


def compute_daily_summary(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``trip_count``, ``total_fare`` and ``anomalies`` by UTC date and nullable location."""
    trip_date = utc_date(col("timestamp")).alias("trip_date")
    grouped_trips = timed_trips(trips).groupBy(trip_date, "location")
    return grouped_trips.agg(trip_count(), total_fare(), anomaly_count(), *extra_aggs)


def merge_into_daily_summary(trips: DataFrame, path: str, load_id: str) -> DataFrame:
    """Upsert the totals of new trips into the summary, rewriting only the affected date partitions.

    Replaying a load is a no-op, and reusing its ID for different trips is rejected.
    Returns the full summary with each row's ``change_kind`` for this load.
    """
    spark = trips.sparkSession
    # Sum the row hashes because duplicate trips would cancel each other out under XOR.
    trip_hash = row_hash(name for name in LAKE_TRIP.names if name in trips.columns)
    daily_totals, [total_trips, checksum] = materialize_with_metrics(
        compute_daily_summary(
            trips, F.sum(trip_hash.cast("decimal(28, 0)")).alias("checksum")
        ),
        F.sum("trip_count"),
        F.sum("checksum"),
    )
    changes = with_load_ids(daily_totals.drop("checksum"), load_id)
    merge_rules = {
        **dict.fromkeys(_SUM_COLUMNS, operator.add),
        "first_load": keep_stored,
    }
    table = UpsertTable(spark, path, _KEY_COLUMNS, "trip_date", merge_rules)
    table.claim(load_id, f"{total_trips}-trips-{checksum}")
    table.merge_load(changes, load_id)
    return read_lake(spark, path, changes.schema).select(
        *_KEY_COLUMNS, *_SUM_COLUMNS, change_kind(load_id)
    )
