"""Reconcile the trip lake with the landing zone and repair discrepancies.

The lake's files are owned by the ingestion stream and are never modified. Repairs are stored in a
small sidecar table of row inserts and deletes, which every job applies through ``read_trip_files``.
The table is published atomically, so an interrupted run leaves the lake unchanged or fully repaired.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from tillway.functions.keys import null_safe_join_condition
from tillway.functions.measures import sum_or_zero
from tillway.functions.times import utc_date
from tillway.operators.cleaning import parse_timestamp
from tillway.operators.sets import explode_range, union_all
from tillway.plans.sizing import broadcast_if_small
from tillway.plans.workspace import materialize, materialize_with_metrics
from tillway.sources.readers import read_json_lines, read_lake
from tillway.trips.lake import read_trip_files, get_repairs_table
from tillway.trips.schema import LAKE_TRIP, TRIP_MESSAGE

_METRIC_COLUMNS = [
    "rows_before",
    "missing_rows",
    "surplus_rows",
    "rows_after",
    "total_fare",
]


def reconcile_trips(spark: SparkSession, landing: str, lake: str) -> DataFrame:
    """Repair the lake so each trip's row count matches the landing zone, comparing all columns.

    Returns the before, missing, surplus and after row counts and the final ``total_fare`` per
    ``trip_date``. A lake with no discrepancies is left unchanged. Run after ingestion has caught
    up: a trip inserted here and later written by the stream is double-counted until the next run.
    """
    landing_df = parse_timestamp(
        read_json_lines(spark, landing, TRIP_MESSAGE), on_error="null"
    )
    lake_df = read_lake(spark, lake, LAKE_TRIP, with_place=True)
    repairs_table = get_repairs_table(spark, lake)
    inputs = [
        landing_df.withColumn("landed", lit(1)),
        lake_df.withColumn("filed", lit(1)),
    ]
    prior_repairs = repairs_table.read()
    inputs.append(
        lake_df.limit(0).withColumn("copies", lit(0))
        if prior_repairs is None
        else prior_repairs
    )
    count_exprs = (
        sum_or_zero(name).alias(name) for name in ("landed", "filed", "copies")
    )
    row_counts = union_all(*inputs).groupBy(*LAKE_TRIP.names).agg(*count_exprs)

    # Null out the trip columns of consistent rows so they aggregate to one row per date.
    is_consistent = (col("landed") == col("filed")) & (col("copies") == 0)
    masked_columns = [
        when(~is_consistent, col(name)).alias(name) for name in LAKE_TRIP.names
    ]
    count_diff = col("landed") - col("held")
    comparison_df, [mismatch_count] = materialize_with_metrics(
        row_counts.groupBy(
            _trip_date(), is_consistent.alias("is_sound"), *masked_columns
        ).agg(
            F.sum("landed").alias("landed"),
            F.sum("filed").alias("filed"),
            F.sum(col("filed") + col("copies")).alias("held"),
        ),
        count_if(count_diff != 0),
    )
    if mismatch_count:
        version = repairs_table.latest_version()
        repairs_table.publish(
            _build_repairs(comparison_df, lake_df),
            0 if version is None else version + 1,
        )

    before_df = comparison_df.select(
        "trip_date",
        col("held").alias("rows_before"),
        greatest(count_diff, lit(0)).alias("missing_rows"),
        greatest(-count_diff, lit(0)).alias("surplus_rows"),
    )
    after_df = read_trip_files(spark, lake).select(
        _trip_date(), lit(1).alias("rows_after"), col("fare").alias("total_fare")
    )
    metric_exprs = (sum_or_zero(name).alias(name) for name in _METRIC_COLUMNS)
    return materialize(
        union_all(before_df, after_df).groupBy("trip_date").agg(*metric_exprs)
    )


def _trip_date() -> Column:
    return utc_date(col("timestamp")).alias("trip_date")


def _build_repairs(comparison_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Build the inserts (``copies`` = 1) and deletes (-1) that match the lake to the landing zone.

    A trip with surplus copies has all of them deleted and the expected number reinserted.
    Deleting only a subset would require processing every copy in a single task.
    """
    has_surplus = col("filed") > col("landed")
    insert_count = col("landed") - when(has_surplus, 0).otherwise(col("filed"))
    inserts = explode_range(comparison_df, lit(1), insert_count, "copy_no").select(
        LAKE_TRIP.names
    )
    surplus_df = broadcast_if_small(
        comparison_df.filter(has_surplus).select(LAKE_TRIP.names)
    )
    join_condition = null_safe_join_condition("filed", "surplus", LAKE_TRIP.names)
    deletes = lake_df.alias("filed").join(
        surplus_df.alias("surplus"), join_condition, "left_semi"
    )
    return union_all(
        inserts.withColumn("copies", lit(1)), deletes.withColumn("copies", lit(-1))
    )
