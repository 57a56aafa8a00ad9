"""Sessionize transactions into shopper visits, which end when inactivity exceeds a given gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from tillway.functions.times import MINUTE, bucket_index, seconds_between
from tillway.operators.cleaning import parse_timestamp
from tillway.shop.metrics import revenue, transaction_count

SESSION_GAP_SECONDS = 30 * MINUTE


def shopper_visits(
    transactions: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each visit's ``user_id``, start and end time, ``transaction_count`` and ``revenue``.

    Rows without a ``user_id`` or a valid timestamp are dropped. A user's transactions in the same
    ``gap``-second bucket always belong to one visit, so they are pre-aggregated. This limits skew
    by reducing high-volume users to one row per bucket.
    """
    parsed_df = parse_timestamp(
        transactions.filter(isnotnull("user_id")), on_error="drop"
    )
    partial_visits = parsed_df.groupBy(
        "user_id", bucket_index(col("timestamp"), gap).alias("slot")
    ).agg(
        F.min("timestamp").alias("visit_start"),
        F.max("timestamp").alias("visit_end"),
        transaction_count(),
        revenue(),
    )
    return join_visits(partial_visits, gap)


def join_visits(visits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge each shopper's visits that overlap or are at most ``gap`` seconds apart."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    previous_max_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = seconds_between(previous_max_end, col("visit_start")) > gap
    return (
        visits.withColumn("opens", is_new_visit)
        .withColumn("visit_no", count_if("opens").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("visit_no")
    )
