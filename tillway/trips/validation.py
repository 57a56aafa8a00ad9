"""Validate incoming trip messages, routing valid ones to the lake and the rest to quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillway.operators.cleaning import count_duplicates, parse_timestamp
from tillway.plans.execution import cached
from tillway.sources.messages import parse_and_validate_messages, is_blank
from tillway.sources.readers import read_lake
from tillway.sources.writers import write_table
from tillway.streaming.sinks import AVAILABLE_NOW_TRIGGER, Pace, write_batches
from tillway.trips.schema import RAW_MESSAGE, TRIP_MESSAGE

ACCEPTED = "accepted"

_OUTCOME_SCHEMA = StructType([RAW_MESSAGE["message_id"]]).add("status", "string")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's ``body`` into typed trip fields and add a validation ``status``.

    The status is the first match among 'blank', 'broken_json', 'unfit_number', 'bad_time' and
    'accepted'. String fields accept any JSON value, so only numeric fields can fail type checks.
    """
    trips = parse_timestamp(
        parse_and_validate_messages(messages, TRIP_MESSAGE), on_error="null"
    )
    status = (
        when(is_blank(col("body")), "blank")
        .when(~col("is_object"), "broken_json")
        .when(col("has_unfit_field"), "unfit_number")
        .when(isnull("timestamp"), "bad_time")
        .otherwise(ACCEPTED)
    )
    return trips.withColumn("status", status).drop("is_object", "has_unfit_field")


def validate_trips(
    messages: DataFrame,
    lake: str,
    quarantine: str,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a streaming query that routes raw messages to the trip lake or quarantine.

    Input columns other than ``body`` pass through to both sinks, so rows can be traced to their
    messages. Each micro-batch is parsed once and written to its own partition in each sink.
    A replay overwrites those partitions, so every message appears exactly once in exactly one sink.
    """
    is_accepted = col("status") == ACCEPTED

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            accepted_df = cached_df.filter(is_accepted).drop("body", "status")
            rejected_df = cached_df.filter(~is_accepted).select(
                *messages.columns, "status"
            )
            write_table(accepted_df, f"{lake}/batch_id={batch_id}")
            write_table(rejected_df, f"{quarantine}/batch_id={batch_id}")

    # Only quarantined rows need the body, so null it out for accepted rows to avoid caching it.
    classified_df = classify_messages(messages).withColumn(
        "body", when(~is_accepted, col("body"))
    )
    return write_batches(classified_df, route_batch, checkpoint, trigger)


def read_message_outcomes(spark: SparkSession, lake: str, quarantine: str) -> DataFrame:
    """Return the ``status`` of every ``message_id`` in the lake or quarantine."""
    accepted_df = read_lake(spark, lake, _OUTCOME_SCHEMA).withColumn(
        "status", lit(ACCEPTED)
    )
    return accepted_df.unionByName(read_lake(spark, quarantine, _OUTCOME_SCHEMA))


def find_id_collisions(received_trips: DataFrame) -> DataFrame:
    """Return trip IDs that appear in multiple rows, with their number of distinct ``versions``.

    ``kind`` is 'repeated' for a resent message, 'reused' for an ID that a restarted producer
    assigned to a different trip, or 'both'.
    """
    versions = count_duplicates(
        received_trips.filter(isnotnull("trip_id")).select(TRIP_MESSAGE.names)
    )
    id_counts = versions.groupBy("trip_id").agg(
        F.sum("copies").alias("row_count"), count("*").alias("versions")
    )
    collision_type = (
        when(col("versions") == 1, "repeated")
        .when(col("versions") == col("row_count"), "reused")
        .otherwise("both")
    )
    return id_counts.filter(col("row_count") > 1).withColumn("kind", collision_type)
