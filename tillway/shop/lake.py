"""Streaming ingestion, bulk loads and reads for the transaction lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillway.functions.times import iso_timestamp
from tillway.operators.cleaning import OnError, parse_timestamp
from tillway.plans.workspace import materialize
from tillway.shop.schema import LAKE_TRANSACTION_SCHEMA, TRANSACTION_MESSAGE_SCHEMA
from tillway.sources.readers import read_lake
from tillway.sources.writers import create_lake
from tillway.streaming.ingest import ingest_json
from tillway.streaming.sinks import Pace

LIVE_TRIGGER = Pace(interval="5 seconds", files_per_batch=1)


class InvalidTimestampError(ValueError):
    """Raised when a strict load finds invalid timestamps.

    ``offenders`` holds the result of ``find_invalid_timestamps``.
    """

    def __init__(self, invalid_df: DataFrame, example: str):
        super().__init__(
            f"load refused: it holds unreadable times, such as {example!r}"
        )
        self.offenders = invalid_df


def ingest_transactions(
    spark: SparkSession,
    landing_dir: str,
    lake: str,
    checkpoint_dir: str,
    trigger: Pace = LIVE_TRIGGER,
    on_bad_time: OnError = "null",
) -> StreamingQuery:
    """Start streaming landed JSON into the lake, with exactly-once delivery across restarts.

    By default, invalid timestamps become null so that one bad message cannot fail the stream.
    """
    return ingest_json(
        spark,
        TRANSACTION_MESSAGE_SCHEMA,
        landing_dir,
        lake,
        checkpoint_dir,
        trigger,
        on_bad_time,
    )


def find_invalid_timestamps(received: DataFrame) -> DataFrame:
    """Return each distinct invalid timestamp with its ``row_count`` and first arrival time."""
    raw_timestamp = col("timestamp")
    return (
        received.filter(
            raw_timestamp.isNotNull() & iso_timestamp(raw_timestamp).isNull()
        )
        .groupBy(raw_timestamp.alias("bad_timestamp"))
        .agg(
            count("*").alias("row_count"), F.min("arrived_at").alias("first_arrived_at")
        )
    )


def load_transactions(received: DataFrame, lake: str, strict: bool = False) -> None:
    """Bulk load received transactions into a new lake. Invalid timestamps become null.

    A ``strict`` load raises ``InvalidTimestampError`` instead, before anything is written.
    """
    if strict:
        invalid_df = materialize(find_invalid_timestamps(received))
        if (example := invalid_df.first()) is not None:
            raise InvalidTimestampError(invalid_df, example.bad_timestamp)
    create_lake(
        parse_timestamp(
            received.select(LAKE_TRANSACTION_SCHEMA.names), on_error="null"
        ),
        lake,
    )


def read_transactions(spark: SparkSession, lake: str) -> DataFrame:
    """Read a snapshot of the lake, skipping empty, corrupt and unrelated files."""
    return read_lake(spark, lake, LAKE_TRANSACTION_SCHEMA, skip_corrupt=True)
