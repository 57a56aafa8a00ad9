"""Streaming ingestion of JSON files from a landing directory into a Parquet lake.

Producers must give every file a unique name and move it into the landing directory only once it
is fully written. A stream processes each file name once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillway.functions.times import MINUTE
from tillway.operators.cleaning import OnError, parse_timestamp
from tillway.sources.messages import parse_messages
from tillway.sources.readers import read_json_stream, read_line_stream
from tillway.streaming.sinks import Pace, write_stream

# A row is late if it arrives more than this many seconds after its event time.
GRACE_SECONDS = 10 * MINUTE


def read_landing(
    spark: SparkSession, landing_path: str, schema: StructType, trigger: Pace
) -> DataFrame:
    """Stream a landing directory's messages, with the file modification time as ``arrived_at``."""
    return parse_messages(
        read_raw_landing(spark, landing_path, trigger).drop("source_file"), schema
    )


def read_raw_landing(
    spark: SparkSession, landing_path: str, trigger: Pace
) -> DataFrame:
    """Stream a landing directory's raw lines as ``(source_file, arrived_at, body)``."""
    lines_df = read_line_stream(spark, landing_path, trigger.files_per_batch)
    return lines_df.select(
        col("_metadata.file_name").alias("source_file"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        "body",
    )


def ingest_json(
    spark: SparkSession,
    schema: StructType,
    landing_path: str,
    lake_path: str,
    checkpoint_path: str,
    trigger: Pace,
    on_invalid_timestamp: OnError,
) -> StreamingQuery:
    """Start a query that parses each message's ``timestamp`` and appends the message to a lake."""
    messages_df = read_json_stream(spark, landing_path, schema, trigger.files_per_batch)
    return write_stream(
        parse_timestamp(messages_df, on_error=on_invalid_timestamp),
        lake_path,
        checkpoint_path,
        trigger,
    )
