"""Schemas for the shop feed."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)


def _build_transaction_schema(
    user_id_type: DataType, timestamp_type: DataType
) -> StructType:
    return (
        StructType()
        .add("user_id", user_id_type)
        .add("product", StringType())
        .add("price", DoubleType())
        .add("city", StringType())
        .add("timestamp", timestamp_type)
    )


# Raw JSON message in the landing directory.
TRANSACTION_MESSAGE_SCHEMA = _build_transaction_schema(IntegerType(), StringType())

# Received transaction: ``timestamp`` is still a string, and ``arrived_at`` is the arrival time.
RECEIVED_TRANSACTION_SCHEMA = _build_transaction_schema(LongType(), StringType()).add(
    "arrived_at", TimestampType()
)

# Output schema of streaming ingestion.
INGESTED_TRANSACTION_SCHEMA = _build_transaction_schema(IntegerType(), TimestampType())

# Lake read schema. ``user_id`` is widened to long to read both streamed and bulk-loaded files.
LAKE_TRANSACTION_SCHEMA = _build_transaction_schema(LongType(), TimestampType())
