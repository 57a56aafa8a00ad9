"""Schemas for the trip feed."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)


def _build_trip_schema(timestamp_type: DataType) -> StructType:
    return (
        StructType()
        .add("trip_id", StringType())
        .add("vehicle_type", StringType())
        .add("location", StringType())
        .add("distance", DoubleType())
        .add("fare", IntegerType())
        .add("timestamp", timestamp_type)
    )


# A JSON trip message in the landing zone.
TRIP_MESSAGE = _build_trip_schema(StringType())

# A raw message with an unparsed body.
RAW_MESSAGE = (
    StructType()
    .add("message_id", LongType())
    .add("arrived_at", TimestampType())
    .add("body", StringType())
)

# A received trip: ``timestamp`` is still a string, and ``arrived_at`` is the arrival time.
RECEIVED_TRIP = _build_trip_schema(StringType()).add("arrived_at", TimestampType())

# A trip as stored in the lake.
LAKE_TRIP = _build_trip_schema(TimestampType())
