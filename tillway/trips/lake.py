"""Ingestion, reads and compaction for the trip data lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillway.functions.times import iso_timestamp, utc_date
from tillway.operators.cleaning import OnError, parse_timestamp
from tillway.plans.execution import with_session_conf
from tillway.sources import filesystem
from tillway.sources.published import VersionedTable
from tillway.sources.readers import ROW_LOCATION_SCHEMA, read_lake
from tillway.sources.writers import (
    TIMESTAMP_STATS_CONF,
    create_lake,
    replace_partitions,
    write_table,
)
from tillway.streaming.ingest import ingest_json
from tillway.streaming.sinks import ZERO_INTERVAL_TRIGGER, Pace
from tillway.trips.metrics import timed_trips, total_fare
from tillway.trips.schema import LAKE_TRIP, TRIP_MESSAGE

_COMPACTION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Target shuffle size per compacted file, which yields a few hundred megabytes of Parquet.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
}


def ingest_trips(
    spark: SparkSession,
    landing: str,
    lake: str,
    checkpoint: str,
    trigger: Pace = ZERO_INTERVAL_TRIGGER,
    on_invalid_timestamp: OnError = "null",
) -> StreamingQuery:
    """Start streaming JSON from the landing zone into the lake, exactly once across restarts.

    Unparseable timestamps become null by default, so one bad message cannot stop the stream.
    """
    return ingest_json(
        spark, TRIP_MESSAGE, landing, lake, checkpoint, trigger, on_invalid_timestamp
    )


def load_trips(received: DataFrame, lake: str) -> None:
    """Load received trips into a new lake. Unparseable timestamps become null."""
    create_lake(
        parse_timestamp(received.select(LAKE_TRIP.names), on_error="null"), lake
    )


def get_repairs_table(spark: SparkSession, lake: str) -> VersionedTable:
    """Return the table of trip inserts and deletes recorded by reconciliation for a lake."""
    return VersionedTable(spark, f"{lake}/_repairs")


def read_trip_files(
    spark: SparkSession, lake: str, schema: StructType = LAKE_TRIP
) -> DataFrame:
    """Read a snapshot of all committed rows, with the lake's repairs applied.

    Files may have missing or reordered columns.
    """
    repairs = get_repairs_table(spark, lake).read()
    if repairs is None:
        return read_lake(spark, lake, schema)
    position_deletes = repairs.filter("copies < 0").select(ROW_LOCATION_SCHEMA.names)
    stored_rows = read_lake(spark, lake, schema, with_place=True)
    active_rows = stored_rows.join(
        position_deletes, ROW_LOCATION_SCHEMA.names, "left_anti"
    ).select(schema.names)
    return active_rows.unionByName(repairs.filter("copies > 0").select(schema.names))


def read_trips(spark: SparkSession, lake: str) -> DataFrame:
    """Read a snapshot of the lake's trips with valid timestamps, as input for the metrics."""
    return timed_trips(read_trip_files(spark, lake))


def compact_trips(
    spark: SparkSession, lake: str, output: str, since: date | None = None
) -> DataFrame:
    """Compact the lake's small files into a table with a few large files per ``trip_date``.

    Overwrites ``output/trips_by_date``, so reruns are idempotent; the lake is not modified. With
    ``since``, earlier dates are neither read nor overwritten. Returns ``row_count``,
    ``total_fare`` and ``file_count`` for each stored partition.
    """
    target = f"{output}/trips_by_date"
    if filesystem.overlap(spark, lake, target):
        raise ValueError(
            f"the compacted table {target} must not overlap the lake {lake}"
        )
    # Fail fast on a missing lake, to avoid overwriting the target with an empty table.
    spark.read.schema(LAKE_TRIP).parquet(lake)
    trips = with_session_conf(
        read_trip_files(spark, lake), _COMPACTION_CONF | TIMESTAMP_STATS_CONF
    )
    event_time = col("timestamp")
    trips_with_date = trips.withColumn("trip_date", utc_date(event_time))
    if since is None:
        write_table(trips_with_date, target, ["trip_date"])
    else:
        should_compact = event_time.isNull() | (
            event_time >= iso_timestamp(lit(since.isoformat()))
        )
        replace_partitions(
            trips_with_date.filter(should_compact), target, ["trip_date"]
        )

    compacted = spark.read.schema(trips_with_date.schema).parquet(target)
    return compacted.groupBy("trip_date").agg(
        count("*").alias("row_count"),
        total_fare(),
        count_if(col("_metadata.row_index") == 0).cast("int").alias("file_count"),
    )
