"""Helpers for starting checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillway.plans.execution import session_setting, with_session_conf
from tillway.sources.writers import TIMESTAMP_STATS_CONF


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as ``"5 seconds"``. If unset, the query
            processes all available data and then stops.
        files_per_batch: Maximum files per micro-batch. If unset, a batch reads all new files.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW_TRIGGER = Pace()
ZERO_INTERVAL_TRIGGER = Pace(interval="0 seconds")


def _build_stream_writer(
    stream: DataFrame, checkpoint_path: str, trigger: Pace
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    if trigger.interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger.interval)


def write_stream(
    stream: DataFrame,
    path: str,
    checkpoint_path: str,
    trigger: Pace = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics across restarts."""
    writer = _build_stream_writer(
        with_session_conf(stream, TIMESTAMP_STATS_CONF), checkpoint_path, trigger
    )
    return writer.start(path, format="parquet", outputMode="append")


def write_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger: Pace = AVAILABLE_NOW_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its ID.

    The last batch is replayed after a crash, so ``batch_handler`` must be idempotent.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Batches run in the stream's own session, so these settings do not affect other queries.
        for key, value in TIMESTAMP_STATS_CONF.items():
            batch_df.sparkSession.conf.set(key, value)
        # Stateful streams disable adaptive query execution (AQE) to keep state partitioning fixed.
        # The batch is already planned at this point, so re-enable AQE for ``batch_handler``.
        with session_setting(
            batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
        ):
            batch_handler(batch_df, batch_id)

    writer = _build_stream_writer(stream, checkpoint_path, trigger).outputMode(
        output_mode
    )
    return writer.foreachBatch(process_batch_with_aqe).start()
