"""Live views: materialized views maintained by streaming queries.

The view types differ in where they keep state. State that is keyed by a dimension or bounded by a
watermark stays in Spark's state store. State that grows over time and must accept arbitrarily late
data is kept in the output table, so executors hold no history.

Each view keeps its checkpoint and table in one directory, so the two cannot be mismatched.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillway.functions.times import DAY
from tillway.operators.cleaning import drop_exact_duplicates
from tillway.operators.merging import MergeRule
from tillway.operators.ranking import get_latest_rows_ascending
from tillway.operators.sets import find_new_rows
from tillway.operators.timeseries import (
    build_time_range_filter,
    collect_occupied_ranges,
)
from tillway.plans.execution import cached, run_concurrently, with_session_conf
from tillway.sources.appended import AppendOnlyTable
from tillway.sources.published import VersionedTable
from tillway.sources.readers import create_empty_df, read_lake
from tillway.sources.upsert import UpsertTable
from tillway.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Pace,
    write_batches,
    write_stream,
)

Transform = Callable[[DataFrame], DataFrame]

_MIN_STATE_PARTITIONS = 4
_MAX_STATE_PARTITIONS = 64


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _table(folder: str) -> str:
    return f"{folder}/table"


def _checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def _limit_state_partitions(stream: DataFrame) -> DataFrame:
    """Configure a stream to start with a small number of state partitions.

    Each partition writes a file per batch and the checkpoint fixes the count permanently, so state
    with a few thousand keys must not inherit a shuffle partition count tuned for large tables.
    """
    num_cores = stream.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(num_cores // 2, _MIN_STATE_PARTITIONS), _MAX_STATE_PARTITIONS
    )
    return with_session_conf(
        stream, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


@dataclass(frozen=True)
class LiveView(ABC):
    """A materialized view over a stream, maintained with exactly-once semantics across restarts.

    Attributes:
        feed: Schema of the input stream.
        transform: Transforms input rows into the rows that the view stores.
    """

    feed: StructType
    transform: Transform

    @abstractmethod
    def start(
        self, stream: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the query that maintains the view in ``folder``."""

    @abstractmethod
    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the current result, or the result for empty input before the first batch."""

    def catch_up(self, stream: DataFrame, folder: str) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream, folder).awaitTermination()
        return self.read(stream.sparkSession, folder)

    def _without_input(self, spark: SparkSession) -> DataFrame:
        return self.transform(create_empty_df(spark, self.feed))


@dataclass(frozen=True)
class AppendView(LiveView):
    """An append-only view of rows that are filtered or enriched independently."""

    def start(
        self, stream: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return write_stream(
            self.transform(stream), _table(folder), _checkpoint_path(folder), trigger
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return read_lake(spark, _table(folder), self._without_input(spark).schema)


@dataclass(frozen=True)
class ClosedWindowView(AppendView):
    """A windowed aggregation that appends each window once, when the watermark closes it."""

    def start(
        self, stream: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return super().start(_limit_state_partitions(stream), folder, trigger)


@dataclass(frozen=True)
class SummaryView(LiveView):
    """A streaming aggregation over dimensions, republished in full after each batch.

    Attributes:
        finish: Post-processes the aggregated rows after each batch with operations that streaming
            does not support, such as ranks, shares of a total and exact distinct counts.
    """

    finish: Transform

    def start(
        self, stream: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as totals_df:
                table = VersionedTable(totals_df.sparkSession, _table(folder))
                table.publish(self.finish(totals_df), batch_id)

        aggregated_stream = self.transform(_limit_state_partitions(stream))
        return write_batches(
            aggregated_stream,
            publish_batch,
            _checkpoint_path(folder),
            trigger,
            "complete",
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        published_df = VersionedTable(spark, _table(folder)).read()
        return (
            self.finish(self._without_input(spark))
            if published_df is None
            else published_df
        )


@dataclass(frozen=True)
class RecentView(LiveView):
    """The latest ``size`` rows by event time. The previous result is the view's only state."""

    size: int

    def start(
        self, stream: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        def publish_batch(rows: DataFrame, batch_id: int) -> None:
            table = VersionedTable(rows.sparkSession, _table(folder))
            if table.latest_version() == batch_id:
                return
            if (previous_df := table.read()) is not None:
                rows = rows.unionByName(previous_df.drop("row_no"))
            table.publish(get_latest_rows_ascending(rows, self.size), batch_id)

        return write_batches(
            self.transform(stream), publish_batch, _checkpoint_path(folder), trigger
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        published_df = VersionedTable(spark, _table(folder)).read()
        return (
            get_latest_rows_ascending(self._without_input(spark), self.size)
            if published_df is None
            else published_df
        )


@dataclass(frozen=True)
class UpsertView(LiveView):
    """A streaming aggregation with one row per key; each batch upserts the rows it changed.

    Attributes:
        keys, partition: See ``UpsertTable``.
        present: Transforms the stored rows into the result at read time.
    """

    keys: Sequence[str]
    partition: str
    present: Transform = _identity

    def start(
        self, stream: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            table = UpsertTable(
                updates_df.sparkSession, _table(folder), self.keys, self.partition
            )
            table.merge_batch(updates_df, batch_id)

        aggregated_stream = self.transform(_limit_state_partitions(stream))
        return write_batches(
            aggregated_stream, upsert_batch, _checkpoint_path(folder), trigger, "update"
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.present(
            read_lake(spark, _table(folder), self._without_input(spark).schema)
        )


@dataclass(frozen=True, kw_only=True)
class RollupView(UpsertView):
    """Totals by key and time, kept in the output table instead of the state store.

    ``transform`` aggregates each batch independently, and the result is merged into the stored
    totals. This handles arbitrarily late data without growing executor state. Each batch rewrites
    the affected partitions, so this suits low-cardinality keys that must be stored fully aggregated.

    Attributes:
        columns: Input columns required by ``transform``. They are selected up front because
            Spark cannot push column pruning through ``foreachBatch``.
        rules, derive: See ``UpsertTable``.
    """

    columns: Sequence[str]
    rules: Mapping[str, MergeRule]
    derive: Transform = _identity

    def start(
        self, stream: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        def merge_batch_totals(rows: DataFrame, batch_id: int) -> None:
            spark, path = rows.sparkSession, _table(folder)
            table = UpsertTable(
                spark, path, self.keys, self.partition, self.rules, self.derive
            )
            table.merge_batch(self.transform(rows), batch_id)

        return write_batches(
            stream.select(*self.columns),
            merge_batch_totals,
            _checkpoint_path(folder),
            trigger,
        )

    def _without_input(self, spark: SparkSession) -> DataFrame:
        return self.derive(super()._without_input(spark))


@dataclass(frozen=True)
class PartialAggregate:
    """Definition of a table of partial aggregates, computed independently for each batch.

    Attributes:
        of_batch: Computes the partial aggregate for one micro-batch.
        combine, time: See ``AppendOnlyTable``.
    """

    of_batch: Transform
    combine: Transform
    time: str | None = None


@dataclass(frozen=True)
class CombinedView(LiveView):
    """A merge-on-read view over tables of partial aggregates.

    Each batch appends its partial aggregates without looking up existing rows, so its cost scales
    with the keys it changes, however late the data is. All tables are read as of the same batch.
    Spark cannot push column pruning through ``foreachBatch``, so ``transform`` selects the columns.

    Attributes:
        present: Builds the result from the combined tables, passed as keyword arguments.
        options: Names of additional ``present`` arguments, such as ``city`` or a series' ``span``.
    """

    tables: Mapping[str, PartialAggregate]
    present: Callable[..., DataFrame]
    options: Sequence[str] = ()

    def start(
        self, stream: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        def append_to_table(name: str, rows: DataFrame, batch_id: int) -> None:
            partial_df = self.tables[name].of_batch(rows)
            self._stored(name, partial_df, folder).append(partial_df, batch_id)

        def append_to_all_tables(batch_df: DataFrame, batch_id: int) -> None:
            with (
                cached(batch_df) if len(self.tables) > 1 else nullcontext(batch_df)
            ) as rows:
                tasks = (
                    partial(append_to_table, name, rows, batch_id)
                    for name in self.tables
                )
                run_concurrently(rows.sparkSession, *tasks)

        return write_batches(
            self.transform(stream),
            append_to_all_tables,
            _checkpoint_path(folder),
            trigger,
        )

    def snapshot(self, spark: SparkSession, folder: str) -> dict[str, DataFrame]:
        """Return the combined tables by name, as of the latest batch committed to all of them."""
        empty_df = self._without_input(spark)
        stored_tables = {
            n: self._stored(n, t.of_batch(empty_df), folder)
            for n, t in self.tables.items()
        }
        num_batches = min(table.batches() for table in stored_tables.values())
        return {
            name: table.combine(table.read(num_batches))
            for name, table in stored_tables.items()
        }

    def read(self, spark: SparkSession, folder: str, **options: object) -> DataFrame:
        return self.present(**self.snapshot(spark, folder), **options)

    def _stored(
        self, name: str, template_df: DataFrame, folder: str
    ) -> AppendOnlyTable:
        aggregate = self.tables[name]
        path = f"{_table(folder)}/{name}"
        return AppendOnlyTable(
            template_df.sparkSession,
            path,
            template_df.schema,
            aggregate.combine,
            aggregate.time,
        )


@dataclass(frozen=True)
class DistinctView(LiveView):
    """A view that deduplicates rows, no matter how late a duplicate arrives.

    Duplicates share the same ``timestamp``, which must not be null. Files are sorted by it, so each
    batch reads only the pages that overlap its time ranges before appending the new rows.
    """

    def start(
        self, stream: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        def append_new_rows(rows: DataFrame, batch_id: int) -> None:
            table = self._stored(rows, folder)
            if batch_id == 0:
                table.append(drop_exact_duplicates(rows), batch_id)
                return
            with cached(drop_exact_duplicates(rows)) as incoming_df:
                time_ranges = collect_occupied_ranges(incoming_df, "timestamp")
                existing_df = table.read(
                    batch_id,
                    days={range_start // DAY for range_start, _ in time_ranges},
                )
                overlapping_df = existing_df.filter(
                    build_time_range_filter("timestamp", time_ranges)
                )
                table.append(find_new_rows(incoming_df, overlapping_df), batch_id)

        return write_batches(
            self.transform(stream), append_new_rows, _checkpoint_path(folder), trigger
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        table = self._stored(self._without_input(spark), folder)
        return table.read(table.batches())

    def _stored(self, template_df: DataFrame, folder: str) -> AppendOnlyTable:
        spark = template_df.sparkSession
        return AppendOnlyTable(
            spark, _table(folder), template_df.schema, _identity, "timestamp"
        )
