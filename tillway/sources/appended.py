"""Append-only Parquet tables with incremental compaction, written by streaming micro-batches.

Each batch is written to its own directory. Every eight batches are compacted into one run, every
eight runs into a run at the next level, and so on, so a reader opens only a few dozen directories
regardless of the stream's age. The batch count alone determines which runs to read. Directories
are reused in rotation without overwriting data that readers need, so a refresh never sees a
partially written table.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillway.functions.times import DAY, bucket_index
from tillway.sources import filesystem
from tillway.sources.readers import create_empty_df
from tillway.sources.writers import SMALL_PAGE_OPTIONS

FAN_IN = 8
# Tables with a time column stop compacting at this level, where they are partitioned by day.
MERGES_UNTIL_SETTLED = 4

_MARKER_PREFIX = "_batches-"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of the rows appended by one stream's micro-batches.

    Attributes:
        combine: Reduces the rows of several batches to an equivalent, more compact form.
        time: Timestamp column to sort files by, if the table grows over time. Without one,
            compaction has no maximum level, so ``combine`` must keep the table small.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    time: str | None = None

    def batches(self) -> int:
        """Return the number of committed batches."""
        markers = filesystem.glob_names(
            self.spark, f"{self.path}/runs-0/*/{_MARKER_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_MARKER_PREFIX)) for name in markers), default=0
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the next batch. Retries are idempotent, even after a partial write."""
        num_batches, level = batch_id + 1, 1
        marker = f"{self._run(0, batch_id)}/{_MARKER_PREFIX}{num_batches}"
        if filesystem.exists(self.spark, marker):
            return
        self._write(df, 0, batch_id)
        while num_batches % FAN_IN**level == 0 and not self._settles(level - 1):
            run_id = num_batches // FAN_IN**level - 1
            input_paths = [
                self._run(level - 1, run_id * FAN_IN + n) for n in range(FAN_IN)
            ]
            self._write(self.combine(self._scan(input_paths)), level, run_id)
            level += 1
        filesystem.touch(self.spark, marker)

    def read(self, num_batches: int, days: Collection[int] | None = None) -> DataFrame:
        """Read the first ``num_batches`` batches without applying ``combine``.

        ``num_batches`` must be a recent batch count, because directories are reused. If ``days``
        (since the epoch) is given, fully compacted data for other days is pruned before listing.
        """
        paths, level = [], 0
        while num_batches and not self._settles(level):
            paths += [
                self._run(level, n)
                for n in range(num_batches - num_batches % FAN_IN, num_batches)
            ]
            num_batches, level = num_batches // FAN_IN, level + 1
        if num_batches:
            day_glob = "*" if days is None else "{" + ",".join(map(str, days)) + "}"
            pattern = f"{self.path}/settled/day={day_glob}/run=*"
            compacted_paths = filesystem.glob_paths(self.spark, pattern)
            paths += [
                path
                for path in compacted_paths
                if int(path.rpartition("=")[2]) < num_batches
            ]
        return self._scan(paths)

    def _settles(self, level: int) -> bool:
        return self.time is not None and level == MERGES_UNTIL_SETTLED

    def _run(self, level: int, run_id: int) -> str:
        return f"{self.path}/runs-{level}/slot-{run_id % (2 * FAN_IN)}"

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, level: int, run_id: int) -> None:
        if self._settles(level):
            with_day_df = df.withColumn("day", bucket_index(col(self.time), DAY))
            partitioned_df = with_day_df.hint("rebalance", "day").withColumn(
                "run", lit(run_id)
            )
            writer = partitioned_df.sortWithinPartitions("day", "run", self.time).write
            writer = writer.partitionBy("day", "run").option(
                "partitionOverwriteMode", "dynamic"
            )
            output_path = f"{self.path}/settled"
        else:
            output_df = df.hint("rebalance") if level else df
            writer = (
                output_df.sortWithinPartitions(self.time) if self.time else output_df
            ).write
            output_path = self._run(level, run_id)
        writer.options(**SMALL_PAGE_OPTIONS).parquet(output_path, mode="overwrite")
