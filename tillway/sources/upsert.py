"""Upserts into a plain partitioned Parquet table, recoverable from a failure at any point.

A merge reads and rewrites only the affected partitions. The merged data is written to a staging
directory before it overwrites them. A retry that finds the staged data complete repeats only the
overwrite, so even sums are never double-counted. Concurrent writers are not supported.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from tillway.operators.merging import MergeRule, merge_rows
from tillway.plans.execution import cached
from tillway.sources import filesystem
from tillway.sources.readers import read_matching_partitions
from tillway.sources.writers import replace_partitions, write_table


class UnfinishedLoad(RuntimeError):
    """Raised when an earlier write to a table did not complete and must be rerun first."""


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table with one row per key.

    Attributes:
        keys: Columns that uniquely identify a row. Key matching is null-safe.
        partition: Partition column; a non-null date or number determined by the keys.
        rules: Per-column rules for merging existing and incoming values. Columns without a rule
            take the incoming value.
        derive: Adds derived columns after the merge.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    partition: str
    rules: Mapping[str, MergeRule] = field(default_factory=dict)
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    def replace(self, df: DataFrame, load_id: str) -> None:
        """Overwrite the table with a single load, discarding the load history."""
        write_table(self.derive(df), self.path, [self.partition])
        self._mark("applied", load_id)

    def claim(self, load_id: str, fingerprint: str) -> None:
        """Register a load's content fingerprint, rejecting an ID already used for other content."""
        marker_dir = f"{self.path}/_loads/content/load-{quote(load_id, safe='')}"
        if set(filesystem.glob_names(self.spark, f"{marker_dir}/is-*")) - {
            f"is-{fingerprint}"
        }:
            raise ValueError(
                f"the load id {load_id!r} is taken by a load with other rows"
            )
        filesystem.touch(self.spark, f"{marker_dir}/is-{fingerprint}")

    def merge_load(self, updates_df: DataFrame, load_id: str) -> None:
        """Upsert a load, skipping it if ``load_id`` has already been applied."""
        started_ids = self._marked("begun")
        applied_ids = self._marked("applied")
        if load_id in applied_ids:
            return
        if incomplete_ids := started_ids - applied_ids - {load_id}:
            raise UnfinishedLoad(
                f"run load {min(incomplete_ids)!r} of {self.path} again first"
            )
        if not started_ids and not applied_ids and self._has_partitions():
            raise UnfinishedLoad(
                f"{self.path} has no record of its loads; rebuild it first"
            )

        self._mark("begun", load_id)
        if applied_ids:
            self._merge(updates_df, load_id)
        else:
            replace_partitions(self.derive(updates_df), self.path, [self.partition])
        self._mark("applied", load_id)

    def merge_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Streams replay only their last batch, so no history is kept."""
        if batch_id == 0:
            write_table(self.derive(updates_df), self.path, [self.partition])
        else:
            self._merge(updates_df, f"batch-{batch_id}")

    def _merge(self, updates_df: DataFrame, merge_id: str) -> None:
        staging_path = f"{self.path}/_loads/staged"
        staging_marker = f"{staging_path}/_holds-{quote(merge_id, safe='')}"
        with cached(updates_df) as incoming_df:
            existing_df = read_matching_partitions(
                self.path, incoming_df, self.partition
            )
            merged_df = self.derive(
                merge_rows(existing_df, incoming_df, self.keys, self.rules)
            )
            if not filesystem.exists(self.spark, staging_marker):
                write_table(merged_df, staging_path)
                filesystem.touch(self.spark, staging_marker)
        staged_df = self.spark.read.schema(merged_df.schema).parquet(staging_path)
        replace_partitions(staged_df, self.path, [self.partition])

    def _has_partitions(self) -> bool:
        return bool(
            filesystem.glob_names(self.spark, f"{self.path}/{self.partition}=*")
        )

    def _mark(self, state: str, load_id: str) -> None:
        filesystem.touch(
            self.spark, f"{self.path}/_loads/{state}/load-{quote(load_id, safe='')}"
        )

    def _marked(self, state: str) -> set[str]:
        names = filesystem.glob_names(self.spark, f"{self.path}/_loads/{state}/load-*")
        return {unquote(name.removeprefix("load-")) for name in names}
