"""Versioned result tables that can be republished every few seconds while dashboards read them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillway.sources import filesystem
from tillway.sources.writers import write_table

_NUM_VERSION_SLOTS = 3
_MARKER_PREFIX = "_version-"


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table whose consecutive versions are written round-robin to a few slots.

    A version becomes visible only once its commit marker exists, and writing it leaves the
    previous version intact. Readers therefore never see a partial write, even after a crash.
    """

    spark: SparkSession
    path: str

    def publish(self, df: DataFrame, version: int) -> None:
        """Write a version and commit it as the current one."""
        write_table(df, self._slot(version))
        filesystem.touch(self.spark, f"{self._slot(version)}/{_MARKER_PREFIX}{version}")

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        markers = filesystem.glob_names(
            self.spark, f"{self.path}/slot-*/{_MARKER_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_MARKER_PREFIX)) for name in markers), default=None
        )

    def read(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        version = self.latest_version()
        return None if version is None else self.spark.read.parquet(self._slot(version))

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % _NUM_VERSION_SLOTS}"
