"""Named Parquet tables stored in a shared data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillway.sources import filesystem
from tillway.sources.readers import read_parquet_stream


@dataclass(frozen=True)
class Table:
    """A ``<name>.parquet`` file or directory with a declared schema."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self._path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table in place as a file stream."""
        if not filesystem.exists(spark, self._path(data_dir)):
            raise FileNotFoundError(self._path(data_dir))
        # File streams reject a literal path to a single file, but accept a glob that matches it.
        return read_parquet_stream(
            spark, f"{data_dir}/{self.name}[.]parquet", self.schema
        )

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"
