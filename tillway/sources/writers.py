"""Parquet and CSV table writers.

Jobs overwrite only tables that they name themselves, under the given output directory. A
user-supplied directory is never overwritten, so a mistyped path cannot delete unrelated data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillway.plans.execution import with_session_conf

# Unlike the default INT96, this encoding has statistics, so time filters skip row groups and pages.
TIMESTAMP_STATS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Filters on a file's sort column read whole pages, so smaller pages improve data skipping.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns so each partition is written as a few well-sized files.

    Unlike a repartition by the same columns, a rebalance splits a skewed partition across tasks.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def create_table(rows: DataFrame, path: str) -> None:
    """Write a Parquet table, failing if the path already exists."""
    rows.write.parquet(path, mode="errorifexists")


def create_lake(rows: DataFrame, path: str) -> None:
    """Like ``create_table``, but sort each file by timestamp so reads can skip older rows."""
    create_table(
        with_session_conf(rows, TIMESTAMP_STATS_CONF).sortWithinPartitions("timestamp"),
        path,
    )


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite an entire Parquet table, removing all existing partitions."""
    writer = rebalance_for_write(rows, partition_by).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def overwrite_and_read_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and read it back."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_sorted(
    rows: DataFrame, path: str, sort_by: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a Parquet table without a shuffle, sorting by ``sort_by`` for data skipping."""
    writer = rows.sortWithinPartitions(*partition_by, sort_by).write
    writer = writer.options(**SMALL_PAGE_OPTIONS, partitionOverwriteMode="static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rebalance_for_write(rows, partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a CSV table with a header per file, preserving leading and trailing whitespace."""
    rows.write.csv(
        path,
        mode="overwrite",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # A null in a single-column table would otherwise be a blank line, which readers skip.
        nullValue='""' if len(rows.columns) == 1 else "",
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, including multiline values."""
    # With the default nullValue, a quoted empty string would also be read as null.
    return spark.read.csv(
        path, schema, header=True, multiLine=True, lineSep="\n", nullValue="\0\0"
    )
