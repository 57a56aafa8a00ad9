"""Batch and streaming readers."""

from collections.abc import Iterable, Sequence
from posixpath import basename
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from tillway.sources import filesystem
from tillway.sources.messages import parse_messages

# By default, a stream ignores files over a week older than the newest it has seen, such as a
# replayed backlog. Without that limit it tracks every file name, at about 200 bytes each.
_UNLIMITED_FILE_AGE = "36500d"

ROW_LOCATION_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("file_size", "long")
    .add("row_index", "long")
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(inline(lit(None).cast(ArrayType(schema)))).limit(0)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read the CSV files in a directory, each with a header row.

    Fields are matched by position. A field that is empty, missing or invalid for its type becomes
    null without affecting the others.
    """
    return spark.read.csv(
        path, schema, header=True, mode="PERMISSIVE", recursiveFileLookup=True
    )


def read_table(
    spark: SparkSession, path: str, schema_if_empty: StructType | None = None
) -> DataFrame:
    """Read a Parquet table with its stored schema, raising an error if it does not exist.

    An empty partitioned table has no files to infer a schema from; ``schema_if_empty`` is the
    fallback for that case.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema_if_empty is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, schema_if_empty)


def read_lake(
    spark: SparkSession,
    path: str,
    schema: StructType,
    skip_corrupt: bool = False,
    with_place: bool = False,
) -> DataFrame:
    """Read a snapshot of a Parquet directory, returning no rows if it is missing or empty.

    The file listing is fixed at call time, so all results derived from the DataFrame are
    consistent even while a stream appends. For a streaming sink, only committed files are read.
    Columns are matched by name and are null for files that lack them. ``skip_corrupt`` ignores
    unreadable files. ``with_place`` adds the ``ROW_LOCATION_SCHEMA`` columns, which distinguish
    duplicate rows.
    """
    location_schema = ROW_LOCATION_SCHEMA if with_place else StructType()
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, StructType([*schema, *location_schema]))
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", skip_corrupt)
    df = reader.parquet(path, pathGlobFilter="*.parquet")
    return df.select(
        *schema.names, *(f"_metadata.{name}" for name in location_schema.names)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    values: Iterable[str],
    parent_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the selected partitions of a table without listing the files of other partitions.

    ``parent_columns`` lists the partition columns that precede ``column`` in the path.
    """
    partition_names = {f"{column}={value}" for value in values}
    pattern = "/".join([path, *(f"{name}=*" for name in [*parent_columns, column])])
    all_dirs = filesystem.glob_paths(spark, pattern)
    selected_dirs = [
        dir_path
        for dir_path in all_dirs
        if unquote(basename(dir_path)) in partition_names
    ]
    if not selected_dirs:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*selected_dirs)
        .select(schema.names)
    )


def read_matching_partitions(path: str, df: DataFrame, column: str) -> DataFrame:
    """Read the table partitions whose values occur in ``df``, using the schema of ``df``."""
    # Collect one row per partition, cast to string to match the directory name.
    partition_values = df.select(col(column).cast("string")).distinct().collect()
    return read_partitions(
        df.sparkSession, path, df.schema, column, [v for (v,) in partition_values]
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch-read a directory's JSON Lines files with the same parsing as ``read_json_stream``."""
    return parse_messages(
        spark.read.schema("body string").text(path).select("body"), schema
    )


def _file_stream_reader(
    spark: SparkSession, schema: StructType, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def read_json_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the JSON Lines files that land in a directory, oldest first.

    Each batch reads up to ``max_files`` new files (all of them if unset), regardless of age.
    Missing and invalid fields become null. Blank lines are dropped, and any other line that is
    not exactly one JSON object yields an all-null row.
    """
    return parse_messages(
        read_line_stream(spark, path, max_files).select("body"), schema
    )


def read_line_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the text files that land in a directory, with each raw line as ``body``."""
    return _file_stream_reader(
        spark, StructType().add("body", "string"), max_files
    ).text(path)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a directory, oldest first."""
    return _file_stream_reader(spark, schema, max_files).parquet(path)
