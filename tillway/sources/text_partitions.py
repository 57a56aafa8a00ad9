"""Parquet tables partitioned by a free-text column.

Path-safe values are used directly in directory names, as in any Hive-style table. Unsafe values
(such as empty strings, very long strings or those with control characters) are replaced by a hash.
The original value is kept in a separate column, so every value round-trips unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, sha2, when
from pyspark.sql.types import StructType

from tillway.sources.readers import read_partitions
from tillway.sources.writers import write_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HASHED_PREFIX = "__sha256_"
# Escaping can triple a name's length, and file systems limit names to 255 bytes.
_MAX_NAME_BYTES = 64
_SAFE_NAME_PATTERN = r"\A(?!__)[^\p{Cntrl}{}]+\z"


def _is_safe_partition_value(value: Column) -> Column:
    return value.isNull() | (
        (octet_length(value) <= _MAX_NAME_BYTES) & value.rlike(_SAFE_NAME_PATTERN)
    )


def _encode_partition_value(value: Column) -> Column:
    hashed = concat(lit(_HASHED_PREFIX), sha2(value, 256))
    return when(_is_safe_partition_value(value), value).otherwise(hashed)


def _original_value_column(column: str) -> str:
    return f"{column}_text"


def _stored_schema(schema: StructType, column: str) -> StructType:
    return StructType([*schema]).add(_original_value_column(column), "string")


def _restore_partition_column(
    encoded_df: DataFrame, schema: StructType, column: str
) -> DataFrame:
    return encoded_df.withColumn(
        column, coalesce(_original_value_column(column), column)
    ).select(schema.names)


def write_text_partitioned(
    df: DataFrame, path: str, column: str, below: Sequence[str] = ()
) -> None:
    """Overwrite a table, partitioning by the columns in ``below`` and then by a text column."""
    value = col(column)
    encoded_df = df.withColumns(
        {
            column: _encode_partition_value(value),
            _original_value_column(column): when(
                ~_is_safe_partition_value(value), value
            ),
        }
    )
    write_table(encoded_df, path, [*below, column])


def read_text_partition(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    value: str | None,
    below: Sequence[str] = (),
) -> DataFrame:
    """Read the rows matching ``value``, which may be null, scanning only that partition."""
    value_literal = lit(value).cast("string")
    [encoded_value] = (
        spark.range(1, numPartitions=1)
        .select(_encode_partition_value(value_literal))
        .first()
    )
    stored_schema = _stored_schema(schema, column)
    encoded_df = read_partitions(
        spark, path, stored_schema, column, [encoded_value or _NULL_PARTITION], below
    )
    return _restore_partition_column(encoded_df, schema, column)


def read_all_text_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> DataFrame:
    """Read the whole table, restoring the original partition values."""
    encoded_df = spark.read.schema(_stored_schema(schema, column)).parquet(path)
    return _restore_partition_column(encoded_df, schema, column)
