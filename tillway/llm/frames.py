"""Helpers for adding columns to document DataFrames without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, xxhash64

from tillway.plans.workspace import create_working_dir
from tillway.sources.writers import overwrite_and_read_table


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, so that invalid sequences cannot fail the tasks reading it."""
    return text_or_empty().cast("binary").alias("text")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 text bytes, dropping rows with a null id."""
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), text_bytes())
    return texts.filter(col("doc_id").isNotNull())


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash, which tolerates null or duplicate ids."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct into columns, evaluating it once even if later filters use its fields."""
    temp_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct).drop(*field_names)
    return with_struct.select("*", inline(array(temp_col))).drop(temp_col)


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a lookup table that is keyed by its first column.

    Returns the joined DataFrame and the name of the added column, which holds the lookup table's
    remaining columns as a struct, or null for unmatched rows.
    """
    result_col = unique_column_name(df, "_found")
    key_col = unique_column_name(df, "_key")
    first_col, *value_cols = lookup.columns
    packed = lookup.select(
        col(first_col).alias(key_col), F.struct(*value_cols).alias(result_col)
    )
    return df.join(packed, join_key == col(key_col), "left").drop(key_col), result_col


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Truncate a large DataFrame's lineage by writing it to Parquet on shared cluster storage."""
    return overwrite_and_read_table(
        df, f"{create_working_dir(df.sparkSession, label)}/rows"
    )
