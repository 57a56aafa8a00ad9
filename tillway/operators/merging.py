"""Upserts by key, with audit columns that track which load inserted or updated each row."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillway.functions.keys import null_safe_join_condition

# Maps a column's (stored value, new value) to its merged value.
MergeRule = Callable[[Column, Column], Column]


def keep_stored(stored: Column, _new: Column) -> Column:
    """Keep the stored value. Use as the merge rule for columns that are immutable after insert."""
    return stored


def merge_rows(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, MergeRule],
) -> DataFrame:
    """Upsert ``updates`` into ``stored``. Keys must be unique within each DataFrame.

    For matched keys, each column is merged by its rule, or takes the new value if it has no rule.
    """
    old_df = stored.withColumn("_present", lit(True)).alias("old")
    new_df = updates.withColumn("_present", lit(True)).alias("new")

    def merge_column(name: str) -> Column:
        old_value = col(f"old.{name}")
        new_value = col(f"new.{name}")
        return (
            when(isnull("new._present"), old_value)
            .when(isnull("old._present"), new_value)
            .otherwise(
                rules[name](old_value, new_value) if name in rules else new_value
            )
            .alias(name)
        )

    joined_df = old_df.join(
        new_df, null_safe_join_condition("old", "new", keys), "full_outer"
    )
    return joined_df.select([merge_column(name) for name in updates.columns])


def with_load_ids(updates: DataFrame, load_id: str) -> DataFrame:
    """Add ``first_load`` and ``last_load`` audit columns. Merge the former with ``keep_stored``."""
    return updates.withColumns({"first_load": lit(load_id), "last_load": lit(load_id)})


def change_kind(load_id: str) -> Column:
    """Use the audit columns to label rows 'inserted', 'updated' or 'unchanged' by the latest load."""
    return (
        when(col("first_load") == load_id, "inserted")
        .when(col("last_load") == load_id, "updated")
        .otherwise("unchanged")
        .alias("change_kind")
    )
