"""Row filtering, deduplication and date/time parsing."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnan,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DateType, DoubleType, FloatType, TimestampType

from tillway.functions.keys import all_of
from tillway.functions.times import ISO_DATE, iso_timestamp, strict_date

OnError = Literal["fail", "null", "drop"]


def has_values(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the columns is null or NaN."""
    float_cols = [
        c
        for c in columns
        if isinstance(rows.schema[c].dataType, FloatType | DoubleType)
    ]
    return all_of([*map(isnotnull, columns), *(~isnan(name) for name in float_cols)])


def are_positive(columns: Sequence[str]) -> Column:
    """Check that all the columns are positive. Spark treats NaN as greater than any number."""
    return all_of(col(name) > 0 for name in columns)


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their counts in ``copies``, pre-aggregating before the shuffle."""
    # A struct key bypasses Spark's small first-level hash map, which only adds overhead
    # when nearly every grouping key is unique.
    grouped = rows.groupBy(struct(*rows.columns).alias("row"))
    return grouped.agg(count("*").alias("copies")).select("row.*", "copies")


def drop_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns, treating null as equal to null and NaN as equal to NaN."""
    return count_duplicates(rows).drop("copies")


def require_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is null or NaN."""
    return rows.filter(has_values(rows, columns))


def keep_positive(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all the given columns are positive, excluding null and NaN."""
    return require_columns(rows, columns).filter(are_positive(columns))


def filter_dimension(
    rows: DataFrame, column: str, value: str | None = None
) -> DataFrame:
    """Keep rows where ``column`` equals ``value``, or all rows if ``value`` is None."""
    return rows if value is None else rows.filter(col(column) == value)


def with_column_evaluated_once(rows: DataFrame, column: str, expr: Column) -> DataFrame:
    """Set a column to an expensive expression without re-evaluating it in downstream filters.

    With a plain projection, predicate pushdown inlines the expression into each filter and every
    copy is evaluated. A generator acts as an optimization barrier.
    """
    return rows.withColumn(column, explode(array(expr)))


def parse_date(rows: DataFrame, column: str, fmt: str = ISO_DATE) -> DataFrame:
    """Parse a column as dates, dropping rows that are null or do not match ``fmt`` exactly."""
    if not isinstance(rows.schema[column].dataType, DateType):
        rows = with_column_evaluated_once(rows, column, strict_date(col(column), fmt))
    return rows.filter(isnotnull(column))


def parse_timestamp(
    rows: DataFrame, column: str = "timestamp", on_error: OnError = "fail"
) -> DataFrame:
    """Parse ISO timestamps in a batch or streaming DataFrame. Timestamp columns are not re-parsed.

    Malformed values fail the job (``"fail"``), become null (``"null"``) or have their row dropped
    (``"drop"``). Rows with a null input value are kept, except in ``"drop"`` mode.
    """
    if on_error not in ("fail", "null", "drop"):
        raise ValueError(f"on_error must be 'fail', 'null' or 'drop', not {on_error!r}")
    if isinstance(rows.schema[column].dataType, TimestampType):
        return rows.filter(isnotnull(column)) if on_error == "drop" else rows

    text = col(column).cast("string")
    parsed = iso_timestamp(text)
    if on_error == "drop":
        return with_column_evaluated_once(rows, column, parsed).filter(
            isnotnull(column)
        )
    if on_error == "fail":
        parse_error = raise_error(concat(lit("unreadable time: "), text))
        parsed = coalesce(parsed, when(text.isNotNull(), parse_error))
    return rows.withColumn(column, parsed)
