"""Aggregate expressions with the null handling and tie-breaking rules shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, struct, when


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it instead of returning NaN."""
    return nanvl(value, lit(None))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def money_sum(value: Column, scale: int | None = None) -> Column:
    """Sum monetary amounts as a double.

    If ``scale`` is set, each amount is rounded to that many decimal places and summed as an exact
    decimal, so the result is bit-for-bit identical regardless of row order.
    """
    if scale is None:
        return F.sum(value)
    return F.sum(value.cast(f"decimal(38, {scale})")).cast("double")


def top_label(label: Column, score: Column) -> Column:
    """Return the non-null label with the highest score, breaking ties by smallest label."""
    sort_key = struct((-score).alias("shortfall"), label.alias("label"))
    return F.min(when(label.isNotNull(), sort_key))["label"]
