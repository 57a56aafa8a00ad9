"""Validation and deduplication of raw sales, with an audit of rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tillway.functions.measures import sum_or_zero
from tillway.functions.times import strict_date
from tillway.operators.cleaning import (
    are_positive,
    with_column_evaluated_once,
    count_duplicates,
    drop_exact_duplicates,
    has_values,
    keep_positive,
    parse_date,
    require_columns,
)
from tillway.operators.sets import explode_range

REQUIRED_COLUMNS = ("transaction_id", "customer_id", "price", "quantity")
POSITIVE_COLUMNS = ("price", "quantity")


def with_total_amount(sales_df: DataFrame) -> DataFrame:
    """Set ``total_amount`` to price times quantity."""
    return sales_df.withColumn("total_amount", col("price") * col("quantity"))


def filter_valid_sales(raw_df: DataFrame) -> DataFrame:
    """Return sales with all required values, positive amounts and a valid date. Keeps duplicates."""
    return (
        raw_df.transform(require_columns, REQUIRED_COLUMNS)
        .transform(keep_positive, POSITIVE_COLUMNS)
        .transform(parse_date, "transaction_date")
    )


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Validate and deduplicate sales, then add ``total_amount``.

    Validation runs first so that only valid rows are shuffled. The order does not affect the
    result, because each date has only one accepted string representation.
    """
    return with_total_amount(drop_exact_duplicates(filter_valid_sales(raw_df)))


def _rejection_reason(raw_df: DataFrame) -> Column:
    """Return the first ``clean_sales`` rule a row fails, or null. Does not check for duplicates."""
    return (
        when(~has_values(raw_df, REQUIRED_COLUMNS), "missing_value")
        .when(~are_positive(POSITIVE_COLUMNS), "not_positive")
        .when(strict_date(col("transaction_date")).isNull(), "bad_date")
    )


def rejected_sales(raw_df: DataFrame) -> DataFrame:
    """Return every raw row that cleaning removes, unchanged, with its rejection ``reason``.

    Among identical rows, one is checked against the validation rules and the rest are marked
    'duplicate'.
    """
    flagged_df = with_column_evaluated_once(
        count_duplicates(raw_df), "reason", _rejection_reason(raw_df)
    )
    first_rejected_copy = when(isnull("reason"), 2).otherwise(1)
    rejected_df = explode_range(
        flagged_df, first_rejected_copy, col("copies"), "copy_no"
    )
    reason = when(col("copy_no") > 1, "duplicate").otherwise(col("reason"))
    return rejected_df.select(*raw_df.columns, reason.alias("reason"))


def clean_sales_with_counts(raw_df: DataFrame) -> DataFrame:
    """Return the clean sales, with each row's number of raw occurrences in ``copies``.

    Invalid rows are counted in one extra, all-null row, so a single pass over the export
    produces both the clean table and its audit counts.
    """
    flagged_df = with_column_evaluated_once(
        raw_df, "passes", _rejection_reason(raw_df).isNull()
    )
    parsed_df = flagged_df.withColumn(
        "transaction_date", col("transaction_date").try_cast("date")
    )
    masked_cols = [
        when(col("passes"), col(name)).alias(name) for name in raw_df.columns
    ]
    return with_total_amount(count_duplicates(parsed_df.select(masked_cols)))


def audit_counts() -> list[Column]:
    """Return the raw, clean and removed count aggregates for ``clean_sales_with_counts`` output."""
    raw_count = sum_or_zero("copies").alias("raw_count")
    clean_count = count("transaction_id").alias("clean_count")
    return [raw_count, clean_count, (raw_count - clean_count).alias("removed_count")]


def extract_clean_sales(counted_df: DataFrame) -> DataFrame:
    """Extract the clean sales from the output of ``clean_sales_with_counts``."""
    return counted_df.filter(isnotnull("transaction_id")).drop("copies")


def cleaning_audit(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the raw, clean and removed sales counts."""
    return clean_sales_with_counts(raw_df).agg(*audit_counts())


def coerce_measures(sales_df: DataFrame) -> DataFrame:
    """Cast ``total_amount`` to double and ``quantity`` to int, regardless of their stored types."""
    return sales_df.withColumns(
        {
            "total_amount": col("total_amount").cast("double"),
            "quantity": col("quantity").cast("int"),
        }
    )


def drop_null_amount(sales_df: DataFrame) -> DataFrame:
    """Drop sales with a null ``total_amount``."""
    return sales_df.filter(isnotnull("total_amount"))
