"""Aggregate metrics for clean sales. Null products and categories form their own groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tillway.functions.keys import null_safe_join_condition
from tillway.functions.measures import money_sum
from tillway.operators.ranking import (
    measure_sort_order,
    rank_by,
    top_k,
    top_k_per_group,
)
from tillway.operators.timeseries import fill_missing_dates
from tillway.plans.workspace import materialize

CURATED_TOP_PRODUCTS = 5
SERVING_TOP_PRODUCTS = 10


def product_totals(sales_df: DataFrame) -> DataFrame:
    """Count ``sale_rows`` and sum ``quantity`` and ``total_amount`` per category and product.

    The sums keep their source column names, so any metric in this module that only sums those
    columns can be computed from this smaller table instead of the sales.
    """
    return sales_df.groupBy("category", "product").agg(
        count("*").alias("sale_rows"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_amount").alias("total_amount"),
    )


def total_revenue(sales_df: DataFrame, scale: int | None = None) -> DataFrame:
    """Return one row with ``total_revenue`` (null if no sales). See ``money_sum`` for ``scale``."""
    return sales_df.agg(money_sum(col("total_amount"), scale).alias("total_revenue"))


def category_revenue(
    sales_df: DataFrame, output_col: str = "total_revenue", scale: int | None = None
) -> DataFrame:
    """Return revenue per category in ``output_col``."""
    return sales_df.groupBy("category").agg(
        money_sum(col("total_amount"), scale).alias(output_col)
    )


def category_ranking(sales_df: DataFrame) -> DataFrame:
    """Rank categories by ``revenue`` in descending order."""
    return rank_by(category_revenue(sales_df, "revenue"), "revenue", "category")


def product_quantity(sales_df: DataFrame) -> DataFrame:
    """Return units sold per product as ``total_quantity``."""
    return sales_df.groupBy("product").agg(F.sum("quantity").alias("total_quantity"))


def top_products(sales_df: DataFrame, k: int = CURATED_TOP_PRODUCTS) -> DataFrame:
    """Return the top k products, ranked by units sold."""
    return top_k(
        product_quantity(sales_df), measure_sort_order("total_quantity", "product"), k
    )


def customer_totals(sales_df: DataFrame) -> DataFrame:
    """Count ``sale_rows`` and sum ``total_amount`` per customer."""
    return sales_df.groupBy("customer_id").agg(
        count("total_amount").alias("sale_rows"),
        F.sum("total_amount").alias("total_amount"),
    )


def with_average(totals_df: DataFrame) -> DataFrame:
    """Add ``avg_transaction_value`` to ``customer_totals``."""
    return totals_df.withColumn(
        "avg_transaction_value", try_divide("total_amount", "sale_rows")
    )


def avg_transaction(sales_df: DataFrame) -> DataFrame:
    """Each customer's mean amount per sale line, ``avg_transaction_value``."""
    return with_average(customer_totals(sales_df)).select(
        "customer_id", "avg_transaction_value"
    )


def daily_category_revenue(sales_df: DataFrame) -> DataFrame:
    """Return ``sale_rows`` and ``revenue`` per category and ``sale_date``, zero-filling gaps."""
    daily_df = sales_df.groupBy(
        "category", col("transaction_date").alias("sale_date")
    ).agg(count("*").alias("sale_rows"), F.sum("total_amount").alias("revenue"))
    return fill_missing_dates(daily_df, "sale_date", ["category"])


def top_products_per_category(
    sales_df: DataFrame, k: int = CURATED_TOP_PRODUCTS
) -> DataFrame:
    """Return each category's top k products by units sold, with their share of its revenue."""
    totals_df = materialize(product_totals(sales_df))
    top_products_df = top_k_per_group(
        totals_df, "category", measure_sort_order("quantity", "product"), k
    ).alias("best")
    category_revenue_df = category_revenue(totals_df).alias("whole")
    return top_products_df.join(
        category_revenue_df, null_safe_join_condition("best", "whole", ["category"])
    ).select(
        "best.category",
        "rank_no",
        "product",
        col("quantity").alias("total_quantity"),
        col("total_amount").alias("revenue"),
        try_divide("total_amount", "total_revenue").alias("revenue_share"),
    )
