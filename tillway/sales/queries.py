"""Predefined sales queries over a data directory containing ``raw_sales`` and ``raw_sales_delta``.

Queries that write output use a new working directory and return the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from tillway.plans.execution import run_concurrently
from tillway.plans.workspace import create_working_dir
from tillway.sales import batch, cleaning, habits, incremental, metrics, serving
from tillway.sales.lake import SalesLake
from tillway.sales.schema import RAW_SALE_SCHEMA
from tillway.sales.segments import customer_segments
from tillway.sources.catalog import Table

RAW_SALES = Table("raw_sales", RAW_SALE_SCHEMA)
RAW_SALES_DELTA = Table("raw_sales_delta", RAW_SALE_SCHEMA)


def _create_temp_lake(spark: SparkSession) -> SalesLake:
    return SalesLake(spark, create_working_dir(spark, "sales-lake"))


def _create_lake_with_clean_layer(spark: SparkSession, data_dir: str) -> SalesLake:
    lake = _create_temp_lake(spark)
    batch.write_clean_sales(RAW_SALES.read(spark, data_dir), lake)
    return lake


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated, deduplicated sales with the total amount of each line item."""
    return cleaning.clean_sales(RAW_SALES.read(spark, data_dir))


def sales_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, clean and removed sales row counts."""
    return cleaning.cleaning_audit(RAW_SALES.read(spark, data_dir))


def sales_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of rejected rows and their rejection reasons."""
    return batch.write_quarantine(
        RAW_SALES.read(spark, data_dir), _create_temp_lake(spark)
    )


def sales_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue of all clean sales."""
    return metrics.total_revenue(sales_clean(spark, data_dir))


def sales_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category."""
    return metrics.category_revenue(sales_clean(spark, data_dir))


def sales_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product."""
    return metrics.product_quantity(sales_clean(spark, data_dir))


def sales_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold."""
    return metrics.top_products(sales_clean(spark, data_dir))


def sales_top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five best-selling products, with their share of its revenue."""
    return metrics.top_products_per_category(sales_clean(spark, data_dir))


def sales_customer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average transaction value."""
    return metrics.avg_transaction(sales_clean(spark, data_dir))


def sales_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase frequency and average transaction value."""
    return customer_segments(sales_clean(spark, data_dir))


def sales_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort."""
    return habits.customer_retention(sales_clean(spark, data_dir))


def sales_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    return habits.products_bought_together(
        cleaning.filter_valid_sales(RAW_SALES.read(spark, data_dir))
    )


def sales_daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series for each category."""
    return metrics.daily_category_revenue(sales_clean(spark, data_dir))


def sales_category_partition_read(
    spark: SparkSession, data_dir: str, category: str = "Photo/Video"
) -> DataFrame:
    """Write the category-partitioned table and read back one category's sales."""
    lake = _create_temp_lake(spark)
    batch.write_sales_by_category(sales_clean(spark, data_dir), lake)
    return lake.read_category(category)


def sales_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job on the clean layer and return the union of its four CSV tables."""
    lake = _create_lake_with_clean_layer(spark, data_dir)
    serving.run_sales_serving(spark, lake.root)
    return serving.read_serving_kpis(lake)


def sales_category_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job on the stored clean layer and return categories ranked by revenue."""
    return serving.run_category_chart(
        spark, _create_lake_with_clean_layer(spark, data_dir).root
    )


def sales_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incremental export and return the clean table with new rows flagged."""
    lake = _create_lake_with_clean_layer(spark, data_dir)
    incremental.merge_export(
        RAW_SALES_DELTA.read(spark, data_dir), lake, RAW_SALES_DELTA.name
    )
    return incremental.read_sales_with_new_flag(lake, RAW_SALES_DELTA.name)


def sales_curated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incremental export and return each customer's curated metrics and change type."""
    lake = _create_lake_with_clean_layer(spark, data_dir)
    base_sales_df = lake.read_clean()
    run_concurrently(
        spark,
        lambda: batch.write_curated_tables(base_sales_df, lake),
        lambda: incremental.merge_export(
            RAW_SALES_DELTA.read(spark, data_dir), lake, RAW_SALES_DELTA.name
        ),
    )
    incremental.refresh_curated(lake, RAW_SALES_DELTA.name)
    return incremental.read_customers_with_change_type(lake, RAW_SALES_DELTA.name)
