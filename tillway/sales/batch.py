"""Full rebuild of the sales lake's clean and curated layers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from tillway.operators.ranking import preview
from tillway.plans.execution import run_concurrently
from tillway.sales import cleaning, metrics
from tillway.sales.lake import (
    BASE_EXPORT_ID,
    SalesLake,
    customer_deltas,
    product_deltas,
    with_export_id,
)
from tillway.sales.schema import CLEAN_SALE_SCHEMA, RAW_SALE_SCHEMA
from tillway.sources import filesystem
from tillway.sources.readers import read_csv
from tillway.sources.reports import write_report_tables
from tillway.sources.text_partitions import write_text_partitioned
from tillway.sources.writers import overwrite_and_read_table, write_sorted

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchSummary:
    """Row counts and ranking previews from a rebuild."""

    raw_count: int
    clean_count: int
    removed_count: int
    top_products: list[dict]
    category_revenue: list[dict]


def read_exports(spark: SparkSession, source: str) -> DataFrame:
    """Read sales CSV files with the raw schema, keeping rows that have malformed fields."""
    return read_csv(spark, source, RAW_SALE_SCHEMA)


def run_sales_batch(spark: SparkSession, source: str, root: str) -> BatchSummary:
    """Rebuild the clean, category-partitioned and curated tables from CSV exports."""
    return rebuild_lake(read_exports(spark, source), SalesLake(spark, root))


def rebuild_lake(raw_df: DataFrame, lake: SalesLake) -> BatchSummary:
    """Overwrite the clean and curated layers.

    Raw rows are read and cleaned once. All other outputs are derived from the stored clean table,
    each reading only the columns it needs.
    """
    counts = write_clean_sales(raw_df, lake)
    sales_df = lake.read_clean()
    _, rankings = run_concurrently(
        lake.spark,
        lambda: write_sales_by_category(sales_df, lake),
        lambda: write_curated_tables(sales_df, lake),
    )
    summary = BatchSummary(
        **counts, **{name: preview(df) for name, df in rankings.items()}
    )
    log.info("rebuilt %s: %s", lake.root, summary)
    return summary


def write_clean_sales(raw_df: DataFrame, lake: SalesLake) -> dict[str, int]:
    """Overwrite the clean table and return the raw, clean and removed row counts.

    Deduplication and the write share a stage, so rows are shuffled once. Counts are observed in
    that final stage, where Spark accumulates them exactly once; shuffle map tasks would
    double-count when rerun after executor loss.
    """
    observation = Observation()
    observed_df = cleaning.clean_sales_with_counts(raw_df).observe(
        observation, *cleaning.audit_counts()
    )
    sales_df = with_export_id(cleaning.extract_clean_sales(observed_df))
    write_sorted(sales_df, lake.clean_path(), "transaction_date", ["export_id"])
    return observation.get


def write_sales_by_category(sales_df: DataFrame, lake: SalesLake) -> None:
    """Overwrite the category-partitioned copy of the clean sales."""
    output_df = with_export_id(sales_df.select(CLEAN_SALE_SCHEMA.names))
    write_text_partitioned(
        output_df, lake.by_category_path(), "category", below=["export_id"]
    )


def write_curated_tables(sales_df: DataFrame, lake: SalesLake) -> dict[str, DataFrame]:
    """Rebuild the curated tables from the given clean sales and return the rankings."""

    def write_product_tables() -> dict[str, DataFrame]:
        lake.products.replace(product_deltas(sales_df), BASE_EXPORT_ID)
        return write_rankings(lake)

    rankings, _ = run_concurrently(
        lake.spark, write_product_tables, lambda: write_customer_totals(sales_df, lake)
    )
    return rankings


def write_customer_totals(sales_df: DataFrame, lake: SalesLake) -> None:
    """Overwrite ``avg_transaction`` with one row per customer in the given sales."""
    customers_df = with_export_id(customer_deltas(sales_df))
    write_sorted(customers_df, lake.customers_path, "customer_id", ["export_id"])
    filesystem.touch(lake.spark, f"{lake.customers_path}/_complete")


def write_rankings(lake: SalesLake) -> dict[str, DataFrame]:
    """Overwrite and return the two curated tables derived from the product totals."""
    totals_df = lake.read_products()
    table_builders = {
        "top_products": lambda: metrics.top_products(totals_df).drop("rank_no"),
        "category_revenue": lambda: metrics.category_revenue(totals_df),
    }
    return write_report_tables(lake.spark, lake.curated_layer, table_builders)


def write_quarantine(raw_df: DataFrame, lake: SalesLake) -> DataFrame:
    """Overwrite the quarantine table with the rejected rows and read it back."""
    return overwrite_and_read_table(
        cleaning.rejected_sales(raw_df), lake.quarantine_path()
    )
