"""Sales lake serving layer, chart data, and reconciliation of all stored outputs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillway.functions.measures import sum_or_zero
from tillway.operators.ranking import measure_sort_order, with_row_number, top_k
from tillway.operators.sets import union_with_source
from tillway.plans.execution import run_concurrently
from tillway.plans.workspace import materialize_with_metrics
from tillway.sales import cleaning, metrics
from tillway.sales.batch import run_sales_batch
from tillway.sales.lake import SERVING_TABLES, SalesLake
from tillway.sources.readers import read_table
from tillway.sources.writers import write_csv

log = logging.getLogger(__name__)


def _product_totals_with_row_count(sales: DataFrame) -> tuple[DataFrame, int]:
    """Compute the product totals and the input row count in a single scan."""
    totals, [row_count] = materialize_with_metrics(
        metrics.product_totals(sales), sum_or_zero("sale_rows")
    )
    log.info("read %d clean sales", row_count)
    return totals, row_count


def run_sales_serving(spark: SparkSession, root: str) -> int:
    """Overwrite the four serving CSV tables from the clean layer and return the input row count."""
    lake = SalesLake(spark, root)
    sales = cleaning.drop_null_amount(cleaning.coerce_measures(lake.read_clean()))
    totals, row_count = _product_totals_with_row_count(sales)
    category_revenue = metrics.category_revenue(totals, "category_revenue")
    tables = {
        "total_revenue": metrics.total_revenue(totals),
        "top_products": metrics.top_products(totals, metrics.SERVING_TOP_PRODUCTS).drop(
            "rank_no"
        ),
        "category_revenue": category_revenue.orderBy(
            measure_sort_order("category_revenue", "category")
        ),
        "avg_transaction": metrics.avg_transaction(sales),
    }
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, lake.serving_path(name))
            for name, df in tables.items()
        ),
    )
    return row_count


def run_category_chart(spark: SparkSession, root: str) -> DataFrame:
    """Rank the clean layer's categories by revenue (price * quantity) for the revenue chart."""
    totals, _ = _product_totals_with_row_count(
        cleaning.with_total_amount(SalesLake(spark, root).read_clean())
    )
    return metrics.category_ranking(totals)


def run_sales_lake(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Rebuild every layer from CSV exports and return a reconciliation of the outputs."""
    run_sales_batch(spark, source, root)
    run_sales_serving(spark, root)
    return reconcile_outputs(SalesLake(spark, root))


def read_serving_kpis(lake: SalesLake) -> DataFrame:
    """Read the serving tables and union them as ``(kpi, label, kpi_value, rank_no)``."""

    def read_labelled_kpi(table: str) -> DataFrame:
        return lake.read_serving(table).toDF("label", "kpi_value")

    sort_order = measure_sort_order("kpi_value", "label")
    kpis = {
        "total_revenue": lake.read_serving("total_revenue").toDF("kpi_value"),
        "top_products": top_k(
            read_labelled_kpi("top_products"), sort_order, metrics.SERVING_TOP_PRODUCTS
        ),
        "category_revenue": with_row_number(
            read_labelled_kpi("category_revenue"), sort_order, "rank_no"
        ),
        "avg_transaction": read_labelled_kpi("avg_transaction"),
    }
    return union_with_source(kpis, "kpi").select("kpi", "label", "kpi_value", "rank_no")


def reconcile_outputs(lake: SalesLake) -> DataFrame:
    """Return ``row_count`` and ``measure_total`` per stored output for reconciliation."""

    def read_curated(table: str) -> DataFrame:
        return read_table(lake.spark, lake.curated_path(table))

    measures = {
        "clean": lake.read_clean().select("total_amount"),
        "clean_by_category": lake.read_by_category().select("total_amount"),
        "curated_category_revenue": read_curated("category_revenue").select(
            "total_revenue"
        ),
        "curated_top_products": read_curated("top_products").select("total_quantity"),
        "curated_avg_transaction": lake.read_customers().select(
            "avg_transaction_value"
        ),
    }
    for table in SERVING_TABLES:
        serving_df = lake.read_serving(table)
        measures[f"serving_{table}"] = serving_df.select(serving_df.columns[-1])
    aggregates = [
        count("*").alias("row_count"),
        F.sum("measure").cast("double").alias("measure_total"),
    ]
    summaries = {
        name: df.toDF("measure").agg(*aggregates) for name, df in measures.items()
    }
    return union_with_source(summaries, "output_name")
