"""Paths, table layouts and readers for the sales lake."""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillway.sales import metrics
from tillway.sales.schema import CLEAN_SALE_SCHEMA
from tillway.sources.readers import read_table
from tillway.sources.text_partitions import (
    read_all_text_partitions,
    read_text_partition,
)
from tillway.sources.upsert import UpsertTable
from tillway.sources.writers import read_written_csv

# Export ID written by a full rebuild. Later exports are merged in as separate partitions.
BASE_EXPORT_ID = "base"

_STORED_SALE_SCHEMA = StructType([*CLEAN_SALE_SCHEMA]).add("export_id", "string")
_STORED_CUSTOMER_SCHEMA = (
    "customer_id string, sale_rows bigint, total_amount double, export_id string"
)
_STORED_PRODUCT_SCHEMA = "category string, product string, sale_rows bigint, quantity bigint, total_amount double"

SERVING_TABLES = {
    "total_revenue": "total_revenue double",
    "top_products": "product string, total_quantity bigint",
    "category_revenue": "category string, category_revenue double",
    "avg_transaction": "customer_id string, avg_transaction_value double",
}


def with_export_id(df: DataFrame, export_id: str = BASE_EXPORT_ID) -> DataFrame:
    """Add ``export_id``, the top-level partition of the clean tables and ``avg_transaction``."""
    return df.withColumn("export_id", lit(export_id))


def customer_deltas(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales into per-customer deltas for the curated ``avg_transaction`` table."""
    return metrics.with_average(metrics.customer_totals(sales_df))


def product_deltas(sales_df: DataFrame) -> DataFrame:
    """Aggregate an export's sales into per-product deltas for ``SalesLake.products``."""
    # Use a single partition: every export updates most products, so more would not save rewrites.
    return metrics.product_totals(sales_df).withColumn("bucket", lit(0))


@dataclass(frozen=True)
class SalesLake:
    """The clean, curated and serving layers under one root directory.

    Both clean tables and ``avg_transaction`` are partitioned by ``export_id``, so adding an
    export never rewrites an earlier one.
    """

    spark: SparkSession
    root: str

    def clean_path(self, export_id: str | None = None) -> str:
        """Return the path of the clean table or one export partition. Files are sorted by date."""
        return _export_partition_path(f"{self.root}/clean/parquet", export_id)

    def by_category_path(self, export_id: str | None = None) -> str:
        """Return the path of the category-partitioned clean table or one export partition."""
        return _export_partition_path(
            f"{self.root}/clean/partitioned_by_category", export_id
        )

    @property
    def curated_layer(self) -> str:
        """Directory containing the curated tables."""
        return f"{self.root}/curated"

    def curated_path(self, table: str) -> str:
        """Return the path of a Parquet table in the curated layer."""
        return f"{self.curated_layer}/{table}"

    def serving_path(self, table: str) -> str:
        """Return the path of a CSV table in the serving layer."""
        return f"{self.root}/serving/{table}"

    def quarantine_path(self) -> str:
        """Return the path of the table of raw rows rejected during cleaning."""
        return f"{self.root}/quarantine"

    @property
    def customers_path(self) -> str:
        """Path of the curated ``avg_transaction`` table, with one row per customer and export."""
        return self.curated_path("avg_transaction")

    @property
    def products(self) -> UpsertTable:
        """Running totals used to derive the curated ``category_revenue`` and ``top_products``."""
        return UpsertTable(
            self.spark,
            self.curated_path("product_totals"),
            keys=["category", "product"],
            partition="bucket",
            rules=dict.fromkeys(
                ("sale_rows", "quantity", "total_amount"), operator.add
            ),
        )

    def read_clean(self, export_id: str | None = None) -> DataFrame:
        """Read all clean sales with their ``export_id``, or only those added by one export."""
        return read_table(
            self.spark, self.clean_path(export_id), schema_if_empty=_STORED_SALE_SCHEMA
        )

    def read_by_category(self) -> DataFrame:
        """Read all clean sales from the category-partitioned table."""
        return read_all_text_partitions(
            self.spark, self.by_category_path(), CLEAN_SALE_SCHEMA, "category"
        )

    def read_category(self, category: str | None) -> DataFrame:
        """Read the clean sales for exactly one category, without scanning other partitions."""
        path = self.by_category_path()
        return read_text_partition(
            self.spark,
            path,
            CLEAN_SALE_SCHEMA,
            "category",
            category,
            below=["export_id"],
        )

    def read_customers(self, *extra_aggs: Column) -> DataFrame:
        """Return each customer's totals and average across exports, plus any extra aggregates."""
        deltas_df = self.spark.read.schema(_STORED_CUSTOMER_SCHEMA).parquet(
            self.customers_path
        )
        sums = (F.sum(name).alias(name) for name in ("sale_rows", "total_amount"))
        return metrics.with_average(
            deltas_df.groupBy("customer_id").agg(*sums, *extra_aggs)
        )

    def read_products(self) -> DataFrame:
        """Read the ``products`` table."""
        return self.spark.read.schema(_STORED_PRODUCT_SCHEMA).parquet(
            self.products.path
        )

    def read_serving(self, table: str) -> DataFrame:
        """Read one of ``SERVING_TABLES`` from its CSV files."""
        return read_written_csv(
            self.spark, self.serving_path(table), SERVING_TABLES[table]
        )


def _export_partition_path(table_path: str, export_id: str | None) -> str:
    if export_id is None:
        return table_path
    # The leading letter stops Spark from inferring the partition value as a number or a date.
    if not re.fullmatch(r"[A-Za-z][\w.-]*", export_id, re.ASCII):
        raise ValueError(
            f"an export id is a letter, then letters, digits or ._-: {export_id!r}"
        )
    return f"{table_path}/export_id={export_id}"
