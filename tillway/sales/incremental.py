"""Incremental loading of new exports into the sales lake.

Each step is idempotent, so an interrupted load can be recovered by rerunning the same command.
"""

import logging
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    col,
    collect_set,
    sort_array,
    unix_date,
    when,
)

from tillway.functions.keys import row_hash
from tillway.operators.sets import find_new_rows
from tillway.operators.timeseries import build_time_range_filter
from tillway.plans.execution import cached, run_concurrently
from tillway.sales.batch import read_exports, write_customer_totals, write_rankings
from tillway.sales.cleaning import clean_sales
from tillway.sales.lake import (
    BASE_EXPORT_ID,
    SalesLake,
    customer_deltas,
    product_deltas,
)
from tillway.sales.schema import CLEAN_SALE_SCHEMA
from tillway.sources import filesystem
from tillway.sources.text_partitions import write_text_partitioned
from tillway.sources.writers import write_sorted

log = logging.getLogger(__name__)

# Above this many export partitions, ``avg_transaction`` is compacted to one row per customer.
MAX_CUSTOMER_PARTS = 32


def run_sales_merge(
    spark: SparkSession, source: str, root: str, export_id: str
) -> None:
    """Merge a new CSV export into both clean tables and the curated tables."""
    lake = SalesLake(spark, root)
    merge_export(read_exports(spark, source), lake, export_id)
    new_sales_df = lake.read_clean(export_id).select(CLEAN_SALE_SCHEMA.names)
    run_concurrently(
        spark,
        lambda: write_text_partitioned(
            new_sales_df, lake.by_category_path(export_id), "category"
        ),
        lambda: refresh_curated(lake, export_id),
    )


def merge_export(raw_df: DataFrame, lake: SalesLake, export_id: str) -> None:
    """Append an export's clean sales to the clean table, skipping rows that already exist.

    There is no unique key, so rows are compared on all columns, and only for the dates in the
    export. Existing files are never rewritten. An ID already used by another export is rejected.
    """
    if export_id == BASE_EXPORT_ID:
        raise ValueError(
            f"the export id {BASE_EXPORT_ID!r} is reserved for full rebuilds"
        )
    partition_path = lake.clean_path(export_id)

    with cached(clean_sales(raw_df)) as incoming_df:
        checksum_expr = bit_xor(row_hash(CLEAN_SALE_SCHEMA.names))
        sale_days_expr = sort_array(collect_set(unix_date("transaction_date")))
        sale_days, checksum = incoming_df.agg(sale_days_expr, checksum_expr).first()
        marker = f"_merged-{checksum}"
        existing_markers = filesystem.glob_names(
            lake.spark, f"{partition_path}/_merged-*"
        )
        if marker in existing_markers:
            log.info("export %s is already in %s", export_id, lake.root)
            return
        if existing_markers:
            raise ValueError(
                f"the export id {export_id!r} is taken by an export with other rows"
            )

        date_filter = build_time_range_filter(
            "transaction_date", [(day, day) for day in sale_days], "day"
        )
        existing_df = lake.read_clean().filter(
            (col("export_id") != export_id) & date_filter
        )
        write_sorted(
            find_new_rows(incoming_df, existing_df), partition_path, "transaction_date"
        )
    filesystem.touch(lake.spark, f"{partition_path}/{marker}")


def refresh_curated(lake: SalesLake, export_id: str) -> None:
    """Incrementally update the curated tables using only the rows a merged export added."""
    new_sales_df = lake.read_clean(export_id)

    def refresh_products() -> None:
        lake.products.merge_load(product_deltas(new_sales_df), export_id)
        write_rankings(lake)

    run_concurrently(
        lake.spark,
        refresh_products,
        lambda: _append_customer_totals(new_sales_df, lake, export_id),
    )


def _append_customer_totals(
    new_sales_df: DataFrame, lake: SalesLake, export_id: str
) -> None:
    """Write an export's per-customer totals and compact the table when needed."""
    spark = lake.spark
    table_path = lake.customers_path
    if not filesystem.exists(spark, f"{lake.clean_path(export_id)}/_folded"):
        write_sorted(
            customer_deltas(new_sales_df),
            f"{table_path}/export_id={export_id}",
            "customer_id",
        )
    partitions = filesystem.glob_names(spark, f"{table_path}/export_id=*")
    if len(partitions) > MAX_CUSTOMER_PARTS or not filesystem.exists(
        spark, f"{table_path}/_complete"
    ):
        compact_customers(lake)


def compact_customers(lake: SalesLake) -> None:
    """Compact ``avg_transaction`` to one row per customer.

    The table is rebuilt from two columns of the clean table, so an interruption loses no data.
    """
    markers = filesystem.glob_paths(
        lake.spark, f"{lake.clean_path()}/export_id=*/_merged-*"
    )
    merged_ids = [dirname(marker).rpartition("=")[2] for marker in markers]
    for export_id in merged_ids:
        filesystem.touch(lake.spark, f"{lake.clean_path(export_id)}/_folded")
    write_customer_totals(
        lake.read_clean().filter(col("export_id").isin(BASE_EXPORT_ID, *merged_ids)),
        lake,
    )


def read_sales_with_new_flag(lake: SalesLake, export_id: str) -> DataFrame:
    """Read the full clean table, with ``is_new`` flagging the rows added by the given export."""
    is_new = col("export_id") == export_id
    return lake.read_clean().select(*CLEAN_SALE_SCHEMA.names, is_new.alias("is_new"))


def read_customers_with_change_type(lake: SalesLake, export_id: str) -> DataFrame:
    """Read curated customer metrics, marked inserted, updated or unchanged by the latest export."""
    is_from_export = col("export_id") == export_id
    change_type = (
        when(bool_and(is_from_export), "inserted")
        .when(bool_or(is_from_export), "updated")
        .otherwise("unchanged")
    )
    customers_df = lake.read_customers(change_type.alias("change_kind"))
    return customers_df.select(
        "customer_id", "sale_rows", "avg_transaction_value", "change_kind"
    )
