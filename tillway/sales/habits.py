"""Cohort retention and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    isnotnull,
    lit,
    months_between,
    posexplode,
    sequence,
    size,
    sort_array,
    trunc,
    unix_date,
)

from tillway.plans.sizing import broadcast_if_small
from tillway.plans.workspace import materialize, materialize_with_metrics

MIN_PAIR_BASKETS = 2


def customer_retention(sales_df: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort.

    Sales are aggregated to one row per customer and month before cohorts are assigned, so
    high-volume accounts do not skew the window.
    """
    by_customer_month = sales_df.groupBy(
        "customer_id", trunc("transaction_date", "month").alias("sale_month")
    )
    first_month = F.min("sale_month").over(Window.partitionBy("customer_id"))
    activity_df, [last_month_epoch_day] = materialize_with_metrics(
        by_customer_month.agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "sale_month")
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue")),
        F.max(unix_date("sale_month")),
    )
    cohort_age = months_between(
        date_from_unix_date(lit(last_month_epoch_day or 0)), "cohort_month"
    ).cast("int")
    spine_df = activity_df.filter(col("sale_month") == col("cohort_month")).select(
        "cohort_month",
        explode(sequence(lit(0), cohort_age)).alias("months_on"),
        col("customers").alias("cohort_customers"),
    )
    spine_df = spine_df.withColumn(
        "sale_month", add_months("cohort_month", "months_on")
    )
    active_customers = coalesce("customers", lit(0))
    return spine_df.join(activity_df, ["cohort_month", "sale_month"], "left").select(
        "cohort_month",
        "sale_month",
        "cohort_customers",
        active_customers.alias("active_customers"),
        (active_customers / col("cohort_customers")).alias("retention"),
        coalesce("revenue", lit(0.0)).alias("revenue"),
    )


def products_bought_together(
    sales_df: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A basket is the set of non-null products for one transaction ID, customer and date, so
    duplicate rows have no effect and the product catalogue bounds its size. Identical baskets are
    grouped before pairs are generated, and pairs are partially aggregated before the shuffle.
    """
    baskets_df, [total_baskets] = materialize_with_metrics(
        sales_df.filter(isnotnull("product"))
        .groupBy("transaction_id", "customer_id", "transaction_date")
        .agg(sort_array(collect_set("product")).alias("products"))
        .groupBy("products")
        .count(),
        F.sum("count"),
    )
    product_counts_df = baskets_df.select(explode("products").alias("product"), "count")
    product_counts_df = broadcast_if_small(
        materialize(product_counts_df.groupBy("product").agg(F.sum("count")))
    )
    remaining_products = F.slice("products", col("place") + 2, size("products"))
    pairs_df = (
        baskets_df.select("*", posexplode("products").alias("place", "product_a"))
        .select("product_a", explode(remaining_products).alias("product_b"), "count")
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("pair_baskets"))
        .filter(col("pair_baskets") >= min_baskets)
    )
    lift = (
        col("pair_baskets") / col("baskets_a") * (total_baskets or 0) / col("baskets_b")
    )
    return (
        pairs_df.join(product_counts_df.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts_df.toDF("product_b", "baskets_b"), "product_b")
        .select(*pairs_df.columns, "baskets_a", "baskets_b", lift.alias("lift"))
    )
