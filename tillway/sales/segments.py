"""Customer segmentation by purchase frequency and average transaction value."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    least,
    lit,
    ln,
    rint,
    stddev_pop,
    struct,
)

from tillway.operators.clustering import fit_centres, nearest_centre
from tillway.plans.workspace import materialize_with_metrics
from tillway.sales.metrics import customer_totals, with_average

NUM_SEGMENTS = 5
# Floating-point sums vary slightly between runs. Round to this precision to remove that noise.
_DECIMALS = 9


def _standardize_features(
    customers_df: DataFrame, features: dict[str, Column]
) -> DataFrame:
    """Materialize the customers and add each feature's z-score, or 0 if it has no variance."""
    customers_df, feature_stats = materialize_with_metrics(
        customers_df, *(struct(avg(f), stddev_pop(f)) for f in features.values())
    )
    scaled_features = {}
    for (name, feature), (mean, stddev) in zip(features.items(), feature_stats):
        has_variance = stddev is not None and round(stddev, _DECIMALS) > 0
        fixed_point_score = (
            rint((feature - mean) / stddev * 10**_DECIMALS)
            if has_variance
            else lit(0.0)
        )
        scaled_features[name] = fixed_point_score / 10**_DECIMALS
    return customers_df.withColumns(scaled_features)


def customer_segments(
    sales_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Each customer's ``sale_rows``, ``avg_transaction_value`` and ``segment``.

    Segments are k-means clusters of the two figures' standardized logarithms. They are numbered
    from 1 by their mean transaction value, so the last holds the biggest spenders.
    """
    customer_cols = ["customer_id", "sale_rows", "avg_transaction_value"]
    customers_df = with_average(customer_totals(sales_df)).select(customer_cols)
    finite_value = least("avg_transaction_value", lit(sys.float_info.max))
    features_df = _standardize_features(
        customers_df, {"x": ln("sale_rows"), "y": ln(finite_value)}
    )

    centres = fit_centres(features_df, num_segments)
    if not centres:
        return customers_df.withColumn("segment", lit(None).cast("int"))
    cluster = nearest_centre(col("x"), col("y"), centres)["cluster"]
    avg_value_by_cluster = dict(
        features_df.groupBy(cluster).agg(avg("avg_transaction_value")).collect()
    )
    sorted_clusters = sorted(
        avg_value_by_cluster,
        key=lambda index: (avg_value_by_cluster[index], centres[index]),
    )
    segment = array_position(lit(sorted_clusters), cluster).cast("int")
    return features_df.select(*customer_cols, segment.alias("segment"))
