"""Row numbering, top-k and latest-n. Total orderings keep results independent of partitioning."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_micros,
)

from tillway.plans.sizing import get_target_parallelism
from tillway.plans.workspace import materialize_with_metrics

# ``monotonically_increasing_id`` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1
# Target limit on the number of candidate rows merged by the final top-k task.
_MAX_CANDIDATES = 10_000_000


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "row_no"
) -> DataFrame:
    """Prepend a global, 1-based row number column in the given sort order.

    Rows are range-partitioned and sorted, then numbered within each partition, offset by the sizes
    of the preceding partitions. Only the partition sizes are collected to the driver.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    sorted_df, [max_part_id] = materialize_with_metrics(
        df.orderBy(*order_by).withColumns(position_cols), F.max("_part")
    )
    sizes = dict(sorted_df.groupBy("_part").count().collect()) if max_part_id else {}
    offsets = list(
        accumulate(
            (sizes.get(part_id, 0) for part_id in range(max_part_id or 0)), initial=1
        )
    )
    row_number = lit(offsets)[col("_part")] + col("_position")
    return sorted_df.select(row_number.cast("int").alias(output_col), *df.columns)


def measure_sort_order(measure: str, key: str, ascending: bool = False) -> list[Column]:
    """Build a sort order on a measure, breaking ties by ascending key, with nulls last."""
    direction = asc_nulls_last if ascending else desc_nulls_last
    return [direction(measure), asc_nulls_last(key)]


def rank_by(
    df: DataFrame, measure: str, key: str, ascending: bool = False
) -> DataFrame:
    """Sort all rows by a measure, descending by default, and add ``rank_no``."""
    return with_row_number(df, measure_sort_order(measure, key, ascending), "rank_no")


def _take_ordered(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top k rows without a full sort by merging each partition's top k in one task.

    Partitions are coalesced to keep the final merge small on tables with very many files.
    """
    num_partitions = max(
        get_target_parallelism(df.sparkSession), _MAX_CANDIDATES // max(k, 1)
    )
    return df.coalesce(num_partitions).orderBy(*order_by).limit(k)


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, output_col: str = "rank_no"
) -> DataFrame:
    """Return the top k rows in the given order, numbered from 1."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return _take_ordered(df, order_by, k).select(row_number.alias(output_col), "*")


def top_k_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    k: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the top k rows per group, numbered from 1 within each group.

    For k up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task emits only its local
    top k per group, which shrinks skewed groups before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [column for column in df.columns if column != group_col]
    return df.select(group_col, row_number.alias(output_col), *other_cols).filter(
        col(output_col) <= k
    )


def newest_first(columns: Sequence[str], time_col: str = "timestamp") -> list[Column]:
    """Build a sort order of time descending, then the other columns ascending, with nulls last."""
    return [
        desc_nulls_last(time_col),
        *(asc_nulls_last(c) for c in columns if c != time_col),
    ]


def newest_row(columns: Sequence[str], time_col: str = "timestamp") -> Column:
    """Aggregate to a struct of the first row by ``newest_first``. Timestamps must be non-null."""
    fields = [(-unix_micros(time_col)).alias("_age")]
    for name in columns:
        fields += [isnull(name).alias(f"_no_{name}"), col(name)]
    return F.min(struct(*fields))


def get_latest_rows(df: DataFrame, n: int, time_col: str = "timestamp") -> DataFrame:
    """Return the latest n rows, newest first, numbered in ``row_no``."""
    return top_k(df, newest_first(df.columns, time_col), n, "row_no")


def get_latest_rows_ascending(
    df: DataFrame, n: int, time_col: str = "timestamp"
) -> DataFrame:
    """Return the same rows as ``get_latest_rows`` in reverse (chronological) order."""
    tiebreakers = [
        desc_nulls_first(column) for column in df.columns if column != time_col
    ]
    row_number = F.row_number().over(
        Window.orderBy(asc_nulls_first(time_col), *tiebreakers)
    )
    latest_df = _take_ordered(df, newest_first(df.columns, time_col), n)
    return latest_df.select(row_number.alias("row_no"), "*")


def preview(df: DataFrame, n: int = 20) -> list[dict]:
    """Return the first n rows as dicts for logging or console output."""
    return [row.asDict() for row in df.take(n)]
