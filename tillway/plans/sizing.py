"""Target parallelism and broadcast hints based on measured size.

Spark estimates a materialized or derived DataFrame at the size of its source, often far too high.
With that estimate, a join against a few dozen rows would shuffle the large side on a skewed key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from tillway.functions.measures import sum_or_zero

MAX_BROADCAST_BYTES = 64 << 20
_FIELD_BYTES = 8


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps the cluster busy, even while it is still scaling up."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for each row's in-memory size in bytes. Assumes a flat schema."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(_FIELD_BYTES * (len(df.columns) + 1))
    return sum(
        (coalesce(octet_length(name), lit(0)) for name in variable_width_cols),
        fixed_bytes,
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame with a flat schema. Triggers a Spark job."""
    return df.agg(sum_or_zero(row_bytes(df))).first()[0]


def fits_broadcast(size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast threshold."""
    return size <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, measuring it if ``size`` is omitted.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles skew.
    """
    can_broadcast = fits_broadcast(measure_size_bytes(df) if size is None else size)
    return broadcast(df) if can_broadcast else df
