"""Expressions that compare, hash and bucket rows by their columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equality join condition between two aliased DataFrames."""
    return all_of(
        col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
        for key in join_keys
    )


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash that, unlike plain ``xxhash64``, encodes which columns are null."""
    hash_inputs = [expr for name in columns for expr in (col(name), isnull(name))]
    return xxhash64(lit(seed), *hash_inputs)


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Map each value of a column to a deterministic bucket in ``[0, num_buckets)``."""
    return pmod(F.hash(column), lit(num_buckets))
