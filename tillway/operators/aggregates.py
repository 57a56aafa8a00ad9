"""Row counts, grouped aggregations and share-of-total calculations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, grouping, isnotnull, try_divide

from tillway.operators.ranking import with_row_number
from tillway.plans.workspace import materialize


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the number of rows in ``row_count``."""
    return df.agg(count("*").alias("row_count"))


def aggregate_by_dimension(df: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Aggregate by a dimension. Null keys are excluded because they have no chart category."""
    return df.filter(isnotnull(key)).groupBy(key).agg(*measures)


def aggregate_grouping_sets(
    df: DataFrame,
    first_keys: Sequence[str],
    second_keys: Sequence[str],
    *measures: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute the same measures for two disjoint grouping sets over identical input rows."""
    is_second_set = (grouping(first_keys[0]) == 1).alias("_by_second")
    grouped = df.groupingSets([first_keys, second_keys], *first_keys, *second_keys)
    aggregated_df = materialize(grouped.agg(is_second_set, *measures))
    return (
        aggregated_df.filter(~col("_by_second")).drop("_by_second", *second_keys),
        aggregated_df.filter(col("_by_second")).drop("_by_second", *first_keys),
    )


def make_totals_combiner(
    *keys: str, **agg_funcs: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that merges partial totals by key using ``agg_funcs`` (default: sum)."""

    def combine(partials_df: DataFrame) -> DataFrame:
        measures = [name for name in partials_df.columns if name not in keys]
        return partials_df.groupBy(*keys).agg(
            *(agg_funcs.get(m, F.sum)(m).alias(m) for m in measures)
        )

    return combine


def dimension_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values in ascending order, numbered in ``row_no``."""
    return with_row_number(df.select(column).dropna().distinct(), [asc(column)])


def with_share(totals_df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add each row's fraction of the measure's grand total, or null if the total is 0."""
    grand_total = totals_df.agg(F.sum(measure)).scalar()
    return totals_df.withColumn(output_col, try_divide(col(measure), grand_total))
