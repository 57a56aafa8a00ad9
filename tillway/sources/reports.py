"""Concurrent writes of a report's result tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillway.plans.execution import run_concurrently
from tillway.sources.writers import overwrite_and_read_table

# Maps each report table's name to the function that builds it.
Panels = Mapping[str, Callable[[], DataFrame]]


def write_report_tables(
    spark: SparkSession, output_dir: str, builders: Panels
) -> dict[str, DataFrame]:
    """Build and write all tables concurrently to ``output_dir/<name>``, then read them back."""

    def build_and_write(name: str) -> DataFrame:
        return overwrite_and_read_table(builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(build_and_write, name) for name in builders)
            ),
        )
    )
