"""Helpers for concurrent actions, session config overrides and DataFrame caching."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Without this, even a small cached DataFrame keeps the session's full shuffle partition count.
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_cache_lock = Lock()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle.

    Returns results in input order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def with_session_conf(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Apply session settings to a batch or streaming DataFrame without affecting other queries.

    The result is bound to a cloned session, unless the current one already has these settings.
    """
    spark = rows.sparkSession
    if all(spark.conf.get(name, None) == value for name, value in settings.items()):
        return rows
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )
    view_name = f"moving_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    # Spark 4.1 cannot read back a cached micro-batch of sorted state store output, because its
    # sort order references stale columns. Any non-trivial projection drops that ordering.
    cached_df = rows.withColumn("_held", lit(True))
    with _cache_lock, session_setting(rows.sparkSession, _COALESCE_CACHED, "true"):
        cached_df.persist()
    try:
        yield cached_df.drop("_held")
    finally:
        cached_df.unpersist()
