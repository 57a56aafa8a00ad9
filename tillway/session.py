"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillway.sources.writers import TIMESTAMP_STATS_CONF

_DEFAULT_CONF = {
    # The time zone only affects how timestamps are displayed; results do not depend on it.
    "spark.sql.session.timeZone": "UTC",
    **TIMESTAMP_STATS_CONF,
    # Prevent long-running streams from accumulating checkpoints of completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each expression's call site slows down plans that are rebuilt for every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using the cluster's master, memory and shuffle partition settings."""
    conf = {**_DEFAULT_CONF, **(extra_conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
