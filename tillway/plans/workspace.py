"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillway.sources import filesystem

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillway-"))
    return sc.getCheckpointDir()


def create_working_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the shared one. It is removed when the application ends."""
    return filesystem.create_temp_dir(spark, get_shared_dir(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so several actions can reuse the result."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """``materialize`` a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(f"figure_{i}") for i, metric in enumerate(metrics)]
    return materialize(df.observe(observation, *aliased_metrics)), list(
        observation.get.values()
    )
