"""Capture physical plans and task metrics for a block of code from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

# Operators that compare all pairs of rows or serialize rows to Python workers.
_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@dataclass
class ExecutionMetrics:
    """Executed physical plans and their task metrics."""

    plans: list[str] = field(default_factory=list)
    tasks: list[dict] = field(default_factory=list)

    @property
    def rows_scanned(self) -> int:
        """Number of rows read from files, excluding generated rows."""
        input_metrics = (task["Input Metrics"] for task in self.tasks)
        return sum(
            metrics["Records Read"]
            for metrics in input_metrics
            if metrics["Bytes Read"]
        )

    @property
    def rows_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    @property
    def bytes_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self.tasks
        )

    @property
    def rows_written(self) -> int:
        return sum(task["Output Metrics"]["Records Written"] for task in self.tasks)

    @property
    def most_rows_into_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )

    @property
    def unscalable_operators(self) -> list[str]:
        return [name for name in _UNSCALABLE_OPERATORS if self.used(name)]

    def used(self, plan_fragment: str) -> bool:
        return any(plan_fragment in plan for plan in self.plans)


def _drain_listener_bus(spark: SparkSession) -> None:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield an ``ExecutionMetrics`` instance that is populated when the block exits."""
    [log_path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "*.inprogress"
    )
    _drain_listener_bus(spark)
    metrics = ExecutionMetrics()
    start_offset = log_path.stat().st_size
    yield metrics
    _drain_listener_bus(spark)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        events = [json.loads(line) for line in log_file if line.startswith(b'{"Event"')]
    metrics.plans = [
        plan for event in events if (plan := event.get("physicalPlanDescription"))
    ]
    metrics.tasks = [task for event in events if (task := event.get("Task Metrics"))]
