"""Threshold alerts on aggregated metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when


@dataclass(frozen=True)
class AlertRule:
    """Fires alert ``code`` when the ``measure`` column is strictly greater than ``threshold``."""

    code: str
    measure: str
    threshold: int

    def fires(self) -> Column:
        """Return whether the rule fires for each row. A null metric never triggers an alert."""
        return coalesce(col(self.measure) > self.threshold, lit(False))


def evaluate_alert_rules(rules: Sequence[AlertRule]) -> Column:
    """Return an array of ``(alert_no, alert_code, observed, threshold)`` for the rules that fire.

    All rules are evaluated on the same row of metrics, so they share a single aggregation.
    """
    alerts = [
        when(
            rule.fires(),
            struct(
                lit(alert_no).alias("alert_no"),
                lit(rule.code).alias("alert_code"),
                col(rule.measure).cast("long").alias("observed"),
                lit(rule.threshold).cast("long").alias("threshold"),
            ),
        )
        for alert_no, rule in enumerate(rules, start=1)
    ]
    return array_compact(array(*alerts))
