"""Streaming data quality alerts, computed from the event log over sliding 24-hour windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when, window

from ledgerlake.ledger import SILVER
from ledgerlake.operators.dedup import first_per_new_key
from ledgerlake.operators.event_log import (
    get_complete_rule_entries,
    filter_table_events,
    failure_rate,
)
from ledgerlake.operators.merge import upsert
from ledgerlake.operators.quality import FAIL
from ledgerlake.operators.staging import checkpoint_rows
from ledgerlake.sources.tables import Partition, TableSpec, Warehouse
from ledgerlake.streaming.runner import run_available_now

CRITICAL = "critical"
WARNING = "warning"
WITHDRAWN = "withdrawn"

EVENT_RULE_COUNTS = TableSpec(
    "rule_counts",
    layer="log",
    comment="The rule counts of each logged event, once, however often the event was stored.",
    columns="event_id bigint, rule_index int, event_time timestamp_ntz, source_id bigint, rule_name string, "
    "rule_action string, passed bigint, failed bigint",
    partition=Partition(
        "event_month", "date", "trunc(CAST(event_time AS DATE), 'month')"
    ),
    batched=True,
)

ALERTS = TableSpec(
    "quality_alerts",
    layer="log",
    comment="Days in which a rule failed too often. An alert that late events undid is marked withdrawn.",
    columns="source_id bigint, rule_name string, window_start timestamp_ntz, passed bigint, failed bigint, "
    "failure_rate double, severity string",
    partition=Partition(
        "window_month", "date", "trunc(CAST(window_start AS DATE), 'month')"
    ),
)

_ALERT_KEY = ["source_id", "rule_name", "window_start"]


class QualityAlerts:
    """Monitors one table's rule counts in 24-hour windows that slide every six hours.

    A window is critical if any row violated a fail rule, and a warning if the failure rate exceeds
    ``threshold``. No watermark is set, because late events must always count toward their windows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str = SILVER.name,
        threshold: float = 0.05,
    ):
        self.table = warehouse.table(ALERTS)
        self._entries = warehouse.table(EVENT_RULE_COUNTS)
        self._table_name = table_name
        self._threshold = threshold

    def run(self, event_stream: DataFrame) -> None:
        """Store the rule counts of new events, then raise, update or withdraw alerts for the affected windows."""
        run_available_now(
            filter_table_events(event_stream, self._table_name),
            self._entries.progress(),
            self._count,
        )
        run_available_now(
            self._windows(self._entries.stream()),
            self.table.progress(),
            self._revise,
            "update",
        )

    def active(self) -> DataFrame:
        """Return the alerts that have not been withdrawn."""
        return self.table.read().filter(col("severity") != WITHDRAWN)

    def _count(self, events: DataFrame, batch_id: int) -> None:
        """Write deduplicated rule counts. Duplicates share an event time, so only the batch's months are scanned."""
        existing = self._entries.scan_before(
            batch_id, self._entries.partitions_of(events)
        )
        entries = get_complete_rule_entries(events, self._table_name).select(
            *self._entries.columns
        )
        self._entries.write_batch(
            first_per_new_key(
                entries, existing, ["event_id", "rule_index"], ["event_time"]
            ),
            batch_id,
        )

    def _windows(self, entries: DataFrame) -> DataFrame:
        totals = entries.groupBy(
            "source_id", "rule_name", window("event_time", "24 hours", "6 hours")
        ).agg(
            F.sum("passed").alias("passed"),
            F.sum("failed").alias("failed"),
            bool_or((col("rule_action") == FAIL) & (col("failed") > 0)).alias("fatal"),
        )
        rate = failure_rate(col("passed"), col("failed"))
        severity = (
            when(col("fatal"), CRITICAL)
            .when(rate > self._threshold, WARNING)
            .otherwise(WITHDRAWN)
        )
        alerts = totals.withColumns(
            {
                "window_start": col("window.start"),
                "failure_rate": rate,
                "severity": severity,
            }
        )
        return alerts.select(*self.table.columns)

    def _revise(self, updates: DataFrame, batch_id: int) -> None:
        updates = checkpoint_rows(updates)
        is_withdrawn = col("severity") == WITHDRAWN
        withdrawals = updates.filter(is_withdrawn).join(
            self.table.read_near(updates), _ALERT_KEY, "left_semi"
        )
        upsert(
            self.table,
            checkpoint_rows(updates.filter(~is_withdrawn).unionByName(withdrawals)),
            _ALERT_KEY,
        )
