"""Event log monitoring jobs: quality dashboard, trends, run summaries, outages and alerts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.ledger import SILVER
from ledgerlake.operators import event_log
from ledgerlake.plans.inputs import read, read_stream
from ledgerlake.sources.tables import Warehouse
from ledgerlake.streaming.alerts import QualityAlerts


def quality_history(
    spark: SparkSession, data_dir: str, table_name: str = SILVER.name
) -> DataFrame:
    """Return all rule counts logged for a table, newest first, for the quality dashboard."""
    return event_log.quality_history(_read_events(spark, data_dir), table_name)


def quality_rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per logged event and rule, including the failure rate."""
    return event_log.flatten_rule_metrics(_read_events(spark, data_dir))


def rule_failure_trend(
    spark: SparkSession, data_dir: str, table_name: str = SILVER.name
) -> DataFrame:
    """Compare the daily failure rate per source and rule with the rate over the previous seven days."""
    return event_log.failure_trend(_read_events(spark, data_dir), table_name)


def update_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged update's duration, final state, and written and dropped row counts."""
    return event_log.summarize_runs(_read_events(spark, data_dir))


def update_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive update failures per source and report how long its tables were stale."""
    return event_log.find_outages(_read_events(spark, data_dir))


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    table_name: str = SILVER.name,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream new log events to update the alert table and return the active alerts."""
    alerts = QualityAlerts(warehouse or Warehouse.scratch(spark), table_name)
    alerts.run(read_stream(spark, data_dir, "run_events"))
    return alerts.active()


def event_log_scan(
    spark: SparkSession, data_dir: str, table_name: str = SILVER.name
) -> DataFrame:
    """Return the raw events for one table."""
    return event_log.filter_table_events(
        read(spark, data_dir, "run_events"), table_name
    )


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event log, deduplicated and sorted newest first."""
    return event_log.sort_newest_first(read(spark, data_dir, "run_events").distinct())


def event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the state, error and row counts from each event's JSON details into typed columns."""
    return event_log.with_details(
        read(spark, data_dir, "run_events").select("event_id", "details"),
        state=(event_log.STATE, "string"),
        error=(event_log.ERROR, "string"),
        output_rows=(event_log.OUTPUT_ROWS, "long"),
        dropped_rows=(event_log.DROPPED_ROWS, "long"),
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "run_events")
