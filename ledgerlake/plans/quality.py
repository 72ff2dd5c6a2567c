"""Data quality jobs that cast, validate, profile and reconcile the raw rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.ledger import RAW_KEY, SILVER_COLUMNS, UPDATE_KEY, with_typed_fields
from ledgerlake.operators import raw_audit
from ledgerlake.operators.event_log import explode_rule_entries
from ledgerlake.operators.file_groups import find_file_groups
from ledgerlake.operators.profiling import (
    profile_columns,
    estimate_key_counts,
    profile_value_patterns,
)
from ledgerlake.operators.repair import find_id_variants, repair_dropped_rows
from ledgerlake.operators.revisions import count_period_mismatches
from ledgerlake.operators.trends import find_opening_mismatches
from ledgerlake.operators.user_rules import evaluate_rules
from ledgerlake.plans.inputs import AS_OF, read
from ledgerlake.sources.tables import Warehouse


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw row to the ledger schema, keeping lineage columns. Unparseable values become null."""
    return with_typed_fields(read(spark, data_dir, "ledger_raw")).select(
        "row_id", *SILVER_COLUMNS
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per entity, period and account, with the key's row count and distinct amount count."""
    return raw_audit.deduplicate_with_counts(read(spark, data_dir, "ledger_raw"))


def expect_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Log pass/fail counts of deduplicated rows per update and rule, then read them back from the log."""
    events = (warehouse or Warehouse.scratch(spark)).table(raw_audit.RULE_COUNT_LOG)
    events.replace(
        raw_audit.build_rule_count_events(read(spark, data_dir, "ledger_raw"), as_of)
    )
    metrics = explode_rule_entries(events.read())
    return metrics.selectExpr(
        "event_time AS ingested_at", "rule_name", "rule_action", "passed", "failed"
    )


def expect_fail(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the updates whose dates are all plausible and return each update's outcome and first invalid row."""
    valid_table = (warehouse or Warehouse.scratch(spark)).table(raw_audit.VALIDATED_RAW)
    outcomes = raw_audit.validate_update_periods(
        read(spark, data_dir, "ledger_raw"), valid_table, as_of
    )
    return outcomes.select(
        *UPDATE_KEY,
        "outcome",
        "row_count",
        "violations",
        "first_bad_row_id",
        "bad_value",
        "bad_file"
    )


def expect_drop_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split deduplicated rows into valid and quarantine tables; return the raw quarantined rows and failed rules."""
    tables = raw_audit.split_by_drop_rules(
        read(spark, data_dir, "ledger_raw"), warehouse or Warehouse.scratch(spark)
    )
    return tables.others.read().select(
        "row_id", *RAW_KEY, "vl_saldo_final", "source_file", "broken_rules"
    )


def custom_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the typed rows that pass and fail each user-defined rule. Invalid rules are logged with a reason."""
    typed_rows = with_typed_fields(read(spark, data_dir, "ledger_raw")).select(
        *SILVER_COLUMNS
    )
    return evaluate_rules(typed_rows, read(spark, data_dir, "quality_rules")).drop(
        "problem"
    )


def shadowed_valid_rows(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Find valid rows excluded from silver because deduplication kept an earlier invalid row with the same key."""
    return raw_audit.find_shadowed_rows(read(spark, data_dir, "ledger_raw"), as_of)


def file_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Reconcile each source file's row count against its rejected, duplicate, dropped and published rows."""
    return raw_audit.reconcile_files(read(spark, data_dir, "ledger_raw"), as_of)


def quarantine_repair(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Repair dropped rows with lenient ID and amount parsing and return those that could be added to silver."""
    return repair_dropped_rows(read(spark, data_dir, "ledger_raw"), as_of)


def entity_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map entity ID format variants, which split an entity's indicators, to their canonical form."""
    return find_id_variants(read(spark, data_dir, "ledger_raw"))


def opening_balance_breaks(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Find opening balances that differ from the prior close, suggesting a typo or an unreported correction."""
    return find_opening_mismatches(read(spark, data_dir, "ledger_raw"), as_of)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column per update to detect missing columns and data drift."""
    return profile_columns(read(spark, data_dir, "ledger_raw"))


def value_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ID, date, code and amount formats per ingestion year to show what the parsers must support."""
    return profile_value_patterns(read(spark, data_dir, "ledger_raw"))


def period_folder_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each file whose period does not match the quarter of the file's folder."""
    return count_period_mismatches(read(spark, data_dir, "ledger_raw"))


def linked_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source files that share keys, directly or transitively, so they can be reprocessed together."""
    return find_file_groups(read(spark, data_dir, "ledger_raw"))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entities and keys per update, and cumulative distinct keys, using mergeable sketches."""
    return estimate_key_counts(read(spark, data_dir, "ledger_raw"))
