"""Jobs that merge incoming rows into published tables and track corrections and late-arriving data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgerlake.ledger import GOLD, KEY, UPDATE_KEY
from ledgerlake.operators import merge
from ledgerlake.operators.changes import SILVER_BY_COMMIT, append_commits, read_changes
from ledgerlake.operators.revisions import (
    BALANCE_HISTORY,
    compute_arrival_lags,
    balance_history,
    compute_correction_impact,
    compute_vintages,
)
from ledgerlake.plans.inputs import AS_OF, read, split_by_arrival_time
from ledgerlake.sources.tables import Table, Warehouse

_STANDING_ROW = [*KEY, "closing_balance", "source_file", "ingested_at"]


def change_feed(
    spark: SparkSession,
    data_dir: str,
    since: datetime | int | None = datetime(2018, 1, 1),
    until: datetime | int | None = datetime(2019, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write silver as a series of commits and return the rows inserted in a timestamp or version range."""
    silver = (warehouse or Warehouse.scratch(spark)).table(SILVER_BY_COMMIT)
    append_commits(silver, read(spark, data_dir, "ledger_balances"))
    return read_changes(silver, silver.scan().select(*UPDATE_KEY), since, until)


def silver_insert_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Insert raw rows with new keys into a copy of silver and return the merged table with each row's origin."""
    silver = _copy_silver_table(spark, data_dir, warehouse)
    merge.insert_new_keys(silver, read(spark, data_dir, "ledger_raw"), as_of)
    origin = when(col("last_change") == merge.INSERT, "inserted").otherwise("existing")
    return silver.read().select(*_STANDING_ROW, origin.alias("origin"))


def restatement_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert the latest valid amounts into a copy of silver and return the table with each row's merge outcome."""
    silver = _copy_silver_table(spark, data_dir, warehouse)
    merge.upsert_restatements(silver, read(spark, data_dir, "ledger_raw"), as_of)
    change = col("last_change")
    outcome = (
        when(change == merge.INSERT, "inserted")
        .when(change == merge.UPDATE, "updated")
        .otherwise("unchanged")
    )
    return silver.read().select(
        *_STANDING_ROW, outcome.alias("outcome"), "previous_balance"
    )


def statement_replace(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fully replace resubmitted statements in a copy of silver and return the inserts, updates and deletes."""
    silver = _copy_silver_table(spark, data_dir, warehouse)
    return merge.replace_statements(silver, read(spark, data_dir, "ledger_raw"), as_of)


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    last_refresh: datetime = datetime(2019, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert and return the gold rows affected by balances ingested since ``last_refresh``.

    A missing or empty gold table is first initialized from the balances ingested before that time.
    """
    balances = read(spark, data_dir, "ledger_balances")
    prior_balances, new_balances = split_by_arrival_time(
        balances, "ingested_at", last_refresh
    )
    gold = (warehouse or Warehouse.scratch(spark)).table(GOLD)
    if gold.read().isEmpty():
        merge.refresh_gold(gold, prior_balances)
    return merge.refresh_gold_incrementally(gold, balances, new_balances)


def balance_versions(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return the version history (SCD Type 2) of every balance."""
    history = (warehouse or Warehouse.scratch(spark)).table(BALANCE_HISTORY)
    history.replace(balance_history(read(spark, data_dir, "ledger_raw"), as_of))
    return history.read()


def restatement_impact(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Compute how each statement's revenue and expense would change if corrections were applied."""
    return compute_correction_impact(read(spark, data_dir, "ledger_raw"), as_of)


def indicator_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time version of each gold row for every update that affected it, with the source files."""
    return compute_vintages(read(spark, data_dir, "ledger_balances"))


def late_arrival_report(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Report statement arrival lag per period, to show when a period's indicators become reliable."""
    return compute_arrival_lags(read(spark, data_dir, "ledger_raw"), as_of)


def _copy_silver_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Table:
    return merge.init_merge_table(
        read(spark, data_dir, "ledger_balances"), warehouse or Warehouse.scratch(spark)
    )
