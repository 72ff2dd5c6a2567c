"""Jobs that take statements through the layers, in one batch or incrementally.

An incremental job that is called again with the same ``warehouse`` carries on from its saved progress,
and reads only the files that its input has gained since.
"""

from datetime import date, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerlake.lakehouse import Lakehouse
from ledgerlake.ledger import (
    ALL_YEARS_LAYOUT,
    GOLD,
    SILVER_COLUMNS,
    UPDATE_KEY,
    ledger_rules,
)
from ledgerlake.operators.event_log import flatten_rule_metrics
from ledgerlake.operators.indicators import indicators_from_raw
from ledgerlake.operators.merge import refresh_gold
from ledgerlake.operators.ordering import with_exclusive_running_total
from ledgerlake.operators.quality import (
    DROP,
    FAILED_UPDATES,
    SCREEN,
    report_failed_updates,
)
from ledgerlake.plans import acquisition
from ledgerlake.plans.inputs import (
    AS_OF,
    location,
    read,
    read_stream,
    split_by_arrival_time,
)
from ledgerlake.sources.landing import land_files
from ledgerlake.sources.tables import Warehouse
from ledgerlake.streaming.bronze import ArchiveBronze, RowBronze
from ledgerlake.streaming.first_seen import (
    deduplicate_ledger,
    report_ignored_corrections,
)
from ledgerlake.streaming.gold import maintain_indicators
from ledgerlake.streaming.silver import SilverLoad


class PlannedInterruption(Exception):
    """Stops a load on purpose, to rehearse its recovery."""


def entity_indicators(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Revenue, expense, result and margin per entity and period, straight from the raw text rows.

    Every update that is left out is stored, with its rule, in the warehouse's table ``failed_updates``.
    """
    result = indicators_from_raw(read(spark, data_dir, "ledger_raw"), as_of)
    report_failed_updates(
        result.failed_updates,
        (warehouse or Warehouse.scratch(spark)).table(FAILED_UPDATES),
    )
    return result.indicators


def gold_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the gold table by the indicators of all clean balances, and give its rows."""
    gold = (warehouse or Warehouse.scratch(spark)).table(GOLD)
    refresh_gold(gold, read(spark, data_dir, "ledger_balances"))
    return gold.read()


def silver_update(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream the new raw updates into silver, typed, deduplicated and checked; give the silver table."""
    return (
        _load_silver(spark, data_dir, as_of, warehouse)
        .table.read()
        .select(*SILVER_COLUMNS)
    )


def silver_rule_log(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream the new raw updates into silver, and give the counts logged so far per update and rule."""
    logged = flatten_rule_metrics(
        _load_silver(spark, data_dir, as_of, warehouse).events.read()
    )
    return logged.selectExpr(
        "event_time AS ingested_at", "rule_name", "rule_action", "passed", "failed"
    )


def triggered_update(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    landing_root: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land the files and take all that are new through the three layers; give the gold table."""
    return _load_files(spark, data_dir, as_of, landing_root, warehouse).gold.read()


def download_to_indicators(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    landing_root: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Download the requested quarters and update all layers, refusing only bad quarters; give the gold table.

    Table ``download_report`` has the reason of every failed request, and the log the rule of every failed update.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    lakehouse = Lakehouse(
        warehouse, rules=ledger_rules(as_of), landing_root=landing_root
    )
    acquisition.quarter_download(
        spark, data_dir, lakehouse.settings.landing_root, warehouse
    )
    lakehouse.update()
    return lakehouse.gold.read()


def configured_update(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    landing_root: str | None = None,
    warehouse: Warehouse | None = None,
    first_run: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Store the settings once, then load all years' layouts under users' own rules in two runs; give silver.

    Lines with an implausible date are screened out before they can claim a key or fail an update.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    rules = ledger_rules(as_of, bad_periods=SCREEN)
    places = {
        "landing_root": landing_root,
        "rule_table": location(data_dir, "quality_rules"),
    }
    Lakehouse(warehouse, rules=rules, layout=ALL_YEARS_LAYOUT, **places).save_settings()
    for files in split_by_arrival_time(
        read(spark, data_dir, "landing_files"), "arrived_at", first_run
    ):
        lakehouse = _deliver_and_update(files, Lakehouse(warehouse))
    return lakehouse.silver.table.read().select(*SILVER_COLUMNS)


def lasting_event_log(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    first_run: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Update twice, rebuild so that a bad date costs only its row, and read from the log what each run did."""
    warehouse = Warehouse.scratch(spark)
    for files in split_by_arrival_time(
        read(spark, data_dir, "landing_files"), "arrived_at", first_run
    ):
        _deliver_and_update(files, Lakehouse(warehouse, rules=ledger_rules(as_of)))
    lenient = Lakehouse(warehouse, rules=ledger_rules(as_of, bad_periods=DROP))
    lenient.rebuild()
    return lenient.log.history()


def rewritten_file_reload(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    landing_root: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update all layers, then take in the files that were delivered again; give the gold rows that this changes."""
    return _load_files(spark, data_dir, as_of, landing_root, warehouse).reload(
        read(spark, data_dir, "landing_files")
    )


def archives_to_indicators(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Take all published archives through the layers, setting bad ones aside; give the gold table."""
    return _load_archives(spark, data_dir, as_of, warehouse).gold.read()


def refused_archives(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Take all published archives through the layers, and list those set aside, each with its reason."""
    lakehouse = _load_archives(spark, data_dir, as_of, warehouse)
    return lakehouse.bronze.set_aside(lakehouse.silver.outcomes())


def checkpoint_resume(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    stop: datetime = datetime(2023, 1, 1),
) -> DataFrame:
    """Rehearse recovery: stop the silver load, crash it after its next rows are written, and let it resume.

    One row per update, with what the log says it read and what the silver table holds of it. The
    figures are those of an undisturbed load.
    """
    warehouse = Warehouse.scratch(spark)
    bronze = RowBronze(warehouse)
    silver = SilverLoad(warehouse, ledger_rules(as_of))
    before_stop, after_stop = split_by_arrival_time(
        read(spark, data_dir, "ledger_raw"), "ingested_at", stop
    )
    bronze.table.append(before_stop)
    silver.run(bronze)
    bronze.table.append(after_stop)
    _simulate_crash_after_write(silver, bronze)
    silver.run(bronze)

    held = silver.table.read().groupBy(*UPDATE_KEY)
    held = held.agg(
        count("*").alias("rows_published"),
        F.sum("closing_balance").alias("published_total"),
    )
    updates = (
        silver.outcomes()
        .select(*UPDATE_KEY, "outcome", "rows_read")
        .join(held, UPDATE_KEY, "left")
        .fillna(0)
    )
    totalled = with_exclusive_running_total(
        updates, "silver_rows", col("rows_published"), order_by=UPDATE_KEY
    )
    return totalled.withColumn(
        "silver_rows", col("silver_rows") + col("rows_published")
    )


def rebuild_from_raw(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Recover the rows of failed updates: let a bad date cost only its row, and rebuild silver and gold.

    Whatever the two tables held before is replaced, and the raw table is only read. Gives the gold table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze = RowBronze(warehouse, location(data_dir, "ledger_raw"))
    lakehouse = Lakehouse(warehouse, bronze, ledger_rules(as_of, bad_periods=DROP))
    lakehouse.rebuild()
    return lakehouse.gold.read()


def stream_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the new raw updates, appending the first row of each unseen key; give all rows kept."""
    raw = read_stream(spark, data_dir, "ledger_raw")
    return deduplicate_ledger(raw, warehouse or Warehouse.scratch(spark)).read()


def stream_ignored_corrections(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream the new raw updates, and give all corrected amounts so far that silver would discard."""
    raw = read_stream(spark, data_dir, "ledger_raw")
    return report_ignored_corrections(
        raw, warehouse or Warehouse.scratch(spark), as_of
    ).read()


def stream_indicators(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the new clean balances into running totals, and give the gold table that they keep current."""
    balances = read_stream(spark, data_dir, "ledger_balances")
    return maintain_indicators(balances, warehouse or Warehouse.scratch(spark)).read()


def _load_silver(
    spark: SparkSession, data_dir: str, as_of: date | None, warehouse: Warehouse | None
) -> SilverLoad:
    warehouse = warehouse or Warehouse.scratch(spark)
    silver = SilverLoad(warehouse, ledger_rules(as_of))
    silver.run(RowBronze(warehouse, location(data_dir, "ledger_raw")))
    return silver


def _load_files(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None,
    landing_root: str | None,
    warehouse: Warehouse | None,
) -> Lakehouse:
    lakehouse = Lakehouse(
        warehouse or Warehouse.scratch(spark),
        rules=ledger_rules(as_of),
        landing_root=landing_root,
    )
    return _deliver_and_update(read(spark, data_dir, "landing_files"), lakehouse)


def _deliver_and_update(files: DataFrame, lakehouse: Lakehouse) -> Lakehouse:
    land_files(files, lakehouse.settings.landing_root)
    lakehouse.update()
    return lakehouse


def _load_archives(
    spark: SparkSession, data_dir: str, as_of: date | None, warehouse: Warehouse | None
) -> Lakehouse:
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze = ArchiveBronze(warehouse, read_stream(spark, data_dir, "quarter_archives"))
    lakehouse = Lakehouse(warehouse, bronze, ledger_rules(as_of))
    lakehouse.update()
    return lakehouse


def _simulate_crash_after_write(silver: SilverLoad, bronze: RowBronze) -> None:
    def interrupt(batch_id: int) -> None:
        raise PlannedInterruption(
            f"batch {batch_id} is written but not recorded as done"
        )

    try:
        silver.run(bronze, after_rows=interrupt)
    except StreamingQueryException as error:
        if PlannedInterruption.__name__ not in str(error):
            raise
