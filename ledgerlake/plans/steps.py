"""Individual pipeline steps that run in isolation, for debugging unexpected results."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerlake.functions.accounts import account_class, class_name
from ledgerlake.functions.parsing import parse_amount, normalize_decimal_separator
from ledgerlake.ledger import (
    ACCOUNT_RULE,
    AMOUNT_RULE,
    DROP_RULES,
    ENTITY_RULE,
    GOLD,
    KEY,
    SILVER,
    STATEMENT_KEY,
    UPDATE_KEY,
    period_rule,
    with_typed_fields,
)
from ledgerlake.operators.indicators import (
    filter_income_rows,
    income_totals,
    indicators,
    with_net_result,
)
from ledgerlake.operators.merge import refresh_gold
from ledgerlake.operators.quality import enforce_rules, compute_rule_metrics
from ledgerlake.operators.raw_audit import survivors
from ledgerlake.plans.inputs import AS_OF, read, read_stream, split_by_arrival_time
from ledgerlake.sources.tables import TableSpec, Warehouse
from ledgerlake.streaming.runner import run_available_now

ROWS_READ = TableSpec(
    "rows_read",
    layer="log",
    comment="How many rows of each update a stream was given.",
    columns="ingested_at timestamp_ntz, row_count bigint",
    batched=True,
)


def typed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's entity ID and account code as strings, preserving leading zeros and padding."""
    return with_typed_fields(read(spark, data_dir, "ledger_raw")).select(
        "row_id", "entity_id", "account_code"
    )


def typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date with its row count and parsed value (null if invalid)."""
    return _count_raw_values(spark, data_dir, "data").select(
        "data", "row_count", "period_date"
    )


def pointed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw amount to use a decimal point, under both the current and legacy layouts."""
    raw_amount = col("vl_saldo_final")
    return read(spark, data_dir, "ledger_raw").select(
        "row_id",
        normalize_decimal_separator(raw_amount).alias("as_current"),
        normalize_decimal_separator(raw_amount, ".").alias("as_old"),
    )


def typed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount with its parsed decimal value (null if invalid)."""
    amounts = read(spark, data_dir, "ledger_raw").select("row_id", "vl_saldo_final")
    return amounts.withColumn("closing_balance", parse_amount(col("vl_saldo_final")))


def presence_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail the account code and amount rules, per source file."""
    typed_df = with_typed_fields(read(spark, data_dir, "ledger_raw"))
    return compute_rule_metrics(
        typed_df, [ACCOUNT_RULE, AMOUNT_RULE], by=["source_file"]
    )


def checked_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw entity ID with its row count and whether it contains only digits."""
    return _count_raw_values(spark, data_dir, "reg_ans").select(
        "entity_id", "row_count", ENTITY_RULE.holds.alias("valid")
    )


def checked_periods(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Return each distinct raw date with its row count and whether it passes the period rule."""
    is_plausible = period_rule(as_of).holds.alias("plausible")
    return _count_raw_values(spark, data_dir, "data").select(
        "data", "row_count", is_plausible
    )


def periods_as_of_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each update that would pass and fail the period rule if loaded today."""
    return compute_rule_metrics(
        with_typed_fields(read(spark, data_dir, "ledger_raw")),
        [period_rule()],
        by=UPDATE_KEY,
    )


def kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by key, keeping the first row, then apply the drop rules."""
    return enforce_rules(survivors(read(spark, data_dir, "ledger_raw")), DROP_RULES)


def account_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct account code with its account class."""
    codes = read(spark, data_dir, "ledger_balances").select("account_code").distinct()
    return codes.withColumn("account_class", account_class(col("account_code")))


def named_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned balance with its account class name."""
    balances = read(spark, data_dir, "ledger_balances")
    return balances.select(
        *KEY, "closing_balance", class_name(col("account_code")).alias("class_name")
    )


def income_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned revenue and expense balances used to compute the indicators."""
    return filter_income_rows(read(spark, data_dir, "ledger_balances")).select(
        *KEY, "closing_balance"
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all balances per statement, for reconciliation against the publisher's control total."""
    statements = read(spark, data_dir, "ledger_balances").groupBy(*STATEMENT_KEY)
    return statements.agg(F.sum("closing_balance").alias("total_balance"))


def revenue_and_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and expense totals per statement, without derived metrics."""
    return income_totals(read(spark, data_dir, "ledger_balances"))


def results_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, expense, net result and margin per source file and period."""
    return with_net_result(
        income_totals(
            read(spark, data_dir, "ledger_balances"), by=["source_file", "period_date"]
        )
    )


def statement_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's net result (revenue minus expense)."""
    return indicators(read(spark, data_dir, "ledger_balances")).select(
        *STATEMENT_KEY, "net_result"
    )


def statement_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's net result as a percentage of revenue (null if revenue is zero)."""
    return indicators(read(spark, data_dir, "ledger_balances")).select(
        *STATEMENT_KEY, "margin_pct"
    )


def table_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table and count the rows read per update."""
    counts_table = Warehouse.scratch(spark).table(ROWS_READ)

    def write_row_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.write_batch(
            batch_df.groupBy(*UPDATE_KEY).agg(count("*").alias("row_count")), batch_id
        )

    run_available_now(
        read_stream(spark, data_dir, "ledger_raw").select(*UPDATE_KEY),
        counts_table.progress(),
        write_row_counts,
    )
    return counts_table.read()


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cleaned balances into a catalog table and read it back by name."""
    silver = Warehouse.scratch(spark).table(
        replace(SILVER, partition=None, batched=True)
    )
    run_available_now(
        read_stream(spark, data_dir, "ledger_balances"),
        silver.progress(),
        silver.write_batch,
    )
    return spark.table(silver.name).select(*silver.columns)


def table_snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned balances to a catalog table and batch-read a full snapshot by name."""
    silver = Warehouse.scratch(spark).table(SILVER)
    silver.append(read(spark, data_dir, "ledger_balances"))
    return spark.table(silver.name).select(*silver.columns)


def materialize_table(
    spark: SparkSession, data_dir: str, last_refresh: datetime = datetime(2019, 1, 1)
) -> DataFrame:
    """Build the gold table as of ``last_refresh``, fully refresh it from all balances, and read it back."""
    balances = read(spark, data_dir, "ledger_balances")
    gold = Warehouse.scratch(spark).table(GOLD)
    for source_df in (
        split_by_arrival_time(balances, "ingested_at", last_refresh)[0],
        balances,
    ):
        refresh_gold(gold, source_df)
    return spark.table(gold.name).select(*gold.columns)


def _count_raw_values(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    value_counts = (
        read(spark, data_dir, "ledger_raw")
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return with_typed_fields(value_counts)
