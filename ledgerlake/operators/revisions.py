"""Ledger revision history: balance corrections, point-in-time gold totals and late-arriving statements."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_diff,
    expr,
    lead,
    lit,
    quarter,
    row_number,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    year,
)

from ledgerlake.functions.accounts import (
    EXPENSE,
    REVENUE,
    TOTAL,
    code_starts_with,
    sum_where,
)
from ledgerlake.functions.periods import quarter_label
from ledgerlake.ledger import (
    ARRIVAL_ORDER,
    KEY,
    STATEMENT_KEY,
    UPDATE_KEY,
    filter_valid_rows,
    with_typed_fields,
)
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.operators.indicators import filter_income_rows, income_totals
from ledgerlake.sources.tables import TableSpec

BALANCE_HISTORY = TableSpec(
    "balance_history",
    layer="silver",
    comment="Every amount that a balance has had, with the time span in which it stood.",
    columns="entity_id string, period_date date, account_code string, version_no int, "
    "closing_balance decimal(18,2), source_file string, valid_from timestamp_ntz, valid_to timestamp_ntz",
)


def balance_history(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build the SCD Type 2 history of each balance, with a new version whenever an update changes the amount.

    Rows are deduplicated to the first valid row per key and update before the window is applied,
    so the window holds one row per update regardless of how many duplicates a key has.
    """
    valid = filter_valid_rows(raw, as_of).select(
        *KEY, *ARRIVAL_ORDER, "closing_balance", "source_file"
    )
    history_window = Window.partitionBy(*KEY).orderBy("ingested_at")
    balance = col("closing_balance")
    return (
        first_per_key(valid, [*KEY, *UPDATE_KEY], ["row_id"])
        .withColumn("resent", balance.eqNullSafe(F.lag(balance).over(history_window)))
        .filter(~col("resent"))
        .select(
            *KEY,
            row_number().over(history_window).alias("version_no"),
            balance,
            "source_file",
            col("ingested_at").alias("valid_from"),
            lead("ingested_at").over(history_window).alias("valid_to"),
        )
    )


def compute_correction_impact(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compare the original and latest totals of each statement with a corrected account."""
    balance_by_arrival = struct(*ARRIVAL_ORDER, "closing_balance")
    accounts = (
        filter_income_rows(filter_valid_rows(raw, as_of))
        .groupBy(*KEY)
        .agg(
            F.min(balance_by_arrival)["closing_balance"].alias("first"),
            F.max(balance_by_arrival)["closing_balance"].alias("latest"),
        )
    )
    totals = [
        sum_where(code_starts_with(prefix), col(version)).alias(f"{version}_{name}")
        for name, prefix in (("revenue", REVENUE), ("expense", EXPENSE))
        for version in ("first", "latest")
    ]
    return (
        accounts.groupBy(*STATEMENT_KEY)
        .agg(
            count_if(col("first") != col("latest")).alias("restated_accounts"), *totals
        )
        .filter(col("restated_accounts") > 0)
        .withColumn(
            "net_change",
            expr("(latest_revenue - latest_expense) - (first_revenue - first_expense)"),
        )
    )


def compute_vintages(balances: DataFrame) -> DataFrame:
    """Return each statement's cumulative gold totals as of each contributing update, with that update's files."""
    per_update = (
        income_totals(balances, by=[*STATEMENT_KEY, *UPDATE_KEY, "source_file"])
        .groupBy(*STATEMENT_KEY, *UPDATE_KEY)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("expense").alias("expense"),
            array_join(sort_array(collect_list("source_file")), "|").alias(
                "source_files"
            ),
        )
    )
    history_window = Window.partitionBy(*STATEMENT_KEY).orderBy("ingested_at")
    revenue, expense = (
        F.sum(name).over(history_window).cast(TOTAL) for name in ("revenue", "expense")
    )
    return per_update.select(
        *STATEMENT_KEY,
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(history_window).alias("valid_to"),
        revenue.alias("revenue"),
        expense.alias("expense"),
        (revenue - expense).alias("net_result"),
        "source_files",
    )


def compute_arrival_lags(
    raw: DataFrame, as_of: date | None = None, late_after_days: int = 90
) -> DataFrame:
    """Return total and late statement counts, and the median and maximum days to first arrival, per period.

    The exact median is computed from a histogram of lags, which stays small with one bucket per day.
    """
    lag = col("lag")
    statement_count = col("count")
    lag_histogram = (
        filter_valid_rows(raw, as_of)
        .groupBy(*STATEMENT_KEY)
        .agg(date_diff(F.min("ingested_at").cast("date"), "period_date").alias("lag"))
        .groupBy("period_date", "lag")
        .count()
    )
    period_window = Window.partitionBy("period_date")
    reaches_median = F.sum(statement_count).over(
        period_window.orderBy(lag)
    ) * 2 >= F.sum(statement_count).over(period_window)
    return (
        lag_histogram.withColumn("past_half", reaches_median)
        .groupBy("period_date")
        .agg(
            F.sum(statement_count).alias("statements"),
            F.sum(when(lag > late_after_days, statement_count).otherwise(0)).alias(
                "late_statements"
            ),
            F.min(when(col("past_half"), lag)).alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def count_period_mismatches(raw: DataFrame) -> DataFrame:
    """Count rows whose quarter does not match their source folder's label, per file and quarter."""
    period_date = col("period_date")
    # Dates and paths repeat for every account, so aggregate before parsing them.
    row_counts = with_typed_fields(
        raw.groupBy("source_file", "data", "reg_ans").count()
    )
    labels = {
        "row_label": quarter_label(year(period_date), quarter(period_date)),
        "folder_label": try_element_at(split("source_file", "/"), lit(-2)),
    }
    return (
        row_counts.groupBy(
            "source_file", *(label.alias(name) for name, label in labels.items())
        )
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("entity_id").alias("entity_count"),
        )
        .filter("row_label IS NOT NULL AND row_label IS DISTINCT FROM folder_label")
    )
