"""Time-series analysis of each entity's statements.

Balances are aggregated to statements before any window function is applied, so an entity's window
partition has at most one row per date, regardless of how many accounts it reports.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    regr_slope,
    row_number,
    struct,
    when,
    year,
)

from ledgerlake.functions.accounts import EXPENSE, REVENUE, code_starts_with, ratio
from ledgerlake.functions.parsing import parse_amount
from ledgerlake.functions.periods import quarter_end, quarter_number, quarter_start
from ledgerlake.ledger import ARRIVAL_ORDER, KEY, STATEMENT_KEY, filter_valid_rows
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.operators.indicators import indicators


def get_quarter_closings(statements: DataFrame) -> DataFrame:
    """Return each entity's latest statement per calendar quarter, with the quarter number in ``quarter``."""
    next_quarter = lead("quarter").over(_entity_period_window())
    with_quarter = statements.withColumn("quarter", quarter_number(col("period_date")))
    return (
        with_quarter.withColumn("last", ~next_quarter.eqNullSafe(col("quarter")))
        .filter("last")
        .drop("last")
    )


def ytd_to_quarterly(statements: DataFrame) -> DataFrame:
    """Convert year-to-date amounts to quarterly amounts; Q2-Q4 are null if the previous quarter is missing."""
    is_consecutive = lag("quarter").over(_entity_period_window()) == col("quarter") - 1

    def to_quarterly(name: str) -> Column:
        prior_ytd = when(F.quarter("period_date") == 1, 0).when(
            is_consecutive, lag(name).over(_entity_period_window())
        )
        return col(name) - prior_ytd

    return get_quarter_closings(statements).select(
        "entity_id",
        year("period_date").alias("period_year"),
        F.quarter("period_date").alias("period_quarter"),
        to_quarterly("revenue").alias("quarter_revenue"),
        to_quarterly("expense").alias("quarter_expense"),
        to_quarterly("net_result").alias("quarter_result"),
    )


def compare_year_over_year(statements: DataFrame) -> DataFrame:
    """Compare each statement with the entity's latest statement in the same quarter of the prior year."""
    prior_year_window = (
        Window.partitionBy("entity_id")
        .orderBy(quarter_number(col("period_date")))
        .rangeBetween(-4, -4)
    )
    prior = F.max(struct("period_date", "revenue", "net_result")).over(
        prior_year_window
    )
    return statements.withColumn("prior", prior).select(
        *STATEMENT_KEY,
        "revenue",
        "net_result",
        col("prior.period_date").alias("prior_date"),
        col("prior.revenue").alias("prior_revenue"),
        ratio(col("revenue") - col("prior.revenue"), F.abs("prior.revenue")).alias(
            "revenue_growth"
        ),
        (col("net_result") - col("prior.net_result")).alias("result_change"),
    )


def find_loss_streaks(statements: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Find streaks of consecutive quarters that an entity closed at a loss. A missing quarter ends a streak."""
    return (
        get_quarter_closings(statements)
        .filter(col("net_result") < 0)
        # Gaps and islands: quarter minus row number is constant within a streak, so it serves as the streak ID.
        .withColumn(
            "streak", col("quarter") - row_number().over(_entity_period_window())
        )
        .groupBy("entity_id", "streak")
        .agg(
            F.min("period_date").alias("first_date"),
            F.max("period_date").alias("last_date"),
            count("*").cast("int").alias("quarters"),
            F.min("net_result").alias("worst_result"),
        )
        .filter(col("quarters") >= min_quarters)
        .drop("streak")
    )


def find_reporting_gaps(balances: DataFrame) -> DataFrame:
    """Find ranges of missing quarters between each entity's first report and the table's latest quarter."""
    reported_quarters = balances.select(
        "entity_id", quarter_number(col("period_date")).alias("quarter")
    ).distinct()
    latest_quarter = balances.agg(quarter_number(F.max("period_date"))).scalar()
    next_quarter = lead("quarter").over(
        Window.partitionBy("entity_id").orderBy("quarter")
    )
    first_missing = col("quarter") + 1
    last_missing = coalesce(col("following") - 1, latest_quarter)
    return (
        reported_quarters.withColumn("following", next_quarter)
        .filter(first_missing <= last_missing)
        .select(
            "entity_id",
            quarter_start(first_missing).alias("gap_start"),
            quarter_end(last_missing).alias("gap_end"),
            (last_missing - first_missing + 1).alias("quarters"),
            col("following").isNotNull().alias("resumed"),
        )
    )


def forecast_revenue(balances: DataFrame, min_points: int = 4) -> DataFrame:
    """Fit a linear trend to each entity's annualized revenue by quarter and forecast one quarter ahead."""
    statements = indicators(balances.filter(code_starts_with(REVENUE)))
    # Decimal division avoids floating-point error, so constant revenue has a slope of exactly 0.
    annualized = (
        col("revenue") * 4 / F.quarter("period_date").cast("decimal(1,0)")
    ).cast("double")
    slope = regr_slope(annualized, col("quarter"))
    return (
        get_quarter_closings(statements)
        .groupBy("entity_id")
        .agg(
            count("*").cast("int").alias("points"),
            F.max("period_date").alias("last_date"),
            slope.alias("slope"),
            (avg(annualized) + slope * (F.max("quarter") + 1 - avg("quarter"))).alias(
                "forecast"
            ),
        )
        .filter(col("points") >= min_points)
    )


def find_opening_mismatches(raw_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Find rows whose opening balance differs from the account's closing balance in the previous quarter.

    Only the first valid row per key is checked. Revenue and expense reset to 0 each year. Rows are
    skipped if they have no opening balance or, except at that reset, if the account's previous row isn't
    in the previous quarter. Each account's window partition has one row per date.
    """
    opening_balance = parse_amount(col("vl_saldo_inicial")).alias("opening_balance")
    valid_df = filter_valid_rows(raw_df, as_of).select(
        *KEY, *ARRIVAL_ORDER, opening_balance, "closing_balance"
    )
    account_window = Window.partitionBy("entity_id", "account_code").orderBy(
        "period_date"
    )
    quarter = quarter_number(col("period_date"))
    expected_balance = when(
        code_starts_with(REVENUE, EXPENSE) & (F.quarter("period_date") == 1), 0
    ).when(
        lag(quarter).over(account_window) == quarter - 1,
        lag("closing_balance").over(account_window),
    )
    return (
        first_per_key(valid_df, KEY, ARRIVAL_ORDER)
        .select(
            *KEY,
            "row_id",
            "opening_balance",
            expected_balance.alias("expected_balance"),
        )
        .withColumn("difference", col("opening_balance") - col("expected_balance"))
        .filter(col("difference") != 0)
    )


def _entity_period_window() -> WindowSpec:
    return Window.partitionBy("entity_id").orderBy("period_date")
