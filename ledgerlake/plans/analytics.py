"""Reports and models built on the cleaned balances."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.models.account_classes import suggest_classes
from ledgerlake.models.loss_risk import predict_losses
from ledgerlake.models.peer_groups import find_peer_groups
from ledgerlake.operators import hierarchy, indicators, market, trends
from ledgerlake.operators.account_names import build_name_dictionary
from ledgerlake.operators.profiling import balance_quantiles, find_balance_outliers
from ledgerlake.plans.inputs import read


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's totals by account class and the imbalance between assets and liabilities."""
    return indicators.class_totals(_read_balances(spark, data_dir))


def leaf_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators from leaf accounts only, to avoid double counting parents and their children."""
    return hierarchy.indicators_from_leaves(_read_balances(spark, data_dir))


def parent_child_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent accounts that differ from the sum of their children, a sign of missing or mistyped rows."""
    return hierarchy.find_unbalanced_parents(_read_balances(spark, data_dir))


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each statement's leaf balances to every level of the chart of accounts."""
    return hierarchy.roll_up(
        _read_balances(spark, data_dir), read(spark, data_dir, "account_chart")
    )


def account_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common name for each reported account code and whether it is in the chart of accounts."""
    return build_name_dictionary(
        _read_balances(spark, data_dir), read(spark, data_dir, "account_chart")
    )


def quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive quarterly revenue, expense and net result from the year-to-date statements."""
    return trends.ytd_to_quarterly(_compute_statements(spark, data_dir))


def indicator_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each statement's revenue and net result with the same quarter of the prior year."""
    return trends.compare_year_over_year(_compute_statements(spark, data_dir))


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that closed three or more consecutive quarters at a loss."""
    return trends.find_loss_streaks(_compute_statements(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's ranges of missing quarters and flag whether it resumed reporting."""
    return trends.find_reporting_gaps(_read_balances(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each entity's annualized revenue one quarter ahead from its linear trend."""
    return trends.forecast_revenue(_read_balances(spark, data_dir))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sector per period: totals, loss-making entities, median margin and concentration."""
    return market.sector_summary(_compute_statements(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top entities by revenue in each period, with their market share."""
    return market.top_entities_by_revenue(_compute_statements(spark, data_dir), count)


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate balance quantiles per period and account class, for setting range rules."""
    return balance_quantiles(_read_balances(spark, data_dir))


def balance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balances far above their account's historical median, such as those missing a decimal comma."""
    return find_balance_outliers(_read_balances(spark, data_dir))


def account_class_from_name(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Predict account classes from descriptions for the raw rows outside the training set."""
    return suggest_classes(read(spark, data_dir, "ledger_raw"), learn_before)


def loss_risk(
    spark: SparkSession, data_dir: str, first_day: date = date(2019, 1, 1)
) -> DataFrame:
    """For each statement from ``first_day`` on, predict the probability that the entity's next one shows a loss."""
    return predict_losses(_compute_statements(spark, data_dir), first_day)


def entity_peer_groups(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster entities by their expense distribution across the five expense groups."""
    return find_peer_groups(_read_balances(spark, data_dir), groups)


def _read_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "ledger_balances")


def _compute_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicators(_read_balances(spark, data_dir))
