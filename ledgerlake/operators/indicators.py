"""Compute revenue, expense, net result and margin per statement (the rows for one entity and date).

Signs are preserved, and parent accounts are summed along with their children. For totals without
double counting, see :mod:`ledgerlake.operators.hierarchy`.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from ledgerlake.functions.accounts import (
    CLASS_NAMES,
    EXPENSE,
    REVENUE,
    code_starts_with,
    margin_pct,
    sum_where,
)
from ledgerlake.ledger import (
    ARRIVAL_ORDER,
    DROP_RULES,
    KEY,
    STATEMENT_KEY,
    UPDATE_KEY,
    period_rule,
    with_typed_fields,
)
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.operators.quality import exclude_failed_updates, passes_all_rules


class RawIndicators(NamedTuple):
    """Indicators computed from raw rows, and the failed updates excluded from them."""

    indicators: DataFrame
    failed_updates: DataFrame


def filter_income_rows(balances: DataFrame) -> DataFrame:
    """Filter balances to revenue and expense accounts."""
    return balances.filter(code_starts_with(REVENUE, EXPENSE))


def income_totals(
    balances: DataFrame, *extra_aggs: Column, by: Sequence[str] = STATEMENT_KEY
) -> DataFrame:
    """Aggregate revenue, expense and any ``extra_aggs`` for each group that has a revenue or expense account."""
    revenue = sum_where(code_starts_with(REVENUE)).alias("revenue")
    expense = sum_where(code_starts_with(EXPENSE)).alias("expense")
    return filter_income_rows(balances).groupBy(*by).agg(revenue, expense, *extra_aggs)


def with_net_result(totals: DataFrame) -> DataFrame:
    """Add ``net_result`` and ``margin_pct``, derived from the ``revenue`` and ``expense`` columns."""
    net_result = col("revenue") - col("expense")
    return totals.withColumns(
        {"net_result": net_result, "margin_pct": margin_pct(net_result, col("revenue"))}
    )


def indicators(balances: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute gold indicators and any named ``extra_aggs`` from clean balances, in batch or streaming mode."""
    totals = income_totals(
        balances, *(aggregate.alias(name) for name, aggregate in extra_aggs.items())
    )
    return with_net_result(totals).select(
        *STATEMENT_KEY, "revenue", "expense", "net_result", "margin_pct", *extra_aggs
    )


def indicators_from_raw(raw: DataFrame, as_of: date | None = None) -> RawIndicators:
    """Compute gold indicators from raw text in a single batch, with the same result as the incremental load.

    An update with an implausible period is excluded entirely. The remaining rows are deduplicated to the
    first per key before invalid rows are dropped, so an invalid first row suppresses a later valid one.
    """
    accepted, failed_updates = exclude_failed_updates(
        with_typed_fields(raw), [period_rule(as_of)], UPDATE_KEY
    )
    # The account code is part of the key, so other account classes can be filtered out before the shuffle.
    candidates = filter_income_rows(accepted).select(
        *KEY, *ARRIVAL_ORDER, "closing_balance"
    )
    valid_rows = first_per_key(candidates, KEY, ARRIVAL_ORDER).filter(
        passes_all_rules(DROP_RULES)
    )
    return RawIndicators(indicators(valid_rows), failed_updates)


def class_totals(balances: DataFrame) -> DataFrame:
    """Compute each statement's total per account class and its imbalance (assets minus liabilities)."""
    totals = {
        name: sum_where(code_starts_with(prefix))
        for prefix, name in CLASS_NAMES.items()
    }
    return balances.groupBy(*STATEMENT_KEY).agg(
        *(total.alias(name) for name, total in totals.items()),
        sum_where(~code_starts_with(*CLASS_NAMES)).alias("other_total"),
        (totals["assets"] - totals["liabilities"]).alias("imbalance"),
        count("*").alias("account_rows"),
    )
