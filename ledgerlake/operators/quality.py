"""Named quality rules that drop a row or fail a whole update, and the counts that they leave."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ledgerlake.operators.staging import checkpoint_rows, apply_join_hint
from ledgerlake.sources.tables import Table, TableSpec

ACTIONS = DROP, FAIL, SCREEN = "drop", "fail", "screen"
EXPECTATIONS_TYPE = (
    "array<struct<name: string, action: string, passed: bigint, failed: bigint>>"
)

FAILED_UPDATES = TableSpec(
    "failed_updates",
    layer="log",
    comment="Every update that the latest batch job left out, with the rules that it broke.",
    columns="ingested_at timestamp_ntz, row_count bigint, violations bigint, failed_rules string",
)

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Rows broke a rule whose action is to fail."""


@dataclass(frozen=True)
class Rule:
    """An SQL condition that every row should meet. A row for which it is null doesn't meet it.

    ``drop`` costs the row and ``fail`` its whole update. ``screen`` also costs the row, but before it can
    claim its key or be seen by other rules.
    """

    name: str
    condition: str
    action: str = DROP

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(
                f"rule {self.name}: the action must be {DROP}, {FAIL} or {SCREEN}, not {self.action}"
            )

    @property
    def holds(self) -> Column:
        return coalesce(expr(self.condition), lit(False))


class QualityGateResult(NamedTuple):
    """The rows of the updates that passed, and a report with one row for each update that didn't."""

    accepted: DataFrame
    failed_updates: DataFrame


def filter_rules_by_action(rules: Sequence[Rule], *actions: str) -> list[Rule]:
    """Those of the rules that have one of these actions."""
    return [rule for rule in rules if rule.action in actions]


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Whether a row meets every rule; never null."""
    return reduce(operator.and_, (rule.holds for rule in rules), lit(True))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row breaks, joined by commas; empty text if none."""
    return concat_ws(",", *(when(~rule.holds, rule.name) for rule in rules))


def expectations(rules: Sequence[Rule]) -> Column:
    """Aggregate: a list with each rule's name, action and counts. Any number of rules take one pass."""
    counts = (
        struct(
            lit(rule.name),
            lit(rule.action),
            count_if(rule.holds),
            count_if(~rule.holds),
        )
        for rule in rules
    )
    return array(*counts).cast(EXPECTATIONS_TYPE)


def empty_expectations(rules: Sequence[Rule]) -> Column:
    """The :func:`expectations` of no rows."""
    counts = (
        struct(lit(rule.name), lit(rule.action), lit(0), lit(0)) for rule in rules
    )
    return array(*counts).cast(EXPECTATIONS_TYPE)


def compute_rule_metrics(
    rows: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """One row per group and rule, with the rows that passed and failed. Every rule sees every row."""
    counted = rows.groupBy(*by).agg(expectations(rules).alias("expectations"))
    return counted.select(
        *by,
        inline("expectations").alias("rule_name", "rule_action", "passed", "failed"),
    )


def evaluate_updates(
    rows: DataFrame, rules: Sequence[Rule], update: Sequence[str], *more: Column
) -> DataFrame:
    """Judge each update, the rows that are equal in ``update``, by the rules whose action is to fail.

    One row per update, with ``row_count``, ``violations``, ``failed_rules`` and any ``more`` aggregates.
    """
    fatal = filter_rules_by_action(rules, FAIL)
    admitted = passes_all_rules(filter_rules_by_action(rules, SCREEN))
    names = (when(bool_or(admitted & ~rule.holds), rule.name) for rule in fatal)
    return rows.groupBy(*update).agg(
        F.count("*").alias("row_count"),
        count_if(admitted & ~passes_all_rules(fatal)).alias("violations"),
        concat_ws(",", *names).alias("failed_rules"),
        *more,
    )


def report_failed_updates(failed_updates: DataFrame, table: Table) -> None:
    """Make the failed ones among :func:`update_verdicts` the contents of a table, and warn of their number."""
    table.replace(failed_updates)
    warn_failed_updates(failed_updates.count(), table)


def warn_failed_updates(count: int, table: Table) -> None:
    """Say how many updates were left out, if any, and which table lists them all."""
    if count:
        log.warning(
            "updates left out: %d; see %s at %s", count, table.name, table.location
        )


def exclude_failed_updates(
    rows: DataFrame, rules: Sequence[Rule], update: Sequence[str]
) -> QualityGateResult:
    """Set aside every update in which even one row breaks a rule whose action is to fail."""
    failed = checkpoint_rows(
        evaluate_updates(rows, rules, update).filter(col("violations") > 0)
    )
    return QualityGateResult(
        rows.join(apply_join_hint(failed.select(*update)), list(update), "left_anti"),
        failed,
    )


def enforce_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Treat ``rows`` as one update: raise :class:`QualityError` if it fails, else return the rows to keep.

    The check is an action of its own, since the optimizer may prune an assertion inside a plan.
    """
    verdict = evaluate_updates(rows, rules, update=()).first()
    if verdict.violations:
        raise QualityError(
            f"{verdict.violations} of {verdict.row_count} rows break {verdict.failed_rules}"
        )
    return rows.filter(passes_all_rules(filter_rules_by_action(rules, DROP, SCREEN)))
