"""Validate and dry-run user-defined rules, which may be invalid, before they are enforced."""

import logging
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import errors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exists, expr, lit

from ledgerlake.operators.quality import ACTIONS, DROP, Rule
from ledgerlake.session import create_non_ansi_session

# Each rule adds a column to the query plan, and Spark disables code generation for plans that are too wide.
RULES_PER_PASS = 90

# Exceptions that indicate a condition can't be evaluated, as opposed to a cluster failure.
_CONDITION_ERRORS = (
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
    errors.SparkUpgradeException,
)

_REPORT = pa.schema(
    {
        "rule_name": pa.string(),
        "passed": pa.int64(),
        "failed": pa.int64(),
        "problem": pa.string(),
    }
)

log = logging.getLogger(__name__)


class _RuleResult(NamedTuple):
    rule_name: str
    passed: int | None = None
    failed: int | None = None
    problem: str | None = None


def evaluate_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count the rows that pass and fail each rule (``rule_name``, ``rule_action``, ``rule_sql``).

    A row that causes a division by zero, an overflow or an invalid cast counts as failed. A rule that
    isn't a row-level boolean expression, or can't be evaluated at all, is reported with ``usable`` false,
    null counts and an error message in ``problem``. Other rules are unaffected.
    """
    non_ansi_df = _with_non_ansi_session(df)
    valid_rules, rule_errors = validate_rules(
        non_ansi_df, rules_df.withColumn("rule_action", lit(DROP))
    )
    results = [
        _RuleResult(name, problem=message) for name, message in rule_errors.items()
    ]
    for start in range(0, len(valid_rules), RULES_PER_PASS):
        results += _count(non_ansi_df, valid_rules[start : start + RULES_PER_PASS])

    report_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist([r._asdict() for r in results], _REPORT)
    )
    return rules_df.join(report_df, "rule_name").select(
        "rule_name",
        "rule_action",
        col("problem").isNull().alias("usable"),
        "passed",
        "failed",
        "problem",
    )


def validate_rules(
    df: DataFrame, rules_df: DataFrame
) -> tuple[list[Rule], dict[str, str]]:
    """Return the valid row-level rules for ``df``, and error messages for the rest, keyed by rule name."""
    valid_rules, rule_errors = [], {}
    rule_rows = rules_df.select("rule_name", "rule_action", "rule_sql").collect()
    for name, action, condition in sorted(rule_rows, key=lambda rule: rule.rule_name):
        if message := (
            get_condition_error(df, condition)
            if action in ACTIONS
            else f"unknown action: {action}"
        ):
            rule_errors[name] = _report_rule_error(name, message)
        else:
            valid_rules.append(Rule(name, condition, action))
    return valid_rules, rule_errors


def get_condition_error(df: DataFrame, condition: str | None) -> str | None:
    """Return an error message if ``condition`` isn't a row-level predicate on ``df``, else None. Reads no data."""
    if condition is None:
        return "the rule has no condition"
    empty_df = df.sparkSession.createDataFrame([], df.schema)
    try:
        predicate = expr(condition)
        result_types = [data_type for _, data_type in empty_df.select(predicate).dtypes]
        if result_types != ["boolean"]:
            return f"the condition gives {', '.join(result_types)}, not true or false"
        # Spark rejects subqueries in a lambda, and aggregate, window or nondeterministic expressions in an aggregate.
        empty_df.agg(count_if(exists(array(lit(0)), lambda _: predicate)))
    except _CONDITION_ERRORS as error:
        return _first_line(error)
    return _get_pattern_error(df, predicate)


def _get_pattern_error(df: DataFrame, condition: Column) -> str | None:
    """Detect invalid patterns by evaluating the condition on a dummy row, since Spark compiles them lazily."""
    dummy_columns = (
        lit("1" if dtype == "string" else None).cast(dtype).alias(name)
        for name, dtype in df.dtypes
    )
    try:
        df.sparkSession.sql("VALUES 0").select(*dummy_columns).select(
            condition
        ).collect()
    except (*_CONDITION_ERRORS, Py4JJavaError) as error:
        if re.search(
            "PatternSyntaxException|INVALID_PARAMETER_VALUE.PATTERN|INVALID_FORMAT.ESC",
            str(error),
        ):
            return _extract_rule_error(error)
    return None


def _with_non_ansi_session(df: DataFrame) -> DataFrame:
    """Return ``df`` in a separate non-ANSI session, so that the caller's other queries keep their ANSI checks."""
    spark = df.sparkSession
    view = f"rule_trial_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return create_non_ansi_session(spark).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _report_rule_error(name: str, message: str) -> str:
    log.warning("rule %s is unusable: %s", name, message)
    return message


def _count(df: DataFrame, rules: Sequence[Rule]) -> list[_RuleResult]:
    """Count passes and failures in one scan. If a rule raises even with ANSI mode off, bisect to isolate it."""
    try:
        total, *pass_counts = df.agg(
            F.count("*"), *(count_if(rule.holds) for rule in rules)
        ).first()
    except (*_CONDITION_ERRORS, Py4JJavaError) as error:
        if not (message := _extract_rule_error(error)):
            raise
        if len(rules) == 1:
            return [
                _RuleResult(
                    rules[0].name, problem=_report_rule_error(rules[0].name, message)
                )
            ]
        middle = len(rules) // 2
        return _count(df, rules[:middle]) + _count(df, rules[middle:])
    return [
        _RuleResult(rule.name, count, total - count)
        for rule, count in zip(rules, pass_counts)
    ]


def _extract_rule_error(error: Exception) -> str | None:
    """Return the error message if a rule caused the failure, else None. Spark has no error class for a bad regex."""
    if not isinstance(error, Py4JJavaError):
        return _first_line(error)
    pattern_error = re.search("PatternSyntaxException: (.*)", str(error))
    return pattern_error and f"malformed regular expression: {pattern_error[1]}"


def _first_line(error: Exception) -> str:
    return str(error).strip().splitlines()[0]
