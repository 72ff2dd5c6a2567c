"""Account hierarchy operations based on code prefixes and the chart of accounts.

Statements can be heavily skewed, so nothing here sorts or collects a whole statement. Ancestors and
descendants are matched by grouping or joining on prefixes, generated only for code lengths in use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    left,
    lit,
    max_by,
    when,
)

from ledgerlake.functions.accounts import TOTAL
from ledgerlake.ledger import KEY, STATEMENT_KEY
from ledgerlake.operators.graph import transitive_closure
from ledgerlake.operators.indicators import filter_income_rows, indicators
from ledgerlake.operators.staging import prevent_broadcast, prepare_lookup


def mark_leaves(balances: DataFrame) -> DataFrame:
    """Return each key with its balance and ``is_leaf``, true if no longer code in its statement starts with its code.

    Each row is exploded to its own code and all its prefixes, so a single aggregation identifies the
    codes that have descendants.
    """
    is_self = col("prefix") == col("account_code")
    return (
        _with_prefixes(balances, _code_lengths(balances))
        .groupBy(*STATEMENT_KEY, "prefix")
        .agg(
            F.max(when(is_self, col("closing_balance"))).alias("closing_balance"),
            every(is_self).alias("is_leaf"),
        )
        .filter(col("closing_balance").isNotNull())
        .withColumnRenamed("prefix", "account_code")
    )


def indicators_from_leaves(balances: DataFrame) -> DataFrame:
    """Compute gold indicators from leaf accounts only, to avoid double counting."""
    is_leaf = col("is_leaf")
    df = mark_leaves(filter_income_rows(balances)).withColumn(
        "closing_balance", when(is_leaf, col("closing_balance"))
    )
    return indicators(df, leaf_rows=count_if(is_leaf), parent_rows=count_if(~is_leaf))


def find_unbalanced_parents(balances: DataFrame) -> DataFrame:
    """Find parent accounts whose balance differs from the sum of their direct children's balances.

    A row's parent is the row in the same statement whose code is its longest non-empty proper prefix.
    """
    lengths = [length for length in _code_lengths(balances) if length > 0]
    prefix_length = coalesce(
        *(when(col("own_length") > n, n) for n in reversed(lengths)), lit(0)
    )
    # Rows with the same longest prefix share a parent, so pre-aggregate them before the join.
    sibling_totals = (
        balances.withColumn("own_length", F.length("account_code"))
        .groupBy(
            *STATEMENT_KEY, left("account_code", prefix_length).alias("account_code")
        )
        .agg(F.sum("closing_balance").alias("total"), count("*").alias("rows"))
    )
    candidate_parents = balances.select(
        *STATEMENT_KEY, col("account_code").alias("prefix"), "closing_balance"
    )
    with_parent = (
        _with_prefixes(sibling_totals, lengths)
        .join(prevent_broadcast(candidate_parents), [*STATEMENT_KEY, "prefix"])
        .groupBy(*KEY, "total", "rows")
        .agg(
            F.max("length").alias("length"),
            max_by("closing_balance", "length").alias("closing_balance"),
        )
    )
    return (
        with_parent.groupBy(
            *STATEMENT_KEY,
            left("account_code", "length").alias("account_code"),
            "closing_balance"
        )
        .agg(
            F.sum("total").cast(TOTAL).alias("children_total"),
            F.sum("rows").alias("child_count"),
        )
        .withColumn("difference", col("closing_balance") - col("children_total"))
        .filter(col("difference") != 0)
    )


def roll_up(balances: DataFrame, chart: DataFrame) -> DataFrame:
    """Roll up each statement's leaf balances through the chart of accounts (``account_code``, ``parent_code``).

    Each leaf maps to a chart code by longest prefix match, and counts once toward that account and each
    of its ancestors. Ancestry follows ``parent_code``, since accounts keep their codes when reparented.
    """
    chart_codes = chart.select(col("account_code").alias("prefix"))
    edges = chart.join(chart_codes, col("parent_code") == col("prefix"), "left").select(
        col("account_code").alias("origin"), col("prefix").alias("target")
    )
    # The longest prefix match doesn't depend on the statement, so compute it once per distinct code.
    code_mapping = (
        _with_prefixes(balances.select("account_code").distinct(), _code_lengths(chart))
        .join(chart_codes, "prefix")
        .groupBy("account_code")
        .agg(left("account_code", F.max("length")).alias("origin"))
    )
    return (
        mark_leaves(balances)
        .filter("is_leaf")
        .join(prepare_lookup(code_mapping), "account_code")
        .join(prepare_lookup(transitive_closure(edges)), "origin")
        .groupBy(*STATEMENT_KEY, col("target").alias("account_code"))
        .agg(
            F.sum("closing_balance").alias("total_balance"),
            count("*").alias("leaf_rows"),
        )
    )


def _code_lengths(accounts: DataFrame) -> list[int]:
    """Return the sorted distinct code lengths. Safe to collect, as the maximum code length bounds their count."""
    return sorted(
        length
        for (length,) in accounts.select(F.length("account_code")).distinct().collect()
    )


def _with_prefixes(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode each row into one row per code ``prefix`` whose ``length`` is in ``lengths``, including the full code."""
    return (
        df.withColumn("own_length", F.length("account_code"))
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .filter(col("length") <= col("own_length"))
        .withColumn("prefix", left("account_code", "length"))
        .drop("own_length")
    )
