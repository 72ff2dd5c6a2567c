"""Change data feed for append-only tables, listing the rows inserted by each commit."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.functions.times import time_literal
from ledgerlake.ledger import SILVER, UPDATE_KEY
from ledgerlake.operators.ordering import with_exclusive_running_total
from ledgerlake.operators.staging import (
    checkpoint_rows,
    prepare_lookup,
    apply_join_hint,
)
from ledgerlake.sources.tables import Partition, Table

SILVER_BY_COMMIT = replace(
    SILVER,
    name="silver_by_commit",
    partition=Partition("ingested_at", "timestamp_ntz", "ingested_at"),
)


def append_commits(table: Table, df: DataFrame) -> None:
    """Append ``df`` to a commit-partitioned table, skipping commits that the table already contains."""
    existing_commits = prepare_lookup(table.scan().select(*UPDATE_KEY).distinct())
    table.append(df.join(existing_commits, UPDATE_KEY, "left_anti"))


def read_changes(
    table: Table,
    commits: DataFrame,
    since: datetime | int | None = None,
    until: datetime | int | None = None,
) -> DataFrame:
    """Return rows added from ``since`` (inclusive) to ``until`` (exclusive) as inserts with their commit version.

    ``commits`` contains the table columns that identify and order its commits, including ``ingested_at``.
    Versions start at 1. Each bound is a commit timestamp, a version, or None for unbounded. Adjacent
    ranges return each row exactly once, and partitions outside the range are pruned.
    """
    numbered = with_exclusive_running_total(
        commits.distinct(), "earlier", lit(1), order_by=commits.columns
    )
    selected_commits = numbered.select(
        *commits.columns, (col("earlier") + 1).alias("commit_version")
    )
    if since is not None:
        selected_commits = selected_commits.filter(~_before(since))
    if until is not None:
        selected_commits = selected_commits.filter(_before(until))
    selected_commits = checkpoint_rows(selected_commits)

    df = table.scan()
    for column in commits.schema:
        bounds = selected_commits.agg(
            F.min(column.name).cast("string"), F.max(column.name).cast("string")
        ).first()
        df = df.filter(
            col(column.name).between(
                *(lit(bound).cast(column.dataType) for bound in bounds)
            )
        )
    return df.join(apply_join_hint(selected_commits), commits.columns).select(
        *table.columns, "commit_version", lit("insert").alias("change_type")
    )


def _before(bound: datetime | int) -> Column:
    if isinstance(bound, datetime):
        return col("ingested_at") < time_literal(bound)
    return col("commit_version") < bound
