"""Match source rows to stored rows by key, using a shuffle that the write can reuse.

Each task processes complete statements from a single quarter, so it can deduplicate keys, find each
statement's latest submission and write its own file without another shuffle. Large statements are instead
deduplicated up front and distributed across their quarter's tasks by account, which prevents skew from a
single statement or a hot key.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    first,
    lead,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from ledgerlake.ledger import QUARTER_PARTITION, KEY, STATEMENT_KEY
from ledgerlake.operators.staging import checkpoint_rows, apply_join_hint
from ledgerlake.session import rows_per_task, estimate_task_count
from ledgerlake.sources.tables import Table

# A statement counts as large if this many statements of its size would exceed the per-task row limit.
_STATEMENTS_PER_TASK = 100


def pair_with_stored(
    table: Table,
    source: DataFrame,
    dedup_order: Sequence[Column],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``old`` and ``new`` rows for each key in the quarters present in ``source``.

    ``old`` is the stored row and ``new`` is the first source row by ``dedup_order``; either may be null.
    ``submitted`` is true if ``source`` has rows for the key's statement, and ``submitted_at`` is their latest
    ``ingested_at``. ``deduplicate`` receives the source rows of large statements, with ``submitted_at``, and
    returns at most the top-ranked row per key. Source keys must not be null. The result is clustered by quarter.
    """
    submitted_at = F.max("ingested_at").alias("submitted_at")
    submissions = checkpoint_rows(
        source.groupBy(*STATEMENT_KEY).agg(F.count("*").alias("count"), submitted_at)
    )
    stored = table.read_near(submissions)
    statements = _statement_sizes(submissions, stored)
    large_statements = statements.filter(
        col("count") * _STATEMENTS_PER_TASK > rows_per_task(table.spark)
    )
    large_statements = apply_join_hint(large_statements.drop("count"))

    # Semi-join on entity_id first to filter rows before any date or amount is parsed.
    source_large = source.join(large_statements, "entity_id", "left_semi").join(
        large_statements, STATEMENT_KEY
    )
    source_small = source.join(large_statements, STATEMENT_KEY, "left_anti")
    candidates = deduplicate(source_large).unionByName(
        source_small, allowMissingColumns=True
    )
    existing = stored.join(large_statements, STATEMENT_KEY, "left").withColumn(
        "_stored", lit(True)
    )
    combined = existing.unionByName(
        candidates.withColumn("_stored", lit(False)), allowMissingColumns=True
    )
    is_large = col("submitted").isNotNull()
    partitioned = _assign_tasks_by_quarter(
        combined,
        statements,
        xxhash64(*STATEMENT_KEY, when(is_large, col("account_code"))),
    )
    return _pair_old_and_new(
        partitioned, [name for name in table.columns if name not in KEY], dedup_order
    )


def _statement_sizes(submissions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each statement's total ``count`` of source and stored rows, with ``submitted`` and ``submitted_at``."""
    return checkpoint_rows(
        submissions.withColumn("submitted", lit(True))
        .unionByName(
            stored.groupBy(*STATEMENT_KEY).count().withColumn("submitted", lit(False)),
            allowMissingColumns=True,
        )
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.sum("count").alias("count"),
            *(F.max(name).alias(name) for name in ("submitted", "submitted_at")),
        )
    )


def _assign_tasks_by_quarter(
    df: DataFrame, statements: DataFrame, key_hash: Column
) -> DataFrame:
    """Allocate tasks to quarters by row count, then repartition by ``_task``, chosen per quarter by ``key_hash``."""
    quarter = unix_date(expr(QUARTER_PARTITION.expression))
    quarter_sizes = statements.groupBy(quarter).sum("count").collect()
    task_counts = [
        estimate_task_count(df.sparkSession, count) for _, count in quarter_sizes
    ]
    *offsets, total_tasks = accumulate(task_counts, initial=0)
    index = array_position(
        _int_array_literal([day for day, _ in quarter_sizes]), quarter
    ).cast("int")
    task_id = element_at(_int_array_literal(offsets), index) + pmod(
        key_hash, element_at(_int_array_literal(task_counts), index)
    )
    return df.withColumn("_task", task_id.cast("int")).repartitionById(
        max(1, total_tasks), "_task"
    )


def _int_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<int>")


def _pair_old_and_new(
    partitioned: DataFrame, columns: Sequence[str], dedup_order: Sequence[Column]
) -> DataFrame:
    """Pair each key's stored row with its top-ranked source row.

    Both windows share one sort: within a key, source rows come first, in ``dedup_order``.
    """
    is_stored = col("_stored")
    values = struct(*columns)
    key_window = Window.partitionBy("_task", *KEY).orderBy(is_stored, *dedup_order)
    new_row = first(when(~is_stored, values)).over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    statement_window = Window.partitionBy("_task", *STATEMENT_KEY)
    submitted = F.max(~is_stored)
    submitted_at = F.max(when(~is_stored, col("ingested_at")))
    return (
        partitioned.withColumns(
            {"new": new_row, "_last": lead(is_stored).over(key_window).isNull()}
        )
        .select(
            *KEY,
            when(is_stored, values).alias("old"),
            "new",
            coalesce("submitted", submitted.over(statement_window)).alias("submitted"),
            coalesce("submitted_at", submitted_at.over(statement_window)).alias(
                "submitted_at"
            ),
            "_last",
        )
        .filter("old IS NOT NULL OR _last")
        .drop("_last")
    )
