"""Streaming deduplication that keeps the first row per key, however late its duplicates arrive.

The rows already stored serve as the state. Spark's streaming ``dropDuplicates`` would keep a second copy
of every key in its state store, shuffle all duplicates of a key to one task, and pick an arbitrary row
of a batch rather than the earliest.
"""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from ledgerlake.ledger import (
    ARRIVAL_ORDER,
    QUARTER_PARTITION,
    KEY,
    RAW_KEY,
    read_candidate_rows,
    filter_valid_rows,
    with_typed_fields,
)
from ledgerlake.operators.dedup import first_per_new_key
from ledgerlake.operators.staging import prepare_lookup
from ledgerlake.session import bounded_tasks
from ledgerlake.sources.tables import Table, TableSpec, Warehouse
from ledgerlake.streaming.runner import run_available_now

FIRST_ROWS = TableSpec(
    "first_rows",
    layer="silver",
    comment="The first raw row of each entity, period and account.",
    columns="entity_id string, period_date date, account_code string, ingested_at timestamp_ntz, "
    "row_id bigint, closing_balance decimal(18,2)",
    partition=QUARTER_PARTITION,
    batched=True,
)

FIRST_AMOUNTS = replace(
    FIRST_ROWS,
    name="first_amounts",
    comment="The first valid row of each key, listed again by every later batch that contested its amount.",
    columns=f"{FIRST_ROWS.columns}, contested boolean",
)

IGNORED_CORRECTIONS = TableSpec(
    "ignored_corrections",
    layer="log",
    comment="Later amounts that differ from the first one sent for their key.",
    columns="row_id bigint, entity_id string, period_date date, account_code string, first_row_id bigint, "
    "first_balance decimal(18,2), closing_balance decimal(18,2), difference decimal(19,2), "
    "ingested_at timestamp_ntz",
    batched=True,
)

# Projections on a micro-batch are not pushed down to the source, so columns are pruned on the stream.
_KEYED_AMOUNT_COLUMNS = [*RAW_KEY, "vl_saldo_final", *ARRIVAL_ORDER]


def read_prior_candidates(rows: DataFrame, batch_id: int, *tables: Table) -> DataFrame:
    """Read the records from earlier micro-batches in ``tables`` that may share a key with ``rows``.

    Only the partitions for the quarters present in ``rows`` are listed and read.
    """

    def read_partitions(periods: DataFrame) -> DataFrame:
        quarters = tables[0].partitions_of(periods) if batch_id > 0 else set()
        scans = (
            table.scan_before(batch_id, quarters).select(*tables[0].columns)
            for table in tables
        )
        return reduce(DataFrame.union, scans)

    return (
        read_candidate_rows(read_partitions, rows)
        if batch_id > 0
        else read_partitions(rows)
    )


def deduplicate_ledger(raw_stream: DataFrame, warehouse: Warehouse) -> Table:
    """Deduplicate a raw stream by business key, without applying quality rules."""
    table = warehouse.table(FIRST_ROWS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = with_typed_fields(batch_df).select(*table.columns)
        existing = read_prior_candidates(rows, batch_id, table)
        table.write_batch(
            first_per_new_key(rows, existing, KEY, ARRIVAL_ORDER), batch_id
        )

    with bounded_tasks(raw_stream.sparkSession):
        run_available_now(
            raw_stream.select(*_KEYED_AMOUNT_COLUMNS), table.progress(), process_batch
        )
    return table


def report_ignored_corrections(
    raw_stream: DataFrame, warehouse: Warehouse, as_of: date | None = None
) -> Table:
    """Log each valid row whose amount differs from the first valid amount for its key."""
    amounts = warehouse.table(FIRST_AMOUNTS)
    corrections = warehouse.table(IGNORED_CORRECTIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = filter_valid_rows(batch_df, as_of).select(
            *KEY, *ARRIVAL_ORDER, "closing_balance"
        )
        existing = read_prior_candidates(rows, batch_id, amounts)
        amounts.write_batch(_get_new_or_conflicting_keys(rows, existing), batch_id)
        # Most keys only ever have one amount, so join against just the few with conflicts.
        conflicts = amounts.read_batch(batch_id).filter("contested")
        first_amounts = conflicts.selectExpr(
            *KEY, "row_id AS first_row_id", "closing_balance AS first_balance"
        )
        mismatches = rows.join(prepare_lookup(first_amounts), KEY).filter(
            "closing_balance <> first_balance"
        )
        corrections.write_batch(
            mismatches.withColumn(
                "difference", expr("closing_balance - first_balance")
            ),
            batch_id,
        )

    with bounded_tasks(raw_stream.sparkSession):
        run_available_now(
            raw_stream.select(*_KEYED_AMOUNT_COLUMNS),
            corrections.progress(),
            process_batch,
        )
    return corrections


def _get_new_or_conflicting_keys(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first row of each key that is new in ``rows`` or has a conflicting amount there."""
    prior_rows = existing.select(*rows.columns, lit(False).alias("new"))
    return (
        prior_rows.union(rows.withColumn("new", lit(True)))
        .groupBy(*KEY)
        .agg(
            F.min(struct("new", *ARRIVAL_ORDER, "closing_balance")).alias("first"),
            (F.min("closing_balance") != F.max("closing_balance")).alias("contested"),
        )
        .select(*KEY, "first.*", "contested")
        .filter("new OR contested")
    )
