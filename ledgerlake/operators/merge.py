"""Insert, upsert and replace operations on stored tables.

Merges are idempotent, and read and rewrite only the quarter partitions present in the source.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, expr, lit, struct, when

from ledgerlake.functions.parsing import MONEY
from ledgerlake.ledger import (
    ARRIVAL_ORDER,
    KEY,
    SILVER,
    SILVER_COLUMNS,
    STATEMENT_KEY,
    ledger_rules,
    filter_candidate_rows,
    with_typed_fields_once,
    extract_statement_keys,
    filter_valid_rows,
)
from ledgerlake.operators.dedup import first_per_key, first_per_new_key, last_per_key
from ledgerlake.operators.indicators import filter_income_rows, indicators
from ledgerlake.operators.pairing import pair_with_stored
from ledgerlake.operators.quality import passes_all_rules
from ledgerlake.operators.staging import (
    checkpoint_rows,
    prevent_broadcast,
    apply_join_hint,
    written,
)
from ledgerlake.session import bounded_tasks
from ledgerlake.sources.tables import Table, Warehouse

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

MERGED_SILVER = replace(
    SILVER,
    name="silver_merged",
    columns=f"{SILVER.columns}, last_change string, previous_balance {MONEY}",
)

# Break ties in arrival order so that deduplication is deterministic across reruns.
_TIE_BREAKERS = [name for name in SILVER_COLUMNS if name not in KEY + ARRIVAL_ORDER]


def init_merge_table(balances: DataFrame, warehouse: Warehouse) -> Table:
    """Return the silver merge target table, seeding it with ``balances`` if it is empty.

    The table extends the silver schema with ``last_change``, the row's latest change type, and
    ``previous_balance``, the balance before that change. Both are null until a merge changes the row.
    """
    silver = warehouse.table(MERGED_SILVER)
    if silver.read().isEmpty():
        with bounded_tasks(silver.spark):
            silver.append(_marked(balances, last_change=None))
    return silver


def upsert(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``source`` into ``table``, matching on ``keys``. Key values must not be null.

    ``source`` is evaluated several times, so use :func:`checkpoint_rows` if it is expensive to compute.
    """
    unchanged = table.read_near(source).join(
        prevent_broadcast(source), list(keys), "left_anti"
    )
    table.replace_partitions(unchanged.unionByName(source.select(*table.columns)))


def insert_new_keys(silver: Table, raw: DataFrame, as_of: date | None = None) -> None:
    """Append the first raw row for each new key if that row is valid. Existing rows are never modified."""
    row_count = raw.count()
    with bounded_tasks(silver.spark, row_count):
        statement_keys = checkpoint_rows(extract_statement_keys(raw))
    stored = silver.read_near(statement_keys)
    published = filter_candidate_rows(stored, statement_keys)
    new = first_per_new_key(
        with_typed_fields_once(raw).select(*SILVER_COLUMNS, "row_id"),
        published,
        KEY,
        ARRIVAL_ORDER,
    )
    with bounded_tasks(silver.spark, row_count + stored.count()):
        silver.append(
            _marked(new.filter(passes_all_rules(ledger_rules(as_of))), INSERT)
        )


def upsert_restatements(
    silver: Table, raw: DataFrame, as_of: date | None = None
) -> None:
    """Upsert the latest valid raw row per key, updating only if it is newer and has a different amount."""
    valid = filter_valid_rows(raw, as_of).select(*SILVER_COLUMNS, "row_id")
    latest_first = [desc(name) for name in (*ARRIVAL_ORDER, *_TIE_BREAKERS)]
    use_new = expr(
        "old IS NULL OR (new.ingested_at > old.ingested_at AND new.closing_balance <> old.closing_balance)"
    )
    with bounded_tasks(silver.spark, raw.count()):
        pairs = pair_with_stored(
            silver, valid, latest_first, lambda df: last_per_key(df, KEY, ARRIVAL_ORDER)
        )
        merged = _with_changes(pairs).withColumn(
            "row", when(use_new, col("new")).otherwise(col("old"))
        )
        silver.replace_partitions(merged.select(*KEY, "row.*"), clustered=True)


def replace_statements(
    silver: Table, raw: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Fully replace each statement present in ``raw`` with its latest valid submission.

    Accounts missing from the submission are deleted. Returns one row per key whose balance was
    inserted, updated or deleted, with ``change_type``, ``old_balance`` and ``new_balance``.
    """
    valid = filter_valid_rows(raw, as_of).select(*SILVER_COLUMNS, "row_id")
    dedup_order = [desc("ingested_at"), *map(asc, ["row_id", *_TIE_BREAKERS])]

    def deduplicate_latest_submission(df: DataFrame) -> DataFrame:
        return first_per_key(df.filter("ingested_at = submitted_at"), KEY, ["row_id"])

    with bounded_tasks(silver.spark, raw.count()):
        pairs = _with_changes(
            pair_with_stored(silver, valid, dedup_order, deduplicate_latest_submission)
        )
        row = expr(
            "CASE WHEN NOT submitted THEN old WHEN new.ingested_at = submitted_at THEN new END"
        )
        # Materialize first so the change report stays readable after its input files are overwritten.
        merged = written(
            pairs.select(
                *KEY, row.alias("row"), col("old.closing_balance").alias("old_balance")
            )
        )
        silver.replace_partitions(
            merged.filter("row IS NOT NULL").select(*KEY, "row.*"), clustered=True
        )
    return merged.filter("old_balance IS DISTINCT FROM row.closing_balance").select(
        *KEY,
        coalesce("row.last_change", lit(DELETE)).alias("change_type"),
        "old_balance",
        col("row.closing_balance").alias("new_balance"),
    )


def refresh_gold(gold: Table, balances: DataFrame) -> None:
    """Run a full refresh of the gold table.

    Readers see the old rows until the new ones are written. The table is truncated first only if an
    entire quarter partition must be dropped, and only after the new rows have been computed.
    """
    if gold.read().isEmpty():
        gold.append(indicators(balances))
        return
    refreshed = checkpoint_rows(indicators(balances))
    if gold.partitions() <= gold.partitions_of(refreshed):
        gold.replace_partitions(refreshed)
    else:
        gold.replace(refreshed)


def refresh_gold_incrementally(
    gold: Table, balances: DataFrame, increment: DataFrame
) -> DataFrame:
    """Refresh the gold rows affected by ``increment``, the rows newly added to ``balances``.

    Affected statements are re-aggregated from scratch, which makes the refresh idempotent. Returns
    their gold rows with ``change_type`` and ``previous_net_result``.
    """
    affected_keys = checkpoint_rows(
        filter_income_rows(increment).select(*STATEMENT_KEY).distinct()
    )
    previous = gold.read_near(affected_keys).selectExpr(
        *STATEMENT_KEY, "net_result AS previous_net_result"
    )
    change_type = when(col("previous_net_result").isNull(), INSERT).otherwise(UPDATE)
    changes = checkpoint_rows(
        indicators(filter_candidate_rows(balances, affected_keys))
        .join(apply_join_hint(affected_keys), STATEMENT_KEY)
        .join(prevent_broadcast(previous), STATEMENT_KEY, "left")
        .select(*gold.columns, change_type.alias("change_type"), "previous_net_result")
    )
    upsert(gold, changes, STATEMENT_KEY)
    return changes


def diff_gold(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return old and new amounts for statements whose revenue or expense differs between two gold tables."""
    totals = struct("revenue", "expense")
    old = before.select(*STATEMENT_KEY, totals.alias("old"))
    new = after.select(*STATEMENT_KEY, totals.alias("new"))
    change_type = (
        when(col("old").isNull(), INSERT)
        .when(col("new").isNull(), DELETE)
        .otherwise(UPDATE)
    )
    amounts = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in ("revenue", "expense")
    )
    changed = old.join(new, STATEMENT_KEY, "full").filter("old IS DISTINCT FROM new")
    return changed.select(*STATEMENT_KEY, change_type.alias("change_type"), *amounts)


def _marked(df: DataFrame, last_change: str | None) -> DataFrame:
    change_columns = {
        "last_change": lit(last_change).cast("string"),
        "previous_balance": lit(None).cast(MONEY),
    }
    return df.select(*SILVER_COLUMNS).withColumns(change_columns)


def _with_changes(pairs: DataFrame) -> DataFrame:
    """Add ``last_change`` and ``previous_balance`` to each ``new`` struct by comparing it with ``old``."""
    old, new = col("old"), col("new")
    same_amount = new["closing_balance"] == old["closing_balance"]
    last_change = (
        when(old.isNull(), INSERT)
        .when(same_amount, old["last_change"])
        .otherwise(UPDATE)
    )
    previous_balance = when(same_amount, old["previous_balance"]).otherwise(
        old["closing_balance"]
    )
    annotated = new.withField("last_change", last_change).withField(
        "previous_balance", previous_balance
    )
    return pairs.withColumn("new", annotated)
