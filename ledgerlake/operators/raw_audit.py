"""Audits of the raw-to-silver load: duplicates, rule violations and row count reconciliation."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from ledgerlake.functions.accounts import sum_where
from ledgerlake.functions.times import epoch_micros
from ledgerlake.ledger import (
    AMOUNT_RULE,
    ARRIVAL_ORDER,
    BRONZE,
    DROP_RULES,
    KEY,
    RAW_KEY,
    RAW_TEXT_COLUMNS,
    SILVER,
    SILVER_COLUMNS,
    UPDATE_KEY,
    ledger_rules,
    period_rule,
    with_typed_fields,
)
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.operators.event_log import EVENT_LOG, build_update_events
from ledgerlake.operators.quality import (
    FAILED_UPDATES,
    broken_rules,
    expectations,
    exclude_failed_updates,
    passes_all_rules,
    report_failed_updates,
    evaluate_updates,
)
from ledgerlake.operators.staging import (
    checkpoint_rows,
    apply_join_hint,
    prefilter_by_hash,
)
from ledgerlake.session import bounded_tasks
from ledgerlake.sources.tables import SplitTables, Table, TableSpec, Warehouse

VALIDATED_RAW = replace(
    BRONZE,
    name="bronze_gated",
    comment="Raw rows of the updates that passed.",
    protected=False,
)

RETAINED_ROWS = replace(SILVER, name="silver_kept_rows", partition=None, batched=True)

RULE_COUNT_LOG = replace(EVENT_LOG, name="rule_count_log", batched=False)

RAW_QUARANTINE = TableSpec(
    "raw_quarantine",
    layer="silver",
    comment="First rows that broke a drop rule, as they were delivered, for repair.",
    columns=f"{BRONZE.columns}, broken_rules string",
    batched=True,
)


def survivors(raw: DataFrame) -> DataFrame:
    """Return the first typed row per key, with its amount and arrival order columns."""
    return first_per_key(
        with_typed_fields(raw).select(*KEY, *ARRIVAL_ORDER, "closing_balance"),
        KEY,
        ARRIVAL_ORDER,
    )


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Return the first row per key, with the key's total row count (``copies``) and distinct amount count."""
    per_amount = (
        with_typed_fields(raw)
        .groupBy(*KEY, "closing_balance")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, "closing_balance")).alias("first"),
            count("*").alias("copies"),
        )
    )
    per_key = per_amount.groupBy(*KEY).agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("copies"),
        count("closing_balance").alias("distinct_balances"),
    )
    return per_key.select(
        "first.row_id", *KEY, "first.closing_balance", "copies", "distinct_balances"
    )


def build_rule_count_events(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build log events with rule counts per update. Every key's first row is counted, even in rejected updates."""
    rules = ledger_rules(as_of)
    is_valid = passes_all_rules(DROP_RULES)
    updates = evaluate_updates(
        survivors(raw),
        rules,
        UPDATE_KEY,
        expectations(rules).alias("expectations"),
        count_if(~is_valid).alias("bad_rows"),
    )
    passed = (col("violations") == 0).cast("long")
    event_columns = {
        "update_id": epoch_micros(col("ingested_at")),
        "first_file": lit(None).cast("string"),
        "rows_read": col("row_count"),
        "rows_published": passed * (col("row_count") - col("bad_rows")),
        "rows_dropped": passed * col("bad_rows"),
    }
    return build_update_events(updates.withColumns(event_columns))


def validate_update_periods(
    raw: DataFrame, target: Table, as_of: date | None = None
) -> DataFrame:
    """Overwrite ``target`` with the updates whose periods are all valid, and return a report on every update.

    For a failed update, the report includes the violated rule in ``failed_rules`` and the first invalid row.
    Failed updates are also written, with their rule, to the warehouse's ``failed_updates`` table.
    """
    rule = period_rule(as_of)
    first_bad_row_id = F.min(when(~rule.holds, col("row_id"))).alias("first_bad_row_id")
    results = checkpoint_rows(
        evaluate_updates(with_typed_fields(raw), [rule], UPDATE_KEY, first_bad_row_id)
    )
    has_failed = col("violations") > 0
    report_failed_updates(
        results.filter(has_failed), target.warehouse.table(FAILED_UPDATES)
    )
    failed = apply_join_hint(results.filter(has_failed))
    target.replace(raw.join(failed, UPDATE_KEY, "left_anti"))

    row_details = raw.selectExpr(
        "row_id AS first_bad_row_id", "data AS bad_value", "source_file AS bad_file"
    )
    failure_details = row_details.join(failed, "first_bad_row_id")
    report = results.filter(~has_failed).unionByName(
        failure_details, allowMissingColumns=True
    )
    return report.withColumn("outcome", when(has_failed, "failed").otherwise("passed"))


def split_by_drop_rules(raw: DataFrame, warehouse: Warehouse) -> SplitTables:
    """Write each key's first row as a typed row if valid, or quarantine its raw values and violated drop rules."""
    # Shuffle the raw text columns only for invalid rows.
    violated_rules = broken_rules(DROP_RULES).alias("broken_rules")
    failure_details = when(
        ~passes_all_rules(DROP_RULES), struct(*RAW_TEXT_COLUMNS, violated_rules)
    )
    typed = with_typed_fields(raw).select(
        *SILVER_COLUMNS, "row_id", failure_details.alias("evidence")
    )
    deduplicated = first_per_key(typed, KEY, ARRIVAL_ORDER).select("*", "evidence.*")
    tables = SplitTables(warehouse, RETAINED_ROWS, RAW_QUARANTINE)
    with bounded_tasks(raw.sparkSession, raw.count()):
        tables.write_batch(deduplicated, col("evidence").isNull(), batch_id=0)
    return tables


def find_shadowed_rows(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the first valid row for each key whose earliest row is invalid, along with that blocking row.

    Silver would gain these rows if validation ran before deduplication. Rows with the same key can differ
    in validity only by amount, so only keys with an unparseable amount are checked.
    """
    typed = with_typed_fields(raw)
    candidates = prefilter_by_hash(
        typed, typed.filter(~AMOUNT_RULE.holds), *map(col, RAW_KEY)
    )
    per_key = candidates.groupBy(*KEY).agg(
        F.min(struct(*ARRIVAL_ORDER, "vl_saldo_final")).alias("first"),
        F.min(
            when(
                passes_all_rules(ledger_rules(as_of)),
                struct(*ARRIVAL_ORDER, "closing_balance"),
            )
        ).alias("first_valid"),
    )
    return per_key.filter("first.row_id <> first_valid.row_id").selectExpr(
        *KEY,
        "first.row_id AS blocking_row_id",
        "first.vl_saldo_final AS blocking_amount",
        "first_valid.row_id",
        "first_valid.closing_balance",
    )


def reconcile_files(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count each source file's rows by outcome: rejected with a failed update, duplicate, dropped or published."""
    accepted, failed_updates = exclude_failed_updates(
        with_typed_fields(raw), [period_rule(as_of)], UPDATE_KEY
    )
    rejected_count = when(col("violations").isNotNull(), col("count")).otherwise(0)
    read_counts = (
        raw.groupBy("source_file", *UPDATE_KEY)
        .count()
        .join(failed_updates, UPDATE_KEY, "left")
        .groupBy("source_file")
        .agg(
            F.sum("count").alias("rows_read"),
            F.sum(rejected_count).alias("rows_refused"),
        )
    )
    is_valid = passes_all_rules(DROP_RULES)
    load_metrics = (
        first_per_key(
            accepted.select(*KEY, *ARRIVAL_ORDER, "closing_balance", "source_file"),
            KEY,
            ARRIVAL_ORDER,
        )
        .groupBy("source_file")
        .agg(
            count_if(~is_valid).alias("rows_dropped"),
            count_if(is_valid).alias("rows_published"),
            sum_where(is_valid).alias("published_total"),
        )
    )
    duplicate_count = expr(
        "rows_read - rows_refused - rows_dropped - rows_published"
    ).alias("rows_duplicate")
    filled_metrics = {name: coalesce(name, lit(0)) for name in load_metrics.columns[1:]}
    return (
        read_counts.join(load_metrics, "source_file", "left")
        .withColumns(filled_metrics)
        .select(*read_counts.columns, duplicate_count, *filled_metrics)
    )
