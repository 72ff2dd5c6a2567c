"""DuckDB reference queries for the load jobs. Results do not depend on how updates are split across runs."""

from ledgerlake.plans.files_sql import BRONZE_ROWS, FIRST_DELIVERIES, raw_lines_sql
from ledgerlake.plans.shared_sql import (
    IS_INCOME_ACCOUNT,
    PASSES_DROP_RULES,
    KEY,
    IS_PLAUSIBLE_PERIOD,
    PUBLISHED_ROWS,
    RULES,
    SILVER_COLUMNS,
    TYPED_ROWS,
    IS_VALID_ROW,
    VALID_ROWS,
    accepted,
    first_per_key_sql,
    gold,
    rule_counts,
    typed_rows_sql,
)

ENTITY_INDICATORS = gold(PUBLISHED_ROWS)

GOLD_REFRESH = gold("ledger_balances")

SILVER_UPDATE = f"SELECT {SILVER_COLUMNS} FROM {PUBLISHED_ROWS}"

_POST_DEDUP_RULES = {
    name: (action, f"if(survives, {predicate}, NULL)")
    for name, (action, predicate) in RULES.items()
}

SILVER_RULE_LOG = f"""
    WITH gated AS (SELECT *, bool_and({IS_PLAUSIBLE_PERIOD}) OVER (PARTITION BY ingested_at) AS accepted FROM {TYPED_ROWS}),
    judged AS (
        SELECT *, 1 = row_number() OVER (
            PARTITION BY {KEY}, if(accepted, NULL, ingested_at) ORDER BY ingested_at, row_id) AS survives
        FROM gated)
    {rule_counts("judged", "ingested_at", _POST_DEDUP_RULES)}
"""

_LINE_ORDER = "arrived_at, file_id, line_no"


def _gold_from_files_sql(files: str) -> str:
    return gold(
        f"(SELECT * FROM {first_per_key_sql(accepted(typed_rows_sql(raw_lines_sql(files))), _LINE_ORDER)} WHERE {PASSES_DROP_RULES})"
    )


TRIGGERED_UPDATE = _gold_from_files_sql(FIRST_DELIVERIES)

LASTING_EVENT_LOG = f"""
    WITH lines AS MATERIALIZED (SELECT *, if(arrived_at < '2024-01-01', 1, 2) AS run_no FROM {typed_rows_sql(BRONZE_ROWS)}),
    updates AS (
        SELECT run_no, arrived_at, if(bool_and({IS_PLAUSIBLE_PERIOD}), 'published', 'failed') AS outcome, count(*) AS bronze_rows
        FROM lines GROUP BY run_no, arrived_at
        UNION ALL SELECT DISTINCT 3, arrived_at, 'published', 0 FROM lines),
    survivors AS (
        SELECT run_no, arrived_at, {KEY}, {IS_VALID_ROW} AS kept FROM {first_per_key_sql(accepted("lines"), _LINE_ORDER)}
        UNION ALL SELECT 3, arrived_at, {KEY}, {IS_VALID_ROW} FROM {first_per_key_sql("lines", _LINE_ORDER)}),
    counts AS (
        SELECT run_no, arrived_at, count(*) FILTER (kept) AS published, count(*) FILTER (NOT kept) AS dropped
        FROM survivors GROUP BY ALL)
    SELECT updates.*, coalesce(published, 0) AS silver_rows, coalesce(dropped, 0) AS dropped_rows,
        (SELECT count(DISTINCT (entity_id, period_date)) FROM survivors
         WHERE kept AND {IS_INCOME_ACCOUNT} AND run_no BETWEEN if(updates.run_no = 3, 3, 1) AND updates.run_no) AS gold_rows
    FROM updates LEFT JOIN counts USING (run_no, arrived_at)
"""

REWRITTEN_FILE_RELOAD = f"""
    WITH latest AS {first_per_key_sql("landing_files", "arrived_at DESC, file_id DESC", "file_path")},
    replacements AS (
        SELECT * FROM latest
        WHERE file_id NOT IN (SELECT file_id FROM {typed_rows_sql(raw_lines_sql("latest"))} WHERE NOT {IS_PLAUSIBLE_PERIOD})),
    corrected AS (
        SELECT original.file_id, file_path, original.arrived_at,
            coalesce(replacements.file_bytes, original.file_bytes) AS file_bytes
        FROM {FIRST_DELIVERIES} original LEFT JOIN replacements USING (file_path))
    SELECT entity_id, period_date,
        CASE WHEN was.revenue IS NULL THEN 'insert' WHEN now.revenue IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        was.revenue AS old_revenue, was.expense AS old_expense, now.revenue AS new_revenue, now.expense AS new_expense
    FROM ({TRIGGERED_UPDATE}) was FULL JOIN ({_gold_from_files_sql("corrected")}) now USING (entity_id, period_date)
    WHERE was.revenue IS DISTINCT FROM now.revenue OR was.expense IS DISTINCT FROM now.expense
"""

CHECKPOINT_RESUME = f"""
    WITH updates AS (
        SELECT ingested_at, if(bool_and({IS_PLAUSIBLE_PERIOD}), 'published', 'failed') AS outcome, count(*) AS rows_read
        FROM {TYPED_ROWS} GROUP BY ingested_at),
    published AS (SELECT ingested_at, count(*) AS n, sum(closing_balance) AS total FROM {PUBLISHED_ROWS} GROUP BY 1)
    SELECT updates.*, coalesce(n, 0) AS rows_published, coalesce(total, 0)::DECIMAL(28,2) AS published_total,
        sum(coalesce(n, 0)) OVER (ORDER BY ingested_at)::BIGINT AS silver_rows
    FROM updates LEFT JOIN published USING (ingested_at)
"""

REBUILD_FROM_RAW = gold(
    f"(SELECT * FROM {first_per_key_sql(TYPED_ROWS)} WHERE {IS_VALID_ROW})"
)

STREAM_DEDUP = f"SELECT {KEY}, ingested_at, row_id, closing_balance FROM {first_per_key_sql(TYPED_ROWS)}"

STREAM_IGNORED_CORRECTIONS = f"""
    SELECT row_id, {KEY}, first_value(row_id) OVER copies AS first_row_id,
        first_value(closing_balance) OVER copies AS first_balance, closing_balance,
        (closing_balance::DECIMAL(19,2) - first_balance)::DECIMAL(19,2) AS difference, ingested_at
    FROM {VALID_ROWS}
    WINDOW copies AS (PARTITION BY {KEY} ORDER BY ingested_at, row_id)
    QUALIFY difference <> 0
"""

STREAM_INDICATORS = gold(
    "ledger_balances", account_rows="count(*)", last_ingested_at="max(ingested_at)"
)
