"""DuckDB reference queries for the merge and history jobs."""

from ledgerlake.plans.shared_sql import (
    IS_INCOME_ACCOUNT,
    KEY,
    SILVER_COLUMNS,
    TYPED_ROWS,
    IS_VALID_ROW,
    VALID_ROWS,
    class_total,
    first_per_key_sql,
    gold,
)

CHANGE_FEED = f"""
    SELECT {SILVER_COLUMNS}, dense_rank() OVER (ORDER BY ingested_at) AS commit_version, 'insert' AS change_type
    FROM ledger_balances QUALIFY year(ingested_at) = 2018
"""

SILVER_INSERT_MERGE = f"""
    SELECT {KEY}, closing_balance, source_file, ingested_at, 'existing' AS origin FROM ledger_balances
    UNION ALL
    SELECT {KEY}, closing_balance, source_file, ingested_at, 'inserted'
    FROM {first_per_key_sql(TYPED_ROWS)} source ANTI JOIN ledger_balances USING ({KEY}) WHERE {IS_VALID_ROW}
"""

RESTATEMENT_UPSERT = f"""
    WITH paired AS (
        SELECT {KEY}, s, t, CASE WHEN t.ingested_at IS NULL THEN 'inserted'
            WHEN s.ingested_at > t.ingested_at AND s.closing_balance <> t.closing_balance THEN 'updated'
            ELSE 'unchanged' END AS outcome
        FROM ledger_balances t FULL JOIN {first_per_key_sql(VALID_ROWS, "ingested_at DESC, row_id DESC")} s USING ({KEY}))
    SELECT {KEY}, if(outcome = 'unchanged', t.closing_balance, s.closing_balance) AS closing_balance,
        if(outcome = 'unchanged', t.source_file, s.source_file) AS source_file,
        if(outcome = 'unchanged', t.ingested_at, s.ingested_at) AS ingested_at,
        outcome, if(outcome = 'updated', t.closing_balance, NULL) AS previous_balance
    FROM paired
"""

STATEMENT_REPLACE = f"""
    WITH latest AS (
        SELECT * FROM {VALID_ROWS} QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY entity_id, period_date)),
    replaced AS (SELECT * FROM ledger_balances SEMI JOIN latest USING (entity_id, period_date))
    SELECT {KEY}, CASE WHEN t.closing_balance IS NULL THEN 'insert' WHEN s.closing_balance IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
        t.closing_balance AS old_balance, s.closing_balance AS new_balance
    FROM replaced t FULL JOIN {first_per_key_sql("latest", "row_id")} s USING ({KEY})
    WHERE t.closing_balance IS DISTINCT FROM s.closing_balance
"""

GOLD_INCREMENTAL_REFRESH = f"""
    SELECT now.* EXCLUDE (touched), if(before.net_result IS NULL, 'insert', 'update') AS change_type,
        before.net_result AS previous_net_result
    FROM ({gold("ledger_balances", touched="year(max(ingested_at)) >= 2019")}) now
    LEFT JOIN ({gold("(FROM ledger_balances WHERE year(ingested_at) < 2019)")}) before
        USING (entity_id, period_date)
    WHERE touched
"""

BALANCE_VERSIONS = f"""
    WITH starts AS (
        SELECT * FROM {first_per_key_sql(VALID_ROWS, "row_id", f"{KEY}, ingested_at")}
        QUALIFY closing_balance IS DISTINCT FROM lag(closing_balance) OVER (PARTITION BY {KEY} ORDER BY ingested_at))
    SELECT {KEY}, (row_number() OVER in_time)::INT AS version_no, closing_balance, source_file,
        ingested_at AS valid_from, lead(ingested_at) OVER in_time AS valid_to
    FROM starts WINDOW in_time AS (PARTITION BY {KEY} ORDER BY ingested_at)
"""

RESTATEMENT_IMPACT = f"""
    WITH accounts AS (
        SELECT {KEY}, first(closing_balance ORDER BY ingested_at, row_id) AS earliest,
            last(closing_balance ORDER BY ingested_at, row_id) AS latest
        FROM {VALID_ROWS} WHERE {IS_INCOME_ACCOUNT} GROUP BY {KEY})
    SELECT entity_id, period_date, count(*) FILTER (earliest <> latest) AS restated_accounts,
        {class_total(3, "earliest")} AS first_revenue, {class_total(3, "latest")} AS latest_revenue,
        {class_total(4, "earliest")} AS first_expense, {class_total(4, "latest")} AS latest_expense,
        (latest_revenue - latest_expense - first_revenue + first_expense)::DECIMAL(30,2) AS net_change
    FROM accounts GROUP BY entity_id, period_date HAVING restated_accounts > 0
"""

INDICATOR_VINTAGES = f"""
    WITH updates AS (
        SELECT entity_id, period_date, ingested_at, {class_total(3)} AS earned, {class_total(4)} AS spent,
            string_agg(DISTINCT source_file, '|' ORDER BY source_file) AS source_files
        FROM ledger_balances WHERE {IS_INCOME_ACCOUNT} GROUP BY ALL)
    SELECT entity_id, period_date, ingested_at AS valid_from, lead(ingested_at) OVER in_time AS valid_to,
        (sum(earned) OVER in_time)::DECIMAL(28,2) AS revenue, (sum(spent) OVER in_time)::DECIMAL(28,2) AS expense,
        (sum(earned - spent) OVER in_time)::DECIMAL(29,2) AS net_result, source_files
    FROM updates WINDOW in_time AS (PARTITION BY entity_id, period_date ORDER BY ingested_at)
"""

LATE_ARRIVAL_REPORT = f"""
    SELECT period_date, count(*) AS statements, count(*) FILTER (days > 90) AS late_statements,
        list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag_days, max(days) AS max_lag_days
    FROM (
        SELECT period_date, (min(ingested_at)::DATE - period_date)::INT AS days
        FROM {VALID_ROWS} GROUP BY entity_id, period_date)
    GROUP BY period_date
"""
