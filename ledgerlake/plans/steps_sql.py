"""DuckDB reference queries for the individual pipeline steps."""

from ledgerlake.plans.shared_sql import (
    IS_VALID_ID,
    IS_INCOME_ACCOUNT,
    PASSES_DROP_RULES,
    KEY,
    IS_PLAUSIBLE_PERIOD,
    RULES,
    SILVER_COLUMNS,
    STATEMENTS,
    TYPED_ROWS,
    first_per_key_sql,
    gold,
    rule_counts,
)

TYPED_IDENTIFIERS = f"SELECT row_id, entity_id, account_code FROM {TYPED_ROWS}"

TYPED_DATES = (
    f"SELECT data, count(*) AS row_count, period_date FROM {TYPED_ROWS} GROUP BY ALL"
)

POINTED_AMOUNTS = """
    SELECT row_id, replace(vl_saldo_final, ',', '.') AS as_current,
        if(contains(vl_saldo_final, ','), translate(vl_saldo_final, ',.', '.'), vl_saldo_final) AS as_old
    FROM ledger_raw
"""

TYPED_AMOUNTS = f"SELECT row_id, vl_saldo_final, closing_balance FROM {TYPED_ROWS}"

PRESENCE_BY_FILE = rule_counts(
    TYPED_ROWS,
    "source_file",
    {name: RULES[name] for name in ("conta_contabil_presente", "valor_numerico")},
)

CHECKED_ENTITY_IDS = f"SELECT entity_id, count(*) AS row_count, {IS_VALID_ID} AS valid FROM {TYPED_ROWS} GROUP BY ALL"

CHECKED_PERIODS = f"SELECT data, count(*) AS row_count, {IS_PLAUSIBLE_PERIOD} AS plausible FROM {TYPED_ROWS} GROUP BY ALL"

PERIODS_AS_OF_TODAY = rule_counts(
    TYPED_ROWS,
    "ingested_at",
    {
        "competencia_plausivel": (
            "fail",
            "coalesce(period_date BETWEEN DATE '2010-01-01' AND today(), false)",
        )
    },
)

KEPT_ROWS = f"SELECT {KEY}, ingested_at, row_id, closing_balance FROM {first_per_key_sql(TYPED_ROWS)} WHERE {PASSES_DROP_RULES}"

ACCOUNT_CLASSES = "SELECT DISTINCT account_code, left(account_code, 1) AS account_class FROM ledger_balances"

NAMED_CLASSES = f"""
    SELECT {KEY}, closing_balance, CASE left(account_code, 1) WHEN '1' THEN 'assets' WHEN '2' THEN 'liabilities'
        WHEN '3' THEN 'revenue' WHEN '4' THEN 'expense' ELSE 'other' END AS class_name
    FROM ledger_balances
"""

INCOME_BALANCES = (
    f"SELECT {KEY}, closing_balance FROM ledger_balances WHERE {IS_INCOME_ACCOUNT}"
)

CONTROL_TOTALS = """
    SELECT entity_id, period_date, sum(closing_balance)::DECIMAL(28,2) AS total_balance
    FROM ledger_balances GROUP BY ALL
"""

REVENUE_AND_EXPENSE = (
    f"SELECT entity_id, period_date, revenue, expense FROM {STATEMENTS}"
)

RESULTS_BY_FILE = gold("ledger_balances", by="source_file, period_date")

STATEMENT_RESULTS = f"SELECT entity_id, period_date, net_result FROM {STATEMENTS}"

STATEMENT_MARGINS = f"SELECT entity_id, period_date, margin_pct FROM {STATEMENTS}"

TABLE_STREAM_READ = (
    "SELECT ingested_at, count(*) AS row_count FROM ledger_raw GROUP BY ingested_at"
)

APPEND_TABLE = TABLE_SNAPSHOT_READ = f"SELECT {SILVER_COLUMNS} FROM ledger_balances"

MATERIALIZE_TABLE = gold("ledger_balances")
