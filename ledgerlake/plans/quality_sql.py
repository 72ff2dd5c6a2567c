"""DuckDB reference queries for the data quality jobs on raw rows."""

from ledgerlake.plans.shared_sql import (
    IS_VALID_ID,
    IS_INCOME_ACCOUNT,
    PASSES_DROP_RULES,
    KEY,
    IS_PLAUSIBLE_PERIOD,
    RULES,
    SILVER_COLUMNS,
    TYPED_ROWS,
    IS_VALID_ROW,
    VALID_ROWS,
    first_per_key_sql,
    parse_amount_sql,
    rule_counts,
    sum_where,
)

TYPED_PROJECTION = f"SELECT row_id, {SILVER_COLUMNS} FROM {TYPED_ROWS}"

DEDUP_BY_KEY = f"""
    SELECT first(row_id ORDER BY ingested_at, row_id) AS row_id, {KEY},
        first(closing_balance ORDER BY ingested_at, row_id) AS closing_balance,
        count(*) AS copies, count(DISTINCT closing_balance) AS distinct_balances
    FROM {TYPED_ROWS} GROUP BY {KEY}
"""

EXPECT_METRICS = f"WITH survivors AS {first_per_key_sql(TYPED_ROWS)} {rule_counts('survivors', 'ingested_at', RULES)}"

EXPECT_FAIL = f"""
    WITH updates AS (
        SELECT ingested_at, if(bool_and({IS_PLAUSIBLE_PERIOD}), 'passed', 'failed') AS outcome, count(*) AS row_count,
            count(*) FILTER (NOT {IS_PLAUSIBLE_PERIOD}) AS violations, min(row_id) FILTER (NOT {IS_PLAUSIBLE_PERIOD}) AS first_bad_row_id
        FROM {TYPED_ROWS} GROUP BY ingested_at)
    SELECT updates.*, data AS bad_value, source_file AS bad_file
    FROM updates LEFT JOIN ledger_raw ON row_id = first_bad_row_id
"""

_FAILED_DROP_RULES = ", ".join(
    f"if({predicate}, NULL, '{name}')"
    for name, (action, predicate) in RULES.items()
    if action == "drop"
)

EXPECT_DROP_QUARANTINE = f"""
    SELECT row_id, reg_ans, data, cd_conta_contabil, vl_saldo_final, source_file,
        concat_ws(',', {_FAILED_DROP_RULES}) AS broken_rules
    FROM {first_per_key_sql(TYPED_ROWS)} WHERE NOT {PASSES_DROP_RULES}
"""

SHADOWED_VALID_ROWS = f"""
    SELECT {KEY}, blocker.row_id AS blocking_row_id, blocker.vl_saldo_final AS blocking_amount,
        good.row_id, good.closing_balance
    FROM (SELECT * FROM {first_per_key_sql(TYPED_ROWS)} WHERE NOT {IS_VALID_ROW}) blocker
    JOIN {first_per_key_sql(VALID_ROWS)} good USING ({KEY})
"""

FILE_RECONCILIATION = f"""
    WITH gated AS (SELECT *, bool_and({IS_PLAUSIBLE_PERIOD}) OVER (PARTITION BY ingested_at) AS accepted FROM {TYPED_ROWS}),
    fated AS (
        SELECT *, CASE WHEN NOT accepted THEN 'refused'
            WHEN row_number() OVER (PARTITION BY accepted, {KEY} ORDER BY ingested_at, row_id) > 1 THEN 'duplicate'
            WHEN NOT {PASSES_DROP_RULES} THEN 'dropped' ELSE 'published' END AS fate
        FROM gated)
    SELECT source_file, count(*) AS rows_read, count(*) FILTER (fate = 'refused') AS rows_refused,
        count(*) FILTER (fate = 'duplicate') AS rows_duplicate, count(*) FILTER (fate = 'dropped') AS rows_dropped,
        count(*) FILTER (fate = 'published') AS rows_published, {sum_where("fate = 'published'")} AS published_total
    FROM fated GROUP BY source_file
"""

_NORMALIZED_AMOUNT = r"""regexp_replace(
    regexp_replace(regexp_replace(vl_saldo_final, 'R\$|\s', '', 'g'), '^(.*)-$', '-\1'), '^\((.*)\)$', '-\1')"""

QUARANTINE_REPAIR = f"""
    WITH survivors AS {first_per_key_sql(TYPED_ROWS)},
    repaired AS (
        SELECT row_id, ingested_at, translate(reg_ans, ' -', '') AS entity_id, period_date, account_code,
            coalesce(closing_balance, {parse_amount_sql("if(contains(v, ','), replace(v, '.', ''), v)")}) AS closing_balance,
            concat_ws(',', {_FAILED_DROP_RULES}) AS broken_rules
        FROM (SELECT *, {_NORMALIZED_AMOUNT} AS v FROM survivors WHERE NOT {PASSES_DROP_RULES}))
    SELECT row_id, {KEY}, closing_balance, broken_rules
    FROM {first_per_key_sql(f"(FROM repaired WHERE {IS_VALID_ROW})")} ANTI JOIN (FROM survivors WHERE {PASSES_DROP_RULES}) USING ({KEY})
"""

ENTITY_ID_VARIANTS = """
    SELECT reg_ans AS entity_id, first_value(reg_ans) OVER spellings AS usual_id, row_count,
        first_value(row_count) OVER spellings AS usual_row_count
    FROM (SELECT reg_ans, translate(reg_ans, ' -', '') AS bare, count(*) AS row_count FROM ledger_raw GROUP BY ALL)
    WHERE regexp_full_match(bare, '[0-9]+')
    WINDOW spellings AS (PARTITION BY ltrim(bare, '0') ORDER BY reg_ans <> bare, row_count DESC, reg_ans)
    QUALIFY entity_id <> usual_id
"""

OPENING_BALANCE_BREAKS = f"""
    SELECT {KEY}, row_id, {parse_amount_sql("vl_saldo_inicial")} AS opening_balance,
        CASE WHEN {IS_INCOME_ACCOUNT} AND quarter(period_date) = 1 THEN 0
             WHEN date_diff('quarter', lag(period_date) OVER account, period_date) = 1
             THEN lag(closing_balance) OVER account END::DECIMAL(18,2) AS expected_balance,
        (opening_balance::DECIMAL(19,2) - expected_balance)::DECIMAL(19,2) AS difference
    FROM {first_per_key_sql(VALID_ROWS)}
    WINDOW account AS (PARTITION BY entity_id, account_code ORDER BY period_date)
    QUALIFY difference <> 0
"""

_CELLS = """(
    FROM ledger_raw UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (reg_ans, data, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final)))"""

RAW_COLUMN_PROFILE = f"""
    SELECT ingested_at, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
        count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
        min(length(value))::INT AS min_length, max(length(value))::INT AS max_length
    FROM {_CELLS} GROUP BY ALL
"""

VALUE_FORMAT_CENSUS = f"""
    SELECT column_name, year(ingested_at)::INT AS ingest_year,
        regexp_replace(regexp_replace(value, '[A-Za-z]+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
        count(*) AS row_count, count(DISTINCT source_file) AS file_count, min(value) AS example
    FROM {_CELLS} WHERE value IS NOT NULL AND column_name NOT IN ('descricao', 'vl_saldo_inicial') GROUP BY ALL
"""

PERIOD_FOLDER_MISMATCH = f"""
    SELECT source_file, quarter(period_date) || 'T' || year(period_date) AS row_label,
        string_split(source_file, '/')[-2] AS folder_label, count(*) AS row_count,
        count(DISTINCT reg_ans) AS entity_count
    FROM {TYPED_ROWS} WHERE period_date IS NOT NULL AND row_label IS DISTINCT FROM folder_label GROUP BY ALL
"""

LINKED_FILE_GROUPS = f"""
    WITH RECURSIVE keyed AS (
        SELECT DISTINCT reg_ans, cd_conta_contabil, data, source_file FROM {TYPED_ROWS} WHERE {IS_VALID_ID}),
    links AS (
        SELECT DISTINCT a.source_file AS here, b.source_file AS there
        FROM keyed a JOIN keyed b USING (reg_ans, cd_conta_contabil, data)),
    files AS (SELECT source_file, count(*) AS n FROM ledger_raw GROUP BY source_file),
    reached(origin, here) AS (
        SELECT source_file, source_file FROM files
        UNION SELECT origin, there FROM reached JOIN links USING (here) WHERE origin < there)
    SELECT source_file, group_file, count(*) OVER (PARTITION BY group_file) AS group_files,
        sum(n) OVER (PARTITION BY group_file)::BIGINT AS group_rows
    FROM files JOIN (SELECT here, min(origin) AS group_file FROM reached GROUP BY here) ON here = source_file
"""
