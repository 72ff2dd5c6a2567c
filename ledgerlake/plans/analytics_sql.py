"""DuckDB reference queries for the analytics jobs. Approximations and models are omitted: they have no exact result."""

from ledgerlake.plans.shared_sql import (
    KEY,
    STATEMENTS,
    class_total,
    first_per_key_sql,
    gold,
    sum_where,
)

_QUARTER = "(year(period_date) * 4 + quarter(period_date))"
_QUARTER_CLOSINGS = first_per_key_sql(
    f"(SELECT *, {_QUARTER} AS q FROM {STATEMENTS})", "period_date DESC", "entity_id, q"
)

# In lexicographic order, an account's descendants immediately follow it, so checking the next code is enough.
_BALANCES_WITH_LEAF_FLAG = """(
    SELECT *, NOT coalesce(starts_with(
        lead(account_code) OVER (PARTITION BY entity_id, period_date ORDER BY account_code), account_code), false)
        AS is_leaf
    FROM ledger_balances)"""

CLASS_TOTALS = f"""
    SELECT entity_id, period_date, {class_total(1)} AS assets, {class_total(2)} AS liabilities,
        {class_total(3)} AS revenue, {class_total(4)} AS expense,
        {sum_where("left(account_code, 1) NOT IN ('1', '2', '3', '4')")} AS other_total,
        (assets - liabilities)::DECIMAL(29,2) AS imbalance, count(*) AS account_rows
    FROM ledger_balances GROUP BY entity_id, period_date
"""

LEAF_INDICATORS = gold(
    f"(SELECT * REPLACE (if(is_leaf, closing_balance, 0) AS closing_balance) FROM {_BALANCES_WITH_LEAF_FLAG})",
    leaf_rows="count(*) FILTER (is_leaf)",
    parent_rows="count(*) FILTER (NOT is_leaf)",
)

PARENT_CHILD_MISMATCHES = f"""
    WITH prefixes AS (
        SELECT entity_id, period_date, account_code AS child, closing_balance AS amount,
            left(account_code, unnest(range(1, length(account_code)))) AS account_code
        FROM ledger_balances),
    children AS (
        SELECT * FROM prefixes JOIN ledger_balances USING ({KEY})
        QUALIFY account_code = max(account_code) OVER (PARTITION BY entity_id, period_date, child))
    SELECT {KEY}, closing_balance, sum(amount)::DECIMAL(28,2) AS children_total, count(*) AS child_count,
        (closing_balance - children_total)::DECIMAL(29,2) AS difference
    FROM children GROUP BY {KEY}, closing_balance HAVING difference <> 0
"""

ACCOUNT_ROLLUP = f"""
    WITH RECURSIVE above(anchor, account_code) AS (
        SELECT account_code, account_code FROM account_chart
        UNION SELECT anchor, parent_code FROM above JOIN account_chart USING (account_code)
        WHERE parent_code IN (SELECT account_code FROM account_chart)),
    anchors AS (
        SELECT code, max(account_code) AS anchor
        FROM (SELECT DISTINCT account_code AS code FROM ledger_balances)
        JOIN account_chart ON starts_with(code, account_code) GROUP BY code)
    SELECT entity_id, period_date, above.account_code, sum(closing_balance)::DECIMAL(28,2) AS total_balance,
        count(*) AS leaf_rows
    FROM {_BALANCES_WITH_LEAF_FLAG} leaves JOIN anchors ON code = leaves.account_code JOIN above USING (anchor)
    WHERE is_leaf GROUP BY ALL
"""

ACCOUNT_DICTIONARY = """
    WITH named AS (
        SELECT *, nullif(lower(trim(regexp_replace(account_name, ' +', ' ', 'g'), ' ')), '') AS name
        FROM ledger_balances),
    counted AS (SELECT *, count(name) OVER (PARTITION BY account_code, name) AS uses FROM named)
    SELECT account_code, first(name ORDER BY uses DESC, name) AS common_name,
        count(DISTINCT name) AS name_variants, count(DISTINCT entity_id) AS entities,
        min(period_date) AS first_date, max(period_date) AS last_date,
        account_code IN (SELECT account_code FROM account_chart) AS in_chart
    FROM counted GROUP BY account_code
"""

QUARTERLY_FLOWS = f"""
    WITH closings AS {_QUARTER_CLOSINGS}
    SELECT c.entity_id, year(c.period_date)::INT AS period_year, quarter(c.period_date)::INT AS period_quarter,
        (c.revenue - if(period_quarter = 1, 0, p.revenue))::DECIMAL(29,2) AS quarter_revenue,
        (c.expense - if(period_quarter = 1, 0, p.expense))::DECIMAL(29,2) AS quarter_expense,
        (quarter_revenue - quarter_expense)::DECIMAL(30,2) AS quarter_result
    FROM closings c LEFT JOIN closings p ON p.entity_id = c.entity_id AND p.q = c.q - 1
"""

INDICATOR_GROWTH = f"""
    SELECT s.entity_id, s.period_date, s.revenue, s.net_result, p.period_date AS prior_date,
        p.revenue AS prior_revenue, (s.revenue - p.revenue) / nullif(abs(p.revenue), 0) AS revenue_growth,
        (s.net_result - p.net_result)::DECIMAL(30,2) AS result_change
    FROM (SELECT *, {_QUARTER} AS q FROM {STATEMENTS}) s
    LEFT JOIN {_QUARTER_CLOSINGS} p ON p.entity_id = s.entity_id AND p.q = s.q - 4
"""

LOSS_STREAKS = f"""
    SELECT entity_id, min(period_date) AS first_date, max(period_date) AS last_date, count(*)::INT AS quarters,
        min(net_result) AS worst_result
    FROM (SELECT *, q - count(*) OVER (PARTITION BY entity_id ORDER BY q) AS run FROM {_QUARTER_CLOSINGS} WHERE net_result < 0)
    GROUP BY entity_id, run HAVING count(*) >= 3
"""

REPORTING_GAPS = """
    WITH reported AS (SELECT DISTINCT entity_id, date_trunc('quarter', period_date) AS start FROM ledger_balances),
    steps AS (SELECT *, lead(start) OVER (PARTITION BY entity_id ORDER BY start) AS next FROM reported)
    SELECT entity_id, (start + INTERVAL 3 MONTH)::DATE AS gap_start,
        coalesce(next, (SELECT max(start) FROM reported) + INTERVAL 3 MONTH)::DATE - 1 AS gap_end,
        (date_diff('quarter', start, coalesce(next, (SELECT max(start) FROM reported) + INTERVAL 3 MONTH)) - 1)::INT
            AS quarters,
        next IS NOT NULL AS resumed
    FROM steps
    WHERE start + INTERVAL 3 MONTH < coalesce(next, (SELECT max(start) FROM reported) + INTERVAL 3 MONTH)
"""

_REVENUES = f"""(
    SELECT entity_id, period_date, {_QUARTER} - 4 * 2010 AS x, sum(closing_balance) * 4 / quarter(period_date) AS y
    FROM ledger_balances WHERE account_code LIKE '3%' GROUP BY entity_id, period_date)"""

REVENUE_FORECAST = f"""
    SELECT entity_id, count(*)::INT AS points, max(period_date) AS last_date, regr_slope(y, x) AS slope,
        regr_intercept(y, x) + slope * (max(x) + 1) AS forecast
    FROM {first_per_key_sql(_REVENUES, "period_date DESC", "entity_id, x")} GROUP BY entity_id HAVING count(*) >= 4
"""

MARKET_SUMMARY = f"""
    SELECT period_date, count(*) AS entities, count(*) FILTER (net_result < 0) AS loss_makers,
        sum(revenue) AS revenue, sum(expense) AS expense, sum(net_result) AS net_result,
        median(net_result / revenue) FILTER (revenue > 0) AS median_margin,
        sum((revenue / sector) ** 2) FILTER (revenue > 0) AS concentration
    FROM (SELECT *, sum(revenue) FILTER (revenue > 0) OVER (PARTITION BY period_date) AS sector FROM {STATEMENTS})
    GROUP BY period_date
"""

TOP_ENTITIES = f"""
    SELECT period_date, (row_number() OVER (period ORDER BY revenue DESC, entity_id))::INT AS revenue_rank,
        entity_id, revenue, net_result, revenue / sum(revenue) OVER period AS revenue_share
    FROM {STATEMENTS} WHERE revenue > 0 WINDOW period AS (PARTITION BY period_date) QUALIFY revenue_rank <= 10
"""

BALANCE_OUTLIERS = f"""
    WITH series AS (
        SELECT entity_id, account_code, count(*) AS series_rows,
            list(abs(closing_balance) ORDER BY abs(closing_balance))[(count(*) + 1) // 2] AS typical_balance
        FROM ledger_balances WHERE closing_balance <> 0 GROUP BY ALL HAVING count(*) >= 5)
    SELECT {KEY}, closing_balance, typical_balance, series_rows, abs(closing_balance) / typical_balance AS ratio
    FROM ledger_balances JOIN series USING (entity_id, account_code)
    WHERE abs(closing_balance) > typical_balance::DECIMAL(28,2) * 20
"""
