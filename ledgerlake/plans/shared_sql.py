"""DuckDB SQL fragments shared by the reference queries of multiple jobs."""

KEY = "entity_id, period_date, account_code"
SILVER_COLUMNS = f"{KEY}, account_name, closing_balance, source_file, ingested_at"

IS_VALID_ID = "coalesce(regexp_full_match(entity_id, '[0-9]+'), false)"
IS_PLAUSIBLE_PERIOD = (
    "coalesce(period_date BETWEEN DATE '2010-01-01' AND DATE '2025-12-31', false)"
)
PASSES_DROP_RULES = (
    f"({IS_VALID_ID} AND account_code IS NOT NULL AND closing_balance IS NOT NULL)"
)
IS_VALID_ROW = f"({PASSES_DROP_RULES} AND {IS_PLAUSIBLE_PERIOD})"
IS_INCOME_ACCOUNT = "left(account_code, 1) IN ('3', '4')"

RULES = {
    "registro_ans_valido": ("drop", IS_VALID_ID),
    "conta_contabil_presente": ("drop", "account_code IS NOT NULL"),
    "valor_numerico": ("drop", "closing_balance IS NOT NULL"),
    "competencia_plausivel": ("fail", IS_PLAUSIBLE_PERIOD),
}


def parse_date_sql(
    expr: str, pattern: str = r"\d{4}-\d\d-\d\d", date_format: str = "%Y-%m-%d"
) -> str:
    """Build SQL that strictly parses ``expr`` as a date, or returns null if it is invalid."""
    parsed = f"try_strptime({expr}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def parse_amount_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as an amount with a decimal comma or point, or returns null if it is invalid."""
    number = rf"regexp_extract(replace({expr}, ',', '.'), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    return f"TRY_CAST(nullif({number}, '') AS DECIMAL(18,2))"


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def sum_where(condition: str, amount: str = "closing_balance") -> str:
    """Build an aggregate that sums ``amount`` over matching rows, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,2)"


def class_total(account_class: int, amount: str = "closing_balance") -> str:
    """Build an aggregate that sums ``amount`` for one account class, defaulting to 0."""
    return sum_where(f"left(account_code, 1) = '{account_class}'", amount)


def first_per_key_sql(
    relation: str, order_by: str = "ingested_at, row_id", keys: str = KEY
) -> str:
    """Build a subquery that deduplicates ``relation``, keeping the first row per key."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def accepted(relation: str) -> str:
    """Build a subquery that keeps only rows from updates whose periods are all plausible."""
    return f"(SELECT * FROM {relation} QUALIFY bool_and({IS_PLAUSIBLE_PERIOD}) OVER (PARTITION BY ingested_at))"


def gold(relation: str, by: str = "entity_id, period_date", **extra_aggs: str) -> str:
    """Build a query that computes the gold indicators and any ``extra_aggs`` over ``relation``.

    DuckDB divides decimals as doubles, so the margin is rounded to nine, six and two places using integer arithmetic.
    """
    result_cents = "abs(net_result * 100)::HUGEINT"
    revenue_cents = "nullif(abs(revenue * 100)::HUGEINT, 0)"
    margin_bps = f"(((2 * {result_cents} * 1000000000 + {revenue_cents}) // (2 * {revenue_cents}) + 5) // 10 + 5000) // 10000"
    return f"""
        SELECT {by}, revenue, expense, (revenue - expense)::DECIMAL(29,2) AS net_result,
            ((sign(net_result) * sign(revenue) * ({margin_bps}))::DECIMAL(35,0) * 0.01)::DECIMAL(35,2)
                AS margin_pct {"".join(f", {name}" for name in extra_aggs)}
        FROM (
            SELECT {by}, {class_total(3)} AS revenue, {class_total(4)} AS expense
                {"".join(f", {aggregate} AS {name}" for name, aggregate in extra_aggs.items())}
            FROM {relation} WHERE {IS_INCOME_ACCOUNT} GROUP BY {by})
    """


def rule_counts(relation: str, by: str, rules: dict[str, tuple[str, str]]) -> str:
    """Build a query that counts passed and failed rows per group and rule."""
    return " UNION ALL ".join(f"""
        SELECT {by}, '{name}' AS rule_name, '{action}' AS rule_action,
            {count_where(condition)} AS passed, {count_where(f"NOT ({condition})")} AS failed
        FROM {relation} GROUP BY {by}
        """ for name, (action, condition) in rules.items())


def typed_rows_sql(raw_relation: str) -> str:
    """Build a subquery that adds the five typed columns to raw string rows."""
    return f"""(
        SELECT *, reg_ans AS entity_id, {parse_date_sql("data")} AS period_date, cd_conta_contabil AS account_code,
            descricao AS account_name, {parse_amount_sql("vl_saldo_final")} AS closing_balance
        FROM {raw_relation})"""


TYPED_ROWS = typed_rows_sql("ledger_raw")
VALID_ROWS = f"(SELECT * FROM {TYPED_ROWS} WHERE {IS_VALID_ROW})"
PUBLISHED_ROWS = f"(SELECT * FROM {first_per_key_sql(accepted(TYPED_ROWS))} WHERE {PASSES_DROP_RULES})"
STATEMENTS = f"({gold('ledger_balances')})"
