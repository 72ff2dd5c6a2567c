"""Keys, file layouts, data quality rules and table definitions for the accounting ledger.

IDs and account codes are strings and are never trimmed, so ``004217`` and ``4217`` are different entities.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from ledgerlake.functions.parsing import ISO_DATE, parse_amount, parse_date
from ledgerlake.functions.periods import FIRST_YEAR
from ledgerlake.operators.quality import FAIL, Rule, passes_all_rules
from ledgerlake.operators.staging import (
    prevent_filter_pushdown,
    checkpoint_rows,
    prefilter_by_hash,
)
from ledgerlake.sources.tables import Partition, TableSpec, quoted

STATEMENT_KEY = ["entity_id", "period_date"]
KEY = [*STATEMENT_KEY, "account_code"]
FIELDS = [*KEY, "account_name", "closing_balance"]
SILVER_COLUMNS = [*FIELDS, "source_file", "ingested_at"]

RAW_KEY = ["reg_ans", "data", "cd_conta_contabil"]
RAW_TEXT_COLUMNS = [*RAW_KEY, "descricao", "vl_saldo_inicial", "vl_saldo_final"]

# Raw rows with the same ingestion timestamp form one update. Deduplication keeps the earliest arrival.
UPDATE_KEY = ["ingested_at"]
ARRIVAL_ORDER = ["ingested_at", "row_id"]


@dataclass(frozen=True)
class Layout:
    """Source file headers and value formats. ``headers`` maps each field to its column names, in priority order."""

    headers: Mapping[str, tuple[str, ...]]
    date_formats: tuple[str, ...] = (ISO_DATE,)
    thousands_separator: str | None = None

    def columns_of(self, field: str) -> list[str]:
        return [header.strip().lower() for header in self.headers[field]]

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys(name for field in FIELDS for name in self.columns_of(field))
        )


CURRENT_LAYOUT = Layout(
    {
        "entity_id": ("REG_ANS",),
        "period_date": ("DATA",),
        "account_code": ("CD_CONTA_CONTABIL",),
        "account_name": ("DESCRICAO",),
        "closing_balance": ("VL_SALDO_FINAL",),
    }
)

ALL_YEARS_LAYOUT = Layout(
    {
        "entity_id": ("REG_ANS", "CD_OPERADORA"),
        "period_date": ("DATA", "DT_COMPETENCIA"),
        "account_code": ("CD_CONTA_CONTABIL", "CD_CONTA"),
        "account_name": ("DESCRICAO", "DS_CONTA"),
        "closing_balance": ("VL_SALDO_FINAL", "VL_SALDO"),
    },
    date_formats=(ISO_DATE, "dd/MM/yyyy", "yyyyMMdd"),
    thousands_separator=".",
)

# Event logs and dashboards depend on these rule and table names.
ENTITY_RULE = Rule(
    "registro_ans_valido", "entity_id <> '' AND entity_id NOT RLIKE '[^0-9]'"
)
ACCOUNT_RULE = Rule("conta_contabil_presente", "account_code IS NOT NULL")
AMOUNT_RULE = Rule("valor_numerico", "closing_balance IS NOT NULL")
DROP_RULES = (ENTITY_RULE, ACCOUNT_RULE, AMOUNT_RULE)

QUARTER_PARTITION = Partition("quarter_start", "date", "trunc(period_date, 'quarter')")

BRONZE = TableSpec(
    "bronze_demonstracoes_contabeis",
    layer="bronze",
    comment="Statement lines as text, exactly as they were delivered, with their lineage.",
    columns=f"row_id bigint, {', '.join(f'{name} string' for name in RAW_TEXT_COLUMNS)}, "
    "source_file string, ingested_at timestamp_ntz",
    protected=True,
)

SILVER = TableSpec(
    "silver_demonstracoes_contabeis",
    layer="silver",
    comment="Typed balances that met the quality rules, one per entity, period and account.",
    columns="entity_id string, period_date date, account_code string, account_name string, "
    "closing_balance decimal(18,2), source_file string, ingested_at timestamp_ntz",
    partition=QUARTER_PARTITION,
)

GOLD = TableSpec(
    "gold_indicadores_operadora",
    layer="gold",
    comment="Revenue, expense, net result and margin of each statement.",
    columns="entity_id string, period_date date, revenue decimal(28,2), expense decimal(28,2), "
    "net_result decimal(29,2), margin_pct decimal(35,2)",
    partition=QUARTER_PARTITION,
)


def period_rule(as_of: date | None = None, action: str = FAIL) -> Rule:
    """Build a rule requiring the period to fall between the start of ``FIRST_YEAR`` and ``as_of`` (default: today)."""
    max_date_sql = "current_date()" if as_of is None else f"DATE '{as_of:%Y-%m-%d}'"
    return Rule(
        "competencia_plausivel",
        f"period_date BETWEEN DATE '{FIRST_YEAR}-01-01' AND {max_date_sql}",
        action,
    )


def ledger_rules(as_of: date | None = None, bad_periods: str = FAIL) -> list[Rule]:
    """Return all quality rules for the silver table. ``bad_periods`` sets the period rule's action."""
    return [*DROP_RULES, period_rule(as_of, bad_periods)]


def with_typed_fields(raw_df: DataFrame, layout: Layout = CURRENT_LAYOUT) -> DataFrame:
    """Add the five typed ledger columns to raw string rows. Missing columns and unparseable values yield null."""
    available_columns = {name.lower() for name in raw_df.columns}
    fields = {}
    for field in FIELDS:
        columns = [
            col(quoted(name))
            for name in layout.columns_of(field)
            if name in available_columns
        ]
        fields[field] = coalesce(*columns, lit(None)).cast("string")
    fields["period_date"] = parse_date(fields["period_date"], layout.date_formats)
    fields["closing_balance"] = parse_amount(
        fields["closing_balance"], layout.thousands_separator
    )
    return raw_df.withColumns(fields)


def with_typed_fields_once(raw_df: DataFrame) -> DataFrame:
    """Apply :func:`with_typed_fields` and block filter pushdown on dates and amounts to avoid parsing them again."""
    return prevent_filter_pushdown(
        with_typed_fields(raw_df), "period_date", "closing_balance"
    )


def filter_valid_rows(raw_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the typed rows that pass all rules. Each row is validated independently, before any deduplication."""
    return with_typed_fields_once(raw_df).filter(passes_all_rules(ledger_rules(as_of)))


def extract_statement_keys(raw_df: DataFrame) -> DataFrame:
    """Return the entity and period for each distinct raw statement key. Only the distinct values are parsed."""
    return with_typed_fields(raw_df.select("reg_ans", "data").distinct()).select(
        *STATEMENT_KEY
    )


def period_range_filter(periods: DataFrame) -> Column:
    """Build a pushdown-friendly predicate matching null periods and those within the date range of ``periods``."""
    bounds = periods.agg(F.min("period_date"), F.max("period_date")).first()
    return col("period_date").between(*bounds) | col("period_date").isNull()


def filter_candidate_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Prefilter ``existing_df``, without shuffling it, to rows that may share a statement key with ``incoming_df``."""
    return read_candidate_rows(
        lambda periods: existing_df.filter(period_range_filter(periods)), incoming_df
    )


def read_candidate_rows(
    read_periods: Callable[[DataFrame], DataFrame], incoming_df: DataFrame
) -> DataFrame:
    """Like :func:`filter_candidate_rows`, but ``read_periods`` loads the existing rows for the incoming periods.

    Entities are hashed into 2^15 buckets, so that a new quarter covering all entities leaves most hash slots
    in :func:`prefilter_by_hash` empty and unrelated rows from older periods can still be filtered out.
    """
    entity_bucket = pmod(xxhash64("entity_id"), lit(2**15)).alias("_entity_group")
    keys = checkpoint_rows(incoming_df.select("period_date", entity_bucket).distinct())
    candidates = prefilter_by_hash(
        read_periods(keys).select("*", entity_bucket), keys, *map(col, keys.columns)
    )
    return candidates.drop("_entity_group")
