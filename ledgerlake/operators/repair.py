"""Suggested repairs for invalid raw rows. Loads stay strict so that repairs can be reviewed manually first."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, ltrim, struct, when

from ledgerlake.functions.parsing import clean_id, parse_printed_amount
from ledgerlake.ledger import (
    AMOUNT_RULE,
    ARRIVAL_ORDER,
    DROP_RULES,
    ENTITY_RULE,
    KEY,
    RAW_KEY,
    ledger_rules,
    with_typed_fields,
)
from ledgerlake.operators.dedup import first_per_key, first_per_new_key
from ledgerlake.operators.quality import broken_rules, passes_all_rules
from ledgerlake.operators.staging import (
    checkpoint_rows,
    prepare_lookup,
    prefilter_by_hash,
)


def repair_dropped_rows(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each key's dropped first row if cleaning its ID and parsing its formatted amount makes it valid.

    Repaired rows never replace retained rows, and only the earliest one per new key is returned, so the
    result can be appended directly to silver. ``broken_rules`` lists each row's original violations.
    Only keys with an invalid row, and their repaired keys, are checked.
    """
    unparsed_amount = when(~AMOUNT_RULE.holds, col("vl_saldo_final")).alias(
        "unreadable"
    )
    typed = with_typed_fields(raw)

    def deduplicate_candidates(lookup: DataFrame, keys: list[str]) -> DataFrame:
        candidates = prefilter_by_hash(typed, lookup, *map(col, keys))
        deduplicated = first_per_key(
            candidates.select(*KEY, *ARRIVAL_ORDER, "closing_balance", unparsed_amount),
            KEY,
            ARRIVAL_ORDER,
        )
        return deduplicated.withColumn("broken_rules", broken_rules(DROP_RULES))

    repairs = {
        "entity_id": clean_id(col("entity_id")),
        "closing_balance": coalesce(
            "closing_balance", parse_printed_amount(col("unreadable"))
        ),
    }
    dropped = deduplicate_candidates(
        typed.filter(~passes_all_rules(DROP_RULES)), RAW_KEY
    ).filter("broken_rules <> ''")
    repaired = checkpoint_rows(dropped.withColumns(repairs)).filter(
        passes_all_rules(ledger_rules(as_of))
    )
    retained = deduplicate_candidates(repaired, KEY).filter("broken_rules = ''")
    return first_per_new_key(repaired, retained, KEY, ARRIVAL_ORDER).select(
        "row_id", *KEY, "closing_balance", "broken_rules"
    )


def find_id_variants(raw: DataFrame) -> DataFrame:
    """Return each ``entity_id`` that differs from its canonical form only by leading zeros, blanks or hyphens.

    The canonical form, ``usual_id``, is the most frequent valid variant, or the most frequent if none is valid.
    """
    id_counts = (
        with_typed_fields(raw).groupBy("entity_id").agg(count("*").alias("row_count"))
    )
    cleaned_id = clean_id(col("entity_id"))
    variants = checkpoint_rows(
        id_counts.filter(cleaned_id.rlike(r"^[0-9]+\z")).withColumn(
            "number", ltrim(cleaned_id, lit("0"))
        )
    )
    canonical = F.min(
        struct(~ENTITY_RULE.holds, -col("row_count"), "entity_id", "row_count")
    )
    inconsistent_ids = (
        variants.groupBy("number")
        .agg(canonical.alias("usual"), count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    return (
        variants.join(prepare_lookup(inconsistent_ids), "number")
        .filter("entity_id <> usual.entity_id")
        .selectExpr(
            "entity_id",
            "usual.entity_id AS usual_id",
            "row_count",
            "usual.row_count AS usual_row_count",
        )
    )
