"""Infer the mapping from file columns to ledger fields using column values, never header names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    lit,
    posexplode_outer,
    row_number,
    struct,
    trim,
    when,
    year,
)

from ledgerlake.functions.delimited import field_value
from ledgerlake.functions.parsing import parse_date
from ledgerlake.ledger import ALL_YEARS_LAYOUT
from ledgerlake.sources.delimited import extract_records, parse_files

# Decimal amount formats. Those with thousands separators come first, since small amounts have none in any file.
NUMBER_FORMATS = {
    "1.234,56": r"\d{1,3}(?:\.\d{3})+,\d+",
    "1,234.56": r"\d{1,3}(?:,\d{3})+\.\d+",
    "1234,56": r"\d+,\d+",
    "1234.56": r"\d+\.\d+",
}

_VALUE_PATTERNS = {
    **{name: rf"[+-]?{pattern}" for name, pattern in NUMBER_FORMATS.items()},
    "registration": r"\d{6,8}",
    "code": r"[1-9][\d.]*",
    "words": r"\P{L}*+\p{L}.*",
}

_MIN_CONFIDENCE = 0.3
_MIN_FORMAT_SHARE = 0.25


def infer_layouts(
    files: DataFrame, date_formats: Sequence[str] = ALL_YEARS_LAYOUT.date_formats
) -> DataFrame:
    """Return one row per header column of each file that has data lines, with its inferred ledger field.

    ``ledger_field`` is null if the column matches no field, or if another column is a better match.
    ``value_format`` is a date pattern or a sample amount. ``confidence`` ranges from 0 to 1.
    """
    shares = _compute_match_shares(_explode_cells(files), date_formats)
    date_share, amount_share = (
        sum(col("share")[name] for name in names)
        for names in (date_formats, NUMBER_FORMATS)
    )
    other_share = 1 - greatest(date_share, amount_share)
    # Favour high cardinality: accounts vary from line to line, unlike a batch number or a remark.
    distinctness = 1 - 1 / (col("distinct_values") + 1)
    scores = {
        "period_date": date_share,
        "closing_balance": amount_share,
        "entity_id": other_share * col("share.registration"),
        "account_code": other_share
        * distinctness
        * col("share.code")
        * (1 - col("share.registration") / 2),
        "account_name": other_share * distinctness * col("share.words"),
    }
    best = greatest(
        *(
            struct(score.alias("score"), lit(field).alias("field"))
            for field, score in scores.items()
        )
    )
    scored = shares.withColumn("best", best)

    # Opening and closing balances look alike, so prefer the rightmost: statements list the closing balance last.
    field = col("best.field")
    score = col("best.score")
    priority = when(
        field == "closing_balance", (score >= _MIN_CONFIDENCE).cast("double")
    ).otherwise(score)
    rank = row_number().over(
        Window.partitionBy("file_id", field).orderBy(
            priority.desc(), desc("column_index")
        )
    )
    is_selected = (rank == 1) & (score >= _MIN_CONFIDENCE)
    value_format = when(
        field == "period_date", _first_common_format(date_formats)
    ).when(field == "closing_balance", _first_common_format(list(NUMBER_FORMATS)))
    return scored.select(
        "file_id",
        "column_index",
        "header_name",
        when(is_selected, field).alias("ledger_field"),
        when(is_selected, value_format).alias("value_format"),
        when(is_selected, F.round(score, 3)).alias("confidence"),
    )


def _explode_cells(files: DataFrame) -> DataFrame:
    lines = extract_records(parse_files(files.select("file_id", "file_bytes")))
    cells = lines.select(
        "file_id",
        "fields",
        posexplode_outer("header").alias("column_index", "header_name"),
    )
    return cells.withColumn(
        "value", trim(field_value(get("fields", "column_index")))
    ).drop("fields")


def _compute_match_shares(cells: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Compute the fraction of each column's values that match each pattern. Only partial aggregates are shuffled."""
    value = col("value")
    predicates = {
        name: value.rlike(rf"(?s)^{pattern}\z")
        for name, pattern in _VALUE_PATTERNS.items()
    }
    predicates |= {
        name: year(parse_date(value, [name])).between(1990, 2099)
        for name in date_formats
    }
    shares = (
        (count_if(predicate) / count("*")).alias(name)
        for name, predicate in predicates.items()
    )
    return cells.groupBy("file_id", "column_index", "header_name").agg(
        struct(*shares).alias("share"),
        approx_count_distinct(value, rsd=0.1).alias("distinct_values"),
    )


def _first_common_format(formats: Sequence[str]) -> Column:
    return coalesce(
        *(when(col("share")[name] >= _MIN_FORMAT_SHARE, name) for name in formats)
    )
