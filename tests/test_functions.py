import csv
import io
import json
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, transform

from ledgerlake.functions.delimited import field_value, split_fields
from ledgerlake.functions.json_paths import (
    parse_document,
    extract_json_text,
    extract_values,
)
from ledgerlake.functions.parsing import parse_amount, parse_date, parse_printed_amount
from ledgerlake.functions.periods import quarters_between
from ledgerlake.functions.times import time_literal
from tests import brute_force
from tests.builders import make_df

property_test_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in df.select(column_fn(col("text"))).collect()]


def assert_parses(spark, parse_fn, expected):
    assert dict(zip(expected, apply(spark, parse_fn, expected))) == expected


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        "1,005": "1.01",
        "-0,005": "-0.01",
        "1.234": "1.23",
        " 7,5\t": "7.5",
        "1,5E+03": "1500",
    }
    assert_parses(
        spark, parse_amount, {text: Decimal(value) for text, value in expected.items()}
    )


def test_unparseable_amounts_are_null(spark):
    texts = [
        None,
        "",
        "n/d",
        "1.234,56",
        "(5,00)",
        "5,00-",
        "1_000",
        "Infinity",
        "١٢",
        "9999999999999999,995",
    ]
    assert_parses(spark, parse_amount, dict.fromkeys(texts))


def test_extreme_exponents_are_handled_without_expansion(spark):
    assert_parses(
        spark, parse_amount, {"1e-999999999": 0, "1e999999999": None, "0e999999999": 0}
    )


def test_thousands_separators_are_stripped_only_with_decimal_comma(spark):
    expected = {
        "1.234,56": Decimal("1234.56"),
        "1.234": Decimal("1.23"),
        "1.234.567": None,
    }
    assert_parses(spark, lambda text: parse_amount(text, "."), expected)


def test_parses_currency_and_accounting_formats(spark):
    expected = {
        "R$ 1.234,50": Decimal("1234.5"),
        "(5,00)": -5,
        "5,00-": -5,
        "(-5)": None,
        "n/d": None,
    }
    assert_parses(spark, parse_printed_amount, expected)


@property_test_settings
@given(st.lists(st.text("0123459,.-+e ", max_size=8), min_size=100))
def test_parse_amount_matches_python_decimal_reference(spark, texts):
    assert apply(spark, parse_amount, texts) == list(map(brute_force.amount, texts))


def test_dates_must_be_valid_and_match_format_exactly(spark):
    invalid = [
        None,
        "2023-02-29",
        "2024-3-31",
        " 2024-03-31",
        "2024-03-31\n",
        "2024-03-31 00:00:00",
        "31/03/2024",
        "2024",
    ]
    assert_parses(
        spark, parse_date, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    )


def test_parses_dates_in_multiple_formats(spark):
    expected = {
        "31/03/2024": date(2024, 3, 31),
        "20240331": date(2024, 3, 31),
        "31/04/2024": None,
        "2024331": None,
    }
    assert_parses(
        spark, lambda text: parse_date(text, ["dd/MM/yyyy", "yyyyMMdd"]), expected
    )


@property_test_settings
@given(
    st.lists(
        st.lists(st.text('ab;" é', max_size=5), min_size=2, max_size=5), min_size=40
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_csv(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(records)
    parsed = apply(
        spark,
        lambda line: transform(split_fields(line), field_value),
        buffer.getvalue().splitlines(),
    )
    assert parsed == [[field or None for field in record] for record in records]


def test_values_are_extracted_only_from_well_formed_json(spark):
    # The malformed documents are synthetic.
    null_cases = [
        None,
        "",
        "text",
        '{"a": null}',
        '{"a": 1',
        '{"a": 1} more',
        '{"a": 1}}',
        '{"b": {"a": 1}}',
    ]
    valid_cases = ['{"a": 0}', ' {"a": []} ', '{"b": 1, "b": 2, "a": {"c": 1, "c": 1}}']
    expected = {
        **dict.fromkeys(valid_cases, True),
        **dict.fromkeys([*null_cases, "{'a': 1}", '{"a": NaN}'], False),
    }
    field_specs = {"a": ("a", "string")}
    assert_parses(
        spark,
        lambda text: extract_values(
            text, parse_document(text), field_specs
        ).a.isNotNull(),
        expected,
    )


def test_json_scalars_preserve_original_text(spark):
    values = [
        '"none"',
        '"[1]"',
        '"~ 1e3"',
        "1e3",
        "-0",
        "true",
        '[{"n":1.50,"t":"2E+1","a":"x"},-1E-2,7]',
    ]
    assert_parses(
        spark,
        lambda text: extract_json_text(text, "a"),
        {f'{{"b": "\\"", "a" : {value}}}': value for value in values},
    )


def test_json_text_is_compact_ordered_and_unescaped(spark):
    value = [{"z": 'ç \U0001f600 " \\uD83D\\uDE00', "a": 1}]
    expected = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    assert apply(
        spark,
        lambda text: extract_json_text(text, "list"),
        [json.dumps({"list": value}, indent=2)],
    ) == [expected]


def test_quarter_ranges_cross_year_boundaries(spark):
    quarters_df = spark.range(1).select(inline(quarters_between((2023, 4), (2024, 2))))
    assert quarters_df.collect() == [(2023, 4), (2024, 1), (2024, 2)]


@pytest.mark.parametrize(
    "first, last", [((2024, 2), (2024, 1)), ((2024, 1), (2024, 5))]
)
def test_invalid_quarter_ranges_are_rejected(spark, first, last):
    with pytest.raises(ValueError):
        quarters_between(first, last)


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    timestamp = datetime(2024, 1, 1, 21, tzinfo=timezone(timedelta(hours=-3)))
    assert (
        spark.range(1).select(time_literal(timestamp)).first()[0].replace(tzinfo=UTC)
        == timestamp
    )
