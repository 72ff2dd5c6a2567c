"""Parse strings into dates and monetary amounts. Invalid values become null instead of failing the job."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
    try_to_date,
    when,
)

ISO_DATE = "yyyy-MM-dd"
MONEY = "decimal(18,2)"

_DATE_FIELDS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_MANTISSA = r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = _MANTISSA + r"\s*+\z"
_SCIENTIFIC_NUMBER = _MANTISSA + r"[eE][+-]?+[0-9]++\s*+\z"


def parse_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a valid date that exactly matches one of ``formats``, with no padding or time component."""
    return coalesce(*(_parse_date_as(text, date_format) for date_format in formats))


def _parse_date_as(text: Column, date_format: str) -> Column:
    pattern = re.sub(r"([A-Za-z])\1*", _date_field_pattern, re.escape(date_format))
    # Once the regex has validated the format, a cast gives the same date several times faster than the formatter.
    parsed_date = (
        text.try_cast("date")
        if date_format == ISO_DATE
        else try_to_date(text, date_format)
    )
    return when(text.rlike(rf"^{pattern}\z"), parsed_date)


def _date_field_pattern(field: re.Match) -> str:
    return _DATE_FIELDS.get(field.group(), r"\w+")


def normalize_decimal_separator(
    text: Column, thousands_separator: str | None = None
) -> Column:
    """Replace decimal commas with decimal points.

    The thousands separator is removed only from values that contain a comma. Without one, the dot in
    ``1.234`` is ambiguous and is treated as a decimal point.
    """
    if thousands_separator:
        text = when(
            text.contains(","), replace(text, lit(thousands_separator))
        ).otherwise(text)
    return replace(text, lit(","), lit("."))


def parse_amount(text: Column, thousands_separator: str | None = None) -> Column:
    """Parse an amount to two decimal places, rounding half away from zero. Sign, exponent and padding are allowed."""
    number = normalize_decimal_separator(text, thousands_separator)
    amount = number.try_cast(MONEY)
    # Check the magnitude first, because casting a value such as 1e-99999999 to decimal would take minutes.
    magnitude = F.abs(number.try_cast("double"))
    scientific = when(magnitude < 1e-3, lit(0).cast(MONEY)).when(
        magnitude < 1e17, amount
    )
    return when(number.rlike(_PLAIN_NUMBER), amount).when(
        number.rlike(_SCIENTIFIC_NUMBER), scientific
    )


def parse_printed_amount(text: Column) -> Column:
    """Parse an amount in accounting format: ``R$ 1.234,56``, with ``(5,00)`` or ``5,00-`` for negative values."""
    stripped = regexp_replace(text, r"R\$|\s", "")
    return parse_amount(
        regexp_replace(stripped, r"^\((.*)\)$|^(.*)-$", "-$1$2"),
        thousands_separator=".",
    )


def clean_id(text: Column) -> Column:
    """Remove spaces and hyphens from an ID."""
    return translate(text, " -", "")


def value_pattern(text: Column) -> Column:
    """Return a value's format pattern: each run of digits becomes ``9`` and each run of letters ``A``."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "A")


def clean_name(text: Column) -> Column:
    """Trim, lowercase and collapse repeated spaces; return null if the result is empty."""
    return nullif(lower(regexp_replace(trim(text), " {2,}", " ")), lit(""))
