"""Validation, labels, archive URLs and date arithmetic for reporting quarters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    floor,
    format_string,
    last_day,
    lit,
    make_date,
    pmod,
    regexp_extract,
    sequence,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
)

# The earliest year with published data.
FIRST_YEAR = 2010


def period_error(year: Column, quarter: Column) -> Column:
    """Return the name of a period's invalid part, checking ``quarter`` before ``year``, or null if both are valid."""
    invalid_quarter = quarter.isNull() | ~quarter.between(1, 4)
    invalid_year = year.isNull() | (year < FIRST_YEAR)
    return when(invalid_quarter, "quarter").when(invalid_year, "year")


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a quarter as the label that publishers use, such as ``3T2021``."""
    return concat(quarter.cast("string"), lit("T"), year.cast("string"))


def parse_quarter_label(label: Column) -> Column:
    """Parse a label into its :func:`quarter_number`, or null if the label is invalid."""
    quarter, year = (
        regexp_extract(label, r"^([1-4])T([0-9]+)\z", group).try_cast("long")
        for group in (1, 2)
    )
    return try_add(try_multiply(year, lit(4)), quarter - 1)


def archive_url(base_url: Column, year: Column, quarter: Column) -> Column:
    """Build a quarter's archive URL: ``<base_url>/<year>/<label>.zip``."""
    return format_string("%s/%d/%s.zip", base_url, year, quarter_label(year, quarter))


def quarter_number(date_col: Column) -> Column:
    """Return a date's sequential quarter index. Consecutive quarters differ by one, even across year boundaries."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def quarter_start(number: Column) -> Column:
    """Return the first day of the quarter with the given :func:`quarter_number`."""
    return make_date(floor(number / 4), pmod(number, 4) * 3 + 1, lit(1))


def quarter_end(number: Column) -> Column:
    """Return the last day of the quarter with the given :func:`quarter_number`."""
    return last_day(add_months(quarter_start(number), 2))


def quarters_between(first: tuple[int, int], last: tuple[int, int]) -> Column:
    """Return an array of ``(period_year, period_quarter)`` structs from ``first`` to ``last``, inclusive."""
    if first > last or not {first[1], last[1]} <= {1, 2, 3, 4}:
        raise ValueError(f"not a range of (year, quarter) periods: {first} to {last}")
    quarter_numbers = sequence(
        *(lit(year * 4 + quarter - 1) for year, quarter in (first, last))
    )
    start_dates = transform(quarter_numbers, quarter_start)
    return transform(
        start_dates,
        lambda day: struct(
            F.year(day).alias("period_year"), F.quarter(day).alias("period_quarter")
        ),
    )
