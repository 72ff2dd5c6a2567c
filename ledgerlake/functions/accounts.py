"""Account classification and financial indicator calculations. Monetary amounts stay decimal throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring, try_divide, when

# The first character of an account code identifies its class.
ASSETS = "1"
LIABILITIES = "2"
REVENUE = "3"
EXPENSE = "4"
CLASS_NAMES = {
    ASSETS: "assets",
    LIABILITIES: "liabilities",
    REVENUE: "revenue",
    EXPENSE: "expense",
}

TOTAL = "decimal(28,2)"


def account_class(code: Column) -> Column:
    """Return the first character of the code. Codes aren't trimmed, so a padded code matches no known class."""
    return substring(code, 1, 1)


def class_name(code: Column) -> Column:
    """Return the class name for an account code, or ``other`` if the class is unknown."""
    return coalesce(
        *(when(code.startswith(c), name) for c, name in CLASS_NAMES.items()),
        lit("other")
    )


def code_starts_with(*prefixes: str) -> Column:
    """Check whether ``account_code`` has any of the prefixes. Unlike a substring test, this allows filter pushdown."""
    matches = lit(False)
    for prefix in prefixes:
        matches |= col("account_code").startswith(prefix)
    return matches


def sum_where(condition: Column, amount: Column | None = None) -> Column:
    """Sum ``amount`` (the closing balance by default) over rows matching ``condition``; return 0 if none match."""
    amount = col("closing_balance") if amount is None else amount
    return coalesce(F.sum(when(condition, amount)), lit(0)).cast(TOTAL)


def margin_pct(net_result: Column, revenue: Column) -> Column:
    """Return the net result as a percentage of revenue, to two decimal places, or null if revenue is zero.

    Decimal arithmetic rounds the quotient to nine places and the percentage to six before the final
    rounding. Published margins were computed that way, so the division must precede the multiplication.
    """
    return F.round(try_divide(net_result, revenue) * 100, 2).cast("decimal(35,2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the floating-point quotient, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
