"""Column expressions for word tokenization, and helpers for adding result columns without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
)

# Word delimiters are the space and the ASCII control characters from tab to carriage return.
WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def first_words(text: Column, count: Column) -> Column:
    """Truncate text after its first ``count`` words, preserving the original whitespace."""
    return array_join(
        F.slice(
            split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})"), 1, count.cast("int")
        ),
        "",
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a loop."""
    return transform(array(value), lambda computed: body(computed))[0]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so that temporary column names cannot collide with them."""
    return struct("*").alias("row")


def pack_row_without_text() -> Column:
    """Like :func:`pack_row`, but with an empty ``text``, for steps that carry the text separately."""
    return pack_row().withField("text", lit("")).alias("row")


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`pack_row` and add the ``results`` columns, replacing any input columns of the same name in place."""
    remaining = dict(results)
    input_cols = [
        remaining.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *input_cols, *(value.alias(name) for name, value in remaining.items())
    )
