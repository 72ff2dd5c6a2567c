"""Line and field parsing for statement files: Latin-1, semicolon-delimited, with optional double quotes.

Spark's CSV reader binds columns by position and uses one header for all files, which silently swaps
values when publishers reorder columns. These expressions let each line be parsed with its own file's header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    decode,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    trim,
    when,
)

CHARSET = "ISO-8859-1"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf".decode(CHARSET)
_LINE_END = r"\r?\n|\r\z"
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
# An opening quote is consumed only if a closing one ends the field. Any other field runs to the next semicolon.
_FIELD = rf'(?:"(?={_QUOTED_CONTENT}";))?+((?<="){_QUOTED_CONTENT}|[^;]*+)"?;'


def is_filled(line: Column) -> Column:
    """Check whether a line is non-blank, ignoring spaces and a trailing carriage return."""
    return ~ltrim(line).isin("", "\r")


def decode_line(line: Column) -> Column:
    """Decode the bytes of one line, stripping a trailing carriage return."""
    cr_length = (substring(line, -1, 1) == lit(b"\r")).cast("int")
    return decode(substr(line, lit(1), length(line) - cr_length), CHARSET)


def split_file_lines(content: Column) -> Column:
    """Split a file's bytes into non-blank lines, skipping any UTF-8 byte-order mark. The first line is the header."""
    text = decode(content, CHARSET)
    start = when(
        text.startswith(_BYTE_ORDER_MARK), len(_BYTE_ORDER_MARK) + 1
    ).otherwise(1)
    return F.filter(split(substr(text, start), _LINE_END), is_filled)


def split_fields(line: Column) -> Column:
    """Split a line into fields, stripping enclosing quotes.

    Nearly all lines are either unquoted or fully quoted, and take a fast path that avoids regex matching.
    """
    one_per_line = replace(concat(lit('";'), line, lit(';"')), lit('";"'), lit("\n"))
    return (
        when(~line.contains('"'), split(line, ";"))
        .when(
            ~one_per_line.contains('"'),
            split(substr(one_per_line, lit(2), length(one_per_line) - 2), "\n"),
        )
        .otherwise(regexp_extract_all(concat(line, lit(";")), lit(_FIELD), 1))
    )


def field_value(field: Column) -> Column:
    """Return a field's text with doubled quotes unescaped, or null if it is empty."""
    return nullif(replace(field, lit('""'), lit('"')), lit(""))


def parse_header(line: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names. An unnamed column yields an empty string."""
    return transform(split_fields(line), lambda name: lower(trim(name)))


def header_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if it is absent."""
    return array_position(header, name).cast("int") - 1
