"""Extract values from JSON strings that may be null, truncated or malformed."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    get_json_object,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Starts at the end of the previous match and skips strings and punctuation to match the next number.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_WRAPPED_NUMBER = r'"\\u0000([\d.eE+-]++)\\u0000"'


def parse_document(text: Column) -> Column:
    """Parse JSON once into a variant for :func:`extract_values`; null if it is invalid or has duplicate keys."""
    return try_parse_json(_wrap_in_object(text))


def extract_values(
    text: Column, document: Column, field_specs: Mapping[str, tuple[str, str]]
) -> Column:
    """Extract a struct from JSON text and its parsed variant, with one field per ``(dotted path, type)`` spec.

    A field is null if its value is missing, JSON null or of the wrong type. The struct is null if the text
    isn't valid JSON. Variants can't hold duplicate keys, so text with no variant falls back to a slower parse.
    """
    schema: dict = {"end": "int"}
    for path, data_type in field_specs.values():
        *parents, key = f"document.{path}".split(".")
        node = schema
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = data_type

    def select_fields(parsed: Column) -> Column:
        fields = (
            _get_nested_field(parsed["document"], path).alias(name)
            for name, (path, _) in field_specs.items()
        )
        return when(parsed["end"].isNotNull(), struct(*fields))

    fields = (
        try_variant_get(document, f"$.document.{field_path}", dtype).alias(name)
        for name, (field_path, dtype) in field_specs.items()
    )
    fallback = transform(
        array(
            from_json(
                _wrap_in_object(text), _build_type_ddl(schema), _STRICT_JSON_OPTIONS
            )
        ),
        select_fields,
    )[0]
    is_fully_parsed = try_variant_get(document, "$.end", "int").isNotNull()
    return when(is_fully_parsed, struct(*fields)).otherwise(fallback)


def extract_json_text(text: Column, path: str) -> Column:
    """Return the compact JSON at a dotted path, preserving keys and number literals, with minimal escaping."""

    def preserve_numbers(extracted: Column) -> Column:
        # Spark reformats fractions, exponents and -0, so wrap numbers as strings when any of these appear.
        wrapped = regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0000$2\\u0000"')
        needs_wrapping = text.rlike(r"\d[.eE]|-0")
        preserved = regexp_replace(
            _extract_raw_json(wrapped, path), _WRAPPED_NUMBER, "$1"
        )
        return when(extracted.isNotNull() & needs_wrapping, preserved).otherwise(
            extracted
        )

    def unescape_if_needed(compact: Column) -> Column:
        return when(compact.contains("\\uD"), _unescape_surrogates(compact)).otherwise(
            compact
        )

    return transform(
        transform(array(_extract_raw_json(text, path)), preserve_numbers),
        unescape_if_needed,
    )[0]


def _extract_raw_json(text: Column, path: str) -> Column:
    """Like ``get_json_object``, but keep quotes on strings, which are detected by injecting a marker prefix."""
    string_start = rf'("{re.escape(path.rpartition(".")[2])}"\s*:\s*")'
    marked = get_json_object(regexp_replace(text, string_start, "$1~"), f"$.{path}")
    extracted = get_json_object(text, f"$.{path}")
    quoted = regexp_extract(to_json(array(extracted)), r"(?s)^\[(.*)\]\z", 1)
    return when(text.rlike(string_start) & marked.startswith("~"), quoted).otherwise(
        extracted
    )


def _wrap_in_object(text: Column) -> Column:
    """Wrap JSON in an object to detect trailing content, since Spark stops parsing after the first complete value."""
    return concat(lit('{"document":'), text, lit(',"end":0}'))


def _get_nested_field(value: Column, path: str) -> Column:
    for key in path.split("."):
        value = value[key]
    return value


def _build_type_ddl(schema: dict | str) -> str:
    if isinstance(schema, str):
        return schema
    return f"struct<{', '.join(f'`{key}`: {_build_type_ddl(child)}' for key, child in schema.items())}>"


def _unescape_surrogates(text: Column) -> Column:
    """Decode the escaped surrogate pairs that Spark writes for characters above U+FFFF, such as emoji."""

    def unescape(token: Column) -> Column:
        character = get_json_object(concat(lit('"'), token, lit('"')), "$")
        return when(token.startswith("\\uD"), character).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]++"), 0)
    return array_join(transform(tokens, unescape), "")
