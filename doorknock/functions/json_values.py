"""Strict parsing of semi-structured JSON using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    format_string,
    isnotnull,
    lit,
    parse_json,
    regexp_extract_all,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from doorknock.functions.text import null_to_empty
from doorknock.functions.values import bind_once

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Positional JSON is mostly runs of nulls, which a literal skips much faster than a character class.
_NEXT_STRING_OR_BRACE = (
    rf'\G(?:{"null," * 16}|null,|[^"{{}}])*+({_JSON_STRING_PATTERN}|[{{}}])'
)
_END_SENTINEL = "end of the value 5f0c1d9e"


def parse_json_strict(text: Column) -> Column:
    """Parse text into a variant, returning null unless the entire input is exactly one JSON value.

    Spark's parser ignores trailing content, so the text is wrapped in an array whose second element must be
    a sentinel. The parser also rejects objects with duplicate keys, which are valid JSON, so a failed parse
    is retried once with each key prefixed by a unique ordinal.
    """

    def parse_with_sentinel(value: Column) -> Column:
        return try_parse_json(concat(lit("["), value, lit(f',"{_END_SENTINEL}"]')))

    def parse_allowing_duplicate_keys(value: Column) -> Column:
        fallback = when(
            value.contains("{"), parse_with_sentinel(_add_key_ordinals(value))
        )
        return coalesce(parse_with_sentinel(value), fallback)

    def unwrap_value(wrapped: Column) -> Column:
        has_sentinel = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        return when(has_sentinel, try_variant_get(wrapped, "$[0]", "variant"))

    return bind_once(bind_once(text, parse_allowing_duplicate_keys), unwrap_value)


def get_string_at_path(value: Column, path: str) -> Column:
    """Return the string at ``path``, or null if the value is missing or not a string."""
    element = try_variant_get(value, path, "variant")
    return when(to_json(element).startswith('"'), element.cast("string"))


def get_text_at_path(
    value: Column, path: str, source_json: Column, source_path: Column
) -> Column:
    """Return the value at ``path`` as text: strings as is, other types as compact JSON, and '' if null or missing.

    Variants do not preserve key order and normalize ``1.0`` to ``1``, so the rare non-string values are extracted
    from ``source_json``, the original text in which ``value`` is located at ``source_path``.
    """
    raw_json = call_function(
        "get_json_object", source_json, concat(source_path, lit(path.removeprefix("$")))
    )
    is_present = isnotnull(try_variant_get(value, path, "string"))
    return null_to_empty(
        when(is_present, coalesce(get_string_at_path(value, path), raw_json))
    )


def find_last_array_string(value: Column, prefix: str) -> Column:
    """Return the last string starting with ``prefix`` in arbitrarily nested arrays, or ''. Objects are skipped.

    Spark expressions cannot recurse, so this scans the string and brace tokens of the serialized JSON.
    """

    def scan_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token == "{", 1).when(token == "}", -1).otherwise(0)
        is_match = (acc["depth"] == 0) & token.startswith(f'"{prefix}')
        return struct(
            depth.alias("depth"),
            when(is_match, token).otherwise(acc["last"]).alias("last"),
        )

    tokens = regexp_extract_all(to_json(value), lit(_NEXT_STRING_OR_BRACE), 1)
    initial_state = struct(lit(0).alias("depth"), lit('""').alias("last"))
    return null_to_empty(
        parse_json(aggregate(tokens, initial_state, scan_token)["last"]).cast("string")
    )


def _add_key_ordinals(text: Column) -> Column:
    def add_ordinal(token: Column, index: Column) -> Column:
        is_key = token.startswith('"') & token.endswith(":")
        return when(
            is_key, format_string('"%d %s', index, substr(token, lit(2)))
        ).otherwise(token)

    tokens = regexp_extract_all(
        text, lit(rf'(?s){_JSON_STRING_PATTERN}(?:\s*+:)?|[^"]++|".*'), 0
    )
    return array_join(transform(tokens, add_ordinal), "")
