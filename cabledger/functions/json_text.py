"""Strict, lossless JSON parsing that works around three limitations of ``from_json``.

It stops after the first value and ignores trailing content. To require exactly one value, the input is wrapped in
an outer document that ends with a random marker that producers cannot guess.

It parses ``"1"`` and ``1`` as the same string and round-trips numbers through a double. Before parsing, every scalar
is therefore encoded as a *tagged* string: ``<marker>:<content>`` for strings and ``<marker><raw token>:`` otherwise.

It rejects keys longer than 50,000 characters. Long keys are therefore moved into string values, which have no limit.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rtrim,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

_MARKER = uuid.uuid4().hex[-16:]
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_LONG_KEY_THRESHOLD = 4096
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"{_MARKER}damaged",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}


def utf8_text(column: str) -> Column:
    """Decode a binary column as UTF-8; null if invalid."""
    return try_validate_utf8(col(column).cast("string"))


def to_json_message(fields: Sequence[str]) -> Column:
    """Serialize the given columns as a single-line JSON object, keeping null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_objects(text: Column, keys: Sequence[str], *, non_finite: bool) -> Column:
    """Parse the tagged values of ``keys``. Assign the result to a column and pass it to `get_single_object`.

    ``non_finite`` allows unquoted NaN, Infinity and -Infinity wherever a number is valid.
    """
    token_pattern = f"{NUMBER_PATTERN}|true|false|null" + (
        "|NaN|-?Infinity" if non_finite else ""
    )
    prefix_pattern = rf'(?:[\s\[\]{{}},:]++|"{_STRING_BODY_PATTERN}"(?=\s*+:))*+'
    # Each match is anchored to the previous one. Tagging stops at a syntax error, and the parser rejects the input.
    scalar_pattern = rf'\G({prefix_pattern})(?:({token_pattern})(?=\s*+[,\]}}])|"({_STRING_BODY_PATTERN})")'
    tagged = regexp_replace(
        _rewrite_long_keys(text), scalar_pattern, f'$1"{_MARKER}$2:$3"'
    )
    wrapped = concat(lit('{"found":['), tagged, lit(f',{{"{_MARKER}":""}}]}}'))
    fields_ddl = ", ".join(f"`{key}` string" for key in [*keys, _MARKER])
    return from_json(
        wrapped,
        f"found array<struct<{fields_ddl}>>, `{_MARKER}damaged` string",
        _JSON_OPTIONS,
    )


def get_single_object(parsed: Column) -> Column:
    """Return the object from `parse_objects`, or null unless the input was exactly one object. Missing keys are null."""
    objects = parsed["found"]
    return when(
        isnull(parsed[f"{_MARKER}damaged"]) & isnotnull(get(objects, 1)[_MARKER]),
        get(objects, 0),
    )


def bare_token(value: Column) -> Column:
    """Return the raw token of a tagged number, boolean or null; empty for a string, null for any other value."""
    return when(
        value.startswith(_MARKER),
        substring(substring_index(value, ":", 1), len(_MARKER) + 1, 2**31 - 1),
    )


def string_content(value: Column) -> Column:
    """Return the content of a tagged string; null for any other value."""
    return when(
        value.startswith(f"{_MARKER}:"), substring(value, len(_MARKER) + 2, 2**31 - 1)
    )


def compact_text(value: Column) -> Column:
    """Untag a value, returning a string's content, null for JSON null, or else compact JSON with numbers unchanged."""
    tag_pattern = rf'"{_MARKER}<":|,"{_MARKER}>"|("){_MARKER}:|"?{_MARKER}([^:]++):"?'
    untagged_json = when(
        value != f"{_MARKER}null:", regexp_replace(value, tag_pattern, "$1$2")
    )
    return coalesce(string_content(value), untagged_json)


def parse_integer(token: Column) -> Column:
    """Parse a numeric token that represents an exact 64-bit integer, such as 42.0 or 4.2e1; null otherwise."""

    def parts_to_bigint(parts: Column) -> Column:
        sign, integer_part, fraction, exponent = (get(parts, i) for i in range(4))
        digits = rtrim(concat(integer_part, fraction), lit("0"))
        power = (
            when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
        )
        trailing_zeros = length(integer_part) + power - length(digits)
        integer_str = concat(sign, digits, repeat(lit("0"), trailing_zeros.cast("int")))
        return when(digits == "", 0).when(
            trailing_zeros.between(0, 18), integer_str.try_cast("bigint")
        )

    parts = split(
        regexp_replace(token, r"\A(-?)(\d++)\.?+(\d*+)[eE]?+", "$1,$2,$3,"), ","
    )
    # Bind the parts to a lambda variable so the token is split only once.
    return transform(array(parts), parts_to_bigint)[0]


def is_json(text: Column, *, allow_nan: bool) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type and depth; never null."""
    # Only a single value is valid as both an object member and an array element. The parser validates without copying.
    wrapped = format_string(
        f'{{"a":%1$s,"b":[%1$s],"{_MARKER}":""}}',
        _rewrite_long_keys(coalesce(text, lit(""))),
    )
    options = _JSON_OPTIONS | {"allowNonNumericNumbers": str(allow_nan).lower()}
    is_valid = isnotnull(from_json(wrapped, f"`{_MARKER}` string", options)[_MARKER])
    # Besides NaN, allowNonNumericNumbers accepts unquoted Infinity and INF, so reject those explicitly.
    return is_valid & ~(
        text.contains("I") & text.rlike(rf'\A(?:[^"I]++|"{_STRING_BODY_PATTERN}")*+I')
    )


def json_type(valid_json: Column) -> Column:
    """Infer the type of a valid JSON value from its first non-whitespace character."""
    return _infer_type_from_first_char(
        substring(ltrim(valid_json, lit(" \t\r\n")), 1, 1), string_initial='"'
    )


def member_types(valid_object: Column) -> Column:
    """Return the ``key`` and ``type`` of each top-level member in order, including duplicate keys."""

    def build_member(key: Column, first_char: Column) -> Column:
        return struct(
            key.alias("key"),
            _infer_type_from_first_char(first_char, string_initial="").alias("type"),
        )

    def entry_to_member(entry: Column) -> Column:
        return build_member(
            entry["key"], coalesce(substring(entry["value"], 1, 1), lit("n"))
        )

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        key = from_json(
            format_string("[%s]", rtrim(state["last"], lit(":"))),
            "array<string>",
            _JSON_OPTIONS,
        )
        member = build_member(get(key, 0), ltrim(substring(token, 1, 1), lit('"')))
        is_value = (state["depth"] == 1) & state["last"].endswith(":")
        members = when(is_value, array_append(state["members"], member)).otherwise(
            state["members"]
        )
        return struct(
            depth.alias("depth"), token.alias("last"), members.alias("members")
        )

    blanked_json = regexp_replace(
        valid_object,
        rf'"(?:({_STRING_BODY_PATTERN})(?="\s*+:)|{_STRING_BODY_PATTERN})"',
        '"$1"',
    )
    parsed_map = from_json(
        blanked_json,
        "map<string,string>",
        _JSON_OPTIONS | {"allowNonNumericNumbers": "true"},
    )
    # The parser cannot return very long keys or deeply nested values, so fall back to a token scan for those objects.
    tokens = regexp_extract_all(
        valid_object,
        lit(rf'"{_STRING_BODY_PATTERN}"(?:\s*+:)?|[\[\]{{}}]|[\w.+-]++'),
        0,
    )
    state_schema = (
        "struct<depth int, last string, members array<struct<key string, type string>>>"
    )
    initial_state = expr("struct(0, '', array())").cast(state_schema)
    return coalesce(
        transform(map_entries(parsed_map), entry_to_member),
        aggregate(tokens, initial_state, scan_token)["members"],
    )


def _infer_type_from_first_char(first_char: Column, string_initial: str) -> Column:
    types = {
        "{": "object",
        "[": "array",
        string_initial: "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    lookup = create_map(*(lit(text) for pair in types.items() for text in pair))
    return coalesce(try_element_at(lookup, first_char), lit("number"))


def _rewrite_long_keys(text: Column) -> Column:
    """Move each long key into the value of a marker member, without changing whether the JSON is valid."""
    prefix_pattern = rf'(?:[^"]++|"{_STRING_BODY_PATTERN}"(?!\s*+:)|"(?:[^"\\]|\\.){{0,{_LONG_KEY_THRESHOLD}}}+")*+'
    rewritten = regexp_replace(
        text,
        rf'\G({prefix_pattern})("{_STRING_BODY_PATTERN}")',
        f'$1"{_MARKER}<":$2,"{_MARKER}>"',
    )
    return when(octet_length(text) > _LONG_KEY_THRESHOLD, rewritten).otherwise(text)
