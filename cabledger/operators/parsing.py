"""Parse JSON text into typed ride events and validate them for storage.

These operators are stateless, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    regexp_replace,
    split,
    struct,
    when,
)

from cabledger.functions import json_text
from cabledger.functions.clock import event_day
from cabledger.schemas import RIDE_FIELDS

UNREADABLE = "unreadable"
NO_FARE = "no_fare"
FARE_NOT_POSITIVE = "fare_not_positive"
INCOMPLETE = "incomplete"

# Fast path: most producers write the six fields in order using simple characters, optionally followed by extra keys.
# Matching that layout with a single regex is much faster than the fallback parser, which parses twice.
_SIMPLE_CHARS_PATTERN = f"[{string.ascii_letters}{string.digits}_ :.+-]*"
_STRING_PATTERN = f'"({_SIMPLE_CHARS_PATTERN})"'
_ID_PATTERN = r"(-?(?:0|[1-9]\d{0,8}+))"
_FAST_PATH_VALUE_PATTERNS = (
    _STRING_PATTERN,
    _ID_PATTERN,
    _ID_PATTERN,
    _STRING_PATTERN,
    f"({json_text.NUMBER_PATTERN})",
    _STRING_PATTERN,
)
_FAST_PATH_MEMBERS_PATTERN = ", ?".join(
    f'"{name}": ?{value}' for name, value in zip(RIDE_FIELDS, _FAST_PATH_VALUE_PATTERNS)
)
_EXTRA_MEMBER_PATTERN = rf', ?"(?!{"|".join(RIDE_FIELDS)})\w++": ?(?:{json_text.NUMBER_PATTERN}|"{_SIMPLE_CHARS_PATTERN}"|true|false|null)'
# Any other text matches the second alternative, which leaves all six capture groups empty.
_FAST_PATH_OR_ANY_PATTERN = (
    rf"\A(?:\{{{_FAST_PATH_MEMBERS_PATTERN}(?:{_EXTRA_MEMBER_PATTERN})*+\}}\z|(?s:.*))"
)


def extract_ride_fields(
    df: DataFrame,
    text: Column,
    convert: Callable[[str, Column], Column],
    fare_type: str,
    non_finite: bool,
) -> DataFrame:
    """Extract the six ride fields from ``text``, plus a ``has_key`` struct of key presence flags for JSON objects.

    When the fast path does not match, ``convert(name, value)`` derives each field from its tagged value.
    """
    groups = col("_pieces")
    values = col("_values")
    is_fast_path = groups[1] != ""
    objects = json_text.parse_objects(
        json_text.utf8_text("_text"), RIDE_FIELDS, non_finite=non_finite
    )
    staged = (
        df.withColumn("_text", text)
        .withColumn(
            "_pieces",
            split(
                regexp_replace("_text", _FAST_PATH_OR_ANY_PATTERN, '$1"$2"$3"$4"$5"$6'),
                '"',
            ),
        )
        .withColumn("_objects", when(~is_fast_path, objects))
        .withColumn("_values", json_text.get_single_object(col("_objects")))
    )
    field_types = {
        "driver_id": "bigint",
        "client_id": "bigint",
        "fare_amount": fare_type,
    }

    def extract_field(position: int, name: str) -> Column:
        data_type = field_types.get(name, "string")
        fallback = convert(name, values[name])
        return (
            when(is_fast_path, groups[position].cast(data_type))
            .otherwise(fallback.cast(data_type))
            .alias(name)
        )

    key_flags = struct(
        *((is_fast_path | isnotnull(values[name])).alias(name) for name in RIDE_FIELDS)
    )
    has_key = when(is_fast_path | isnotnull(values), key_flags).alias("has_key")
    ride_struct = struct(
        *(extract_field(*indexed_field) for indexed_field in enumerate(RIDE_FIELDS)),
        has_key,
    )
    # The generator blocks predicate pushdown, so the text is parsed once no matter how often its fields are used.
    return staged.select(*df.columns, inline(array(ride_struct)))


def parse_rides(df: DataFrame, text: Column) -> DataFrame:
    """Parse JSON ``text`` into the six ride columns, returning nulls instead of raising errors.

    Input that is not a single UTF-8 JSON object yields six nulls; otherwise only missing or mistyped fields are null.
    Ids must be 32-bit integer literals, and the fare must be a number or an unquoted NaN, Infinity or -Infinity.
    String fields accept any value and preserve the original formatting of numbers.
    """
    return extract_ride_fields(df, text, _cast_field, "float", non_finite=True).drop(
        "has_key"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the six ride fields parsed from each message's ``value``."""
    return parse_rides(messages, col("value").cast("string"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the six ride fields parsed from each archived ``line``."""
    return parse_rides(lines, col("line"))


def is_valid_ride() -> Column:
    """Return whether a parsed event is valid for storage: no null fields and a positive or NaN fare."""
    return has_all_fields() & (col("fare_amount") > 0)


def has_all_fields() -> Column:
    """Return whether all six ride fields are non-null."""
    return reduce(and_, (isnotnull(name) for name in RIDE_FIELDS))


def drop_reason() -> Column:
    """Return the rejection reason for a parsed event, or null if it is valid."""
    return (
        when(reduce(and_, (isnull(name) for name in RIDE_FIELDS)), UNREADABLE)
        .when(isnull("fare_amount"), NO_FARE)
        .when(col("fare_amount") <= 0, FARE_NOT_POSITIVE)
        .when(~has_all_fields(), INCOMPLETE)
    )


def filter_valid_rides(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed events with an added ``event_date``."""
    return parsed.where(is_valid_ride()).withColumn("event_date", event_day())


def filter_invalid_rides(parsed: DataFrame) -> DataFrame:
    """Return the invalid parsed events with a rejection ``reason`` and the names of their ``null_fields``."""
    null_fields = concat_ws(",", *(when(isnull(name), name) for name in RIDE_FIELDS))
    return parsed.where(~is_valid_ride()).withColumns(
        {"reason": drop_reason(), "null_fields": null_fields}
    )


def parse_valid_rides(messages: DataFrame) -> DataFrame:
    """Parse messages and return only the valid rides."""
    return filter_valid_rides(parse_messages(messages)).drop("value")


def _cast_field(name: str, value: Column) -> Column:
    if name in ("driver_id", "client_id"):
        return json_text.bare_token(value).try_cast("int")
    if name == "fare_amount":
        return json_text.bare_token(value).try_cast("float")
    return json_text.compact_text(value)
