"""Validate request bodies against the six-field ride event schema before publishing.

Request validation intentionally differs from stream parsing. It is more lenient with numbers, coercing ``"42"``
and ``42.0`` to the ID 42, and stricter with text, which must be a JSON string. It checks types only: negative
fares, unknown statuses and unparseable timestamps all pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cabledger.functions import json_text
from cabledger.functions.fares import is_finite
from cabledger.operators.parsing import has_all_fields, extract_ride_fields
from cabledger.schemas import RIDE_FIELDS


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the six normalised fields parsed from ``body``, an ``accepted`` flag, and ``faults`` for rejected rows.

    ``faults`` is an array of (``field``, ``reason``) structs, with null entries for valid fields.
    """
    parsed = extract_ride_fields(
        requests, col("body"), _normalise_field, "double", non_finite=False
    )
    return (
        parsed.withColumn("fare_amount", when(is_finite(), col("fare_amount")))
        .withColumn("accepted", has_all_fields())
        .withColumn("faults", when(~col("accepted"), _validation_errors()))
        .drop("has_key")
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return the six ride fields of each accepted request."""
    return validated.where("accepted").select(*RIDE_FIELDS)


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their validation errors."""
    rejected = validated.where(~col("accepted")).drop("accepted", *RIDE_FIELDS)
    return rejected.withColumn("faults", array_compact("faults"))


def _validation_errors() -> Column:
    def build_error(field: str, reason: Column) -> Column:
        return struct(lit(field).alias("field"), reason.alias("reason"))

    def build_field_error(name: str) -> Column:
        return when(
            isnull(name),
            build_error(
                name, when(col("has_key")[name], "invalid").otherwise("missing")
            ),
        )

    body_reason = when(
        json_text.is_json(col("body"), allow_nan=False), "not_object"
    ).otherwise("not_json")
    field_errors = array(*(build_field_error(name) for name in RIDE_FIELDS))
    return when(isnotnull("has_key"), field_errors).otherwise(
        array(build_error("body", body_reason))
    )


def _normalise_field(name: str, value: Column) -> Column:
    content = json_text.string_content(value)
    if name in ("driver_id", "client_id"):
        integer_value = json_text.parse_integer(json_text.bare_token(value))
        return when(content.rlike(r"\A-?\d+\z"), content.try_cast("bigint")).otherwise(
            integer_value
        )
    if name == "fare_amount":
        number = coalesce(content, json_text.bare_token(value))
        return when(
            number.rlike(rf"\A{json_text.NUMBER_PATTERN}\z"), number.try_cast("double")
        )
    return content
