"""Tests for JSON parsing and validation. All payloads, including the malformed ones, are synthetic."""

import json
import math
import random
import re
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline

from cabledger import schemas
from cabledger.functions.json_text import is_json
from cabledger.operators.parsing import (
    parse_valid_rides,
    filter_invalid_rides,
    parse_messages,
)
from cabledger.operators.validation import (
    get_accepted_events,
    validate_requests,
    get_rejected_requests,
)
from cabledger.reports.quality import profile_json_fields
from cabledger.schemas import RIDE_FIELDS
from tests.datasets import EDGE_CASE_IDS, generate_malformed_payloads
from tests.support import (
    NOON,
    as_json,
    assert_same_rows,
    make_df,
    make_messages_df,
    make_ride,
    collect_sorted_rows,
)

ID_FIELDS = ("driver_id", "client_id")


def make_event_json(field, json_value):
    """Serialize a valid event with default formatting and replace one field's value with raw JSON text."""
    return re.sub(
        rf'(?<="{field}": )[^,}}]*', lambda _: json_value, as_json(make_ride())
    )


def parse_values(spark, values, *fields):
    rows = collect_sorted_rows(
        parse_messages(make_messages_df(spark, values)).select(
            "msg_offset", *(fields or RIDE_FIELDS)
        )
    )
    return [row[1:] for row in rows]


def checked(spark, bodies):
    return validate_requests(
        make_df(
            spark,
            [(i, NOON, body) for i, body in enumerate(bodies)],
            schemas.REQUEST_SCHEMA,
        )
    )


def test_drops_rides_with_null_or_non_positive_fares(spark):
    fares = {
        "a": 31.75,
        "b": -4.0,
        "c": 0.0,
        "d": None,
        "e": math.nan,
        "f": 1e39,
        "g": 1e-50,
    }
    valid_df = parse_valid_rides(
        make_messages_df(
            spark, [make_ride(ride_id, fare=fare) for ride_id, fare in fares.items()]
        )
    )
    assert_same_rows(
        valid_df.select("ride_id", "fare_amount"),
        [("a", 31.75), ("e", math.nan), ("f", math.inf)],
    )


def test_malformed_or_non_object_payloads_parse_to_all_nulls(spark):
    valid_json = as_json(make_ride())
    values = [
        None,
        b"\xff" + valid_json.encode(),
        valid_json.encode().replace(b'"r"', b'"\xe9"'),
        "",
        "null",
        "7",
        f"[{valid_json}]",
    ]
    values += [
        valid_json[:-1],
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        f"{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    values += [
        make_event_json("fare_amount", literal)
        for literal in ("INF", "+Infinity", "-NaN", "01", "1.")
    ]
    values += [
        valid_json.replace('"status"', "7"),
        valid_json[:-1] + f', "{"k" * 60_000}\\q": 1}}',
    ]
    assert parse_values(spark, values) == [(None,) * 6] * len(values)


def test_stream_parser_requires_32_bit_integer_literals_for_ids(spark):
    cases = {"-2147483648": -(2**31), "2147483647": 2**31 - 1} | dict.fromkeys(
        ["2147483648", '"42"', "42.0", "true"]
    )
    payloads = [make_event_json("driver_id", literal) for literal in cases]
    assert parse_values(spark, payloads, "driver_id", "client_id") == [
        (expected, 2) for expected in cases.values()
    ]


def test_non_string_values_in_string_fields_become_compact_json(spark):
    cases = {
        "1": "1",
        "true": "true",
        '{ "b" : [1, 2], "a": "é" }': '{"b":[1,2],"a":"é"}',
        '"\\u00e9\\n"': "é\n",
    }
    payloads = [make_event_json("status", literal) for literal in cases]
    assert parse_values(spark, payloads, "status") == [
        (expected,) for expected in cases.values()
    ]


def test_numeric_literals_in_string_fields_are_preserved(spark):
    long_key_json = f'{{"{"k" * 60_000}":1.0}}'
    cases = [
        "1705312800.123456789",
        "1e999",
        "-0.0",
        "NaN",
        "-Infinity",
        '[1.10,{"a":1E+2,"b":null},"1"]',
        long_key_json,
    ]
    assert parse_values(
        spark, [make_event_json("status", literal) for literal in cases], "status"
    ) == [(literal,) for literal in cases]


def test_unquoted_infinity_is_accepted_by_stream_parser_but_fails_validation(spark):
    payloads = [
        make_event_json("fare_amount", "Infinity"),
        make_event_json("fare_amount", "-Infinity"),
    ]
    assert parse_values(spark, payloads) == [
        make_ride(fare=math.inf),
        make_ride(fare=-math.inf),
    ]
    assert (
        collect_sorted_rows(
            get_rejected_requests(checked(spark, payloads)).select(inline("faults"))
        )
        == [("body", "not_json")] * 2
    )


def test_integers_are_validated_without_precision_loss(spark):
    cases = {
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807.0": 2**63 - 1,
        "4200e-2": 42,
    }
    cases |= {
        "-9.223372036854775808E18": -(2**63),
        "0e99999999999": 0,
        "0.0042e+4": 42,
        "42." + "0" * 2000: 42,
    }
    invalid = [
        "-9223372036854775809.0",
        "42.00000000000000000001",
        "1e-400",
        "1e99999999999",
        "1e19",
        "9" * 1100,
    ]
    validated_df = checked(
        spark, [make_event_json("driver_id", literal) for literal in [*cases, *invalid]]
    )
    assert collect_sorted_rows(
        get_accepted_events(validated_df).select("driver_id")
    ) == collect_sorted_rows((number,) for number in cases.values())
    assert collect_sorted_rows(
        get_rejected_requests(validated_df).select(inline("faults"))
    ) == [("driver_id", "invalid")] * len(invalid)


def test_unknown_keys_are_ignored_regardless_of_length_or_nesting_depth(spark):
    long_key = "k" * 60_000
    nested_array = "[" * 1100 + "]" * 1100
    events = [make_ride(), make_ride(), make_ride("é"), make_ride("é")]
    members = [f'"{long_key}": 1', f'"deep": {nested_array}, "\\u0065" : "x"'] * 2
    payloads = [
        f"{as_json(event)[:-1]}, {member}}}" for event, member in zip(events, members)
    ]
    assert (
        parse_values(spark, payloads)
        == collect_sorted_rows(get_accepted_events(checked(spark, payloads)))
        == events
    )
    profile_df = profile_json_fields(
        make_messages_df(spark, [*payloads, nested_array])
    ).select("path", "json_type", "messages")
    expected = {
        ("$", "array", 1),
        ("$", "object", 4),
        ("$.status", "string", 4),
        ("$.fare_amount", "number", 4),
    }
    assert expected | {
        ("$.deep", "array", 2),
        ("$.e", "string", 2),
        (f"$.{long_key}", "number", 2),
    } < {*collect_sorted_rows(profile_df)}


def test_reports_first_matching_rejection_reason(spark):
    values = [
        "{}",
        make_ride(driver=None, fare=None),
        make_ride(driver=None, fare=-1.0),
        make_ride(None, status=None),
        make_ride(""),
    ]
    invalid_df = filter_invalid_rides(parse_messages(make_messages_df(spark, values)))
    assert collect_sorted_rows(
        invalid_df.select("msg_offset", "reason", "null_fields")
    ) == [
        (0, "unreadable", ",".join(RIDE_FIELDS)),
        (1, "no_fare", "driver_id,fare_amount"),
        (2, "fare_not_positive", "driver_id"),
        (3, "incomplete", "ride_id,status"),
    ]


def test_validation_normalises_numbers_and_checks_only_types(spark):
    bodies = [
        as_json(make_ride("", "-042", 42.0, "lost", "-1.5e1", "never")),
        as_json(make_ride(driver=2**63 - 1, fare=1e39)),
    ]
    expected = [
        make_ride("", -42, 42, "lost", -15.0, "never"),
        make_ride(driver=2**63 - 1, fare=1e39),
    ]
    assert_same_rows(get_accepted_events(checked(spark, bodies)), expected)


def test_rejected_requests_list_all_validation_errors(spark):
    bodies = [
        as_json(make_ride(fare="on the meter")),
        as_json(make_ride(7, 1.5, 2**63)),
        as_json(make_ride(status=None)).replace("client_id", "Client_ID"),
        make_event_json("fare_amount", "1e999"),
        make_event_json("fare_amount", "NaN"),
        None,
        "[]",
    ]
    validated_df = checked(spark, bodies)
    assert collect_sorted_rows(get_accepted_events(validated_df)) == []
    assert collect_sorted_rows(
        get_rejected_requests(validated_df).select("request_id", inline("faults"))
    ) == [
        (0, "fare_amount", "invalid"),
        (1, "client_id", "invalid"),
        (1, "driver_id", "invalid"),
        (1, "ride_id", "invalid"),
        (2, "client_id", "missing"),
        (2, "status", "invalid"),
        (3, "fare_amount", "invalid"),
        (4, "body", "not_json"),
        (5, "body", "not_json"),
        (6, "body", "not_object"),
    ]


def test_long_strings_are_not_truncated(spark):
    event = make_ride('I said "' * 50_000, status="x" * 300_000)
    assert parse_values(spark, [event, make_ride(status=event[3])]) == [
        event,
        make_ride(status=event[3]),
    ]
    assert collect_sorted_rows(
        get_accepted_events(checked(spark, [as_json(event)]))
    ) == [event]


def test_profile_distinguishes_json_like_strings_from_other_types(spark):
    payload = '{"a": 1, "a": "1", "b": "{", "c": {"x": 1, "x": 2}, "\\u0064": NaN, "e": "null", "f": null, "g": ["x"]}'
    profile_df = profile_json_fields(
        make_messages_df(spark, [payload, " true ", "{", None])
    ).select("path", "json_type", "messages")
    expected_types = dict(
        zip(
            "abcdefg",
            ("string", "string", "object", "number", "string", "null", "array"),
        )
    )
    expected_root_rows = [("$", "boolean", 1), ("$", "invalid", 2), ("$", "object", 1)]
    assert collect_sorted_rows(profile_df) == expected_root_rows + [
        (f"$.{key}", json_type, 1) for key, json_type in expected_types.items()
    ]


class RawJsonObject(dict):
    """A JSON object that resolves duplicate keys to the last value but retains all pairs for serialization."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


class RawJsonNumber(str):
    """A JSON number stored as its original literal."""


def load(text, constants):
    """Parse text with Python's JSON parser, returning a single-item list, or an empty list if it is invalid."""
    allowed_constants = {name: RawJsonNumber(name) for name in constants}
    hooks = {
        "parse_int": RawJsonNumber,
        "parse_float": RawJsonNumber,
        "object_pairs_hook": RawJsonObject,
    }
    try:
        return [json.loads(text, parse_constant=allowed_constants.__getitem__, **hooks)]
    except (ValueError, KeyError):
        return []


def load_object(text, constants):
    return next(
        (value for value in load(text, constants) if isinstance(value, dict)), {}
    )


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(key)}:{compact(member)}" for key, member in value.pairs
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if type(value) is RawJsonNumber
        else json.dumps(value, ensure_ascii=False)
    )


def parse_slowly(name, value):
    if name in ID_FIELDS:
        is_integer = type(value) is RawJsonNumber and re.fullmatch("-?[0-9]+", value)
        return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else None
    if name == "fare_amount":
        with np.errstate(over="ignore"):
            return (
                float(np.float32(float(value)))
                if type(value) is RawJsonNumber
                else None
            )
    return value if value is None or type(value) is str else compact(value)


def validate_slowly(name, value):
    if name in ID_FIELDS:
        is_integer_string = type(value) is str and re.fullmatch("-?[0-9]+", value)
        number = (
            Decimal(value)
            if is_integer_string or type(value) is RawJsonNumber
            else None
        )
        return (
            int(number)
            if number is not None
            and -(2**63) <= number < 2**63
            and number == int(number)
            else None
        )
    if name == "fare_amount":
        if type(value) is str and re.fullmatch("[-+.0-9eE]+", value):
            value = load_object(f'{{"n": {value}}}', constants=[]).get("n")
        return (
            float(value)
            if type(value) is RawJsonNumber and math.isfinite(float(value))
            else None
        )
    return value if type(value) is str else None


def assert_agrees_with_python(spark, payloads):
    def build_expected_rows(convert, constants):
        records = (load_object(payload, constants) for payload in payloads)
        return [
            (i, *(convert(name, record.get(name)) for name in RIDE_FIELDS))
            for i, record in enumerate(records)
        ]

    parsed_df = parse_messages(make_messages_df(spark, payloads)).select(
        "msg_offset", *RIDE_FIELDS
    )
    assert_same_rows(
        parsed_df, build_expected_rows(parse_slowly, ["NaN", "Infinity", "-Infinity"])
    )
    assert_same_rows(
        checked(spark, payloads).select("request_id", *RIDE_FIELDS),
        build_expected_rows(validate_slowly, []),
    )
    is_json_df = make_df(spark, enumerate(payloads), "n int, text string").select(
        "n", is_json(col("text"), allow_nan=True)
    )
    assert_same_rows(
        is_json_df,
        [(i, bool(load(payload, ["NaN"]))) for i, payload in enumerate(payloads)],
    )


def test_malformed_payloads_match_python_parser(spark):
    rng = random.Random(2)
    payloads = [
        payload
        for _ in range(1500)
        for payload in generate_malformed_payloads(
            rng, make_ride(rng.choice(EDGE_CASE_IDS))
        )
    ]
    assert_agrees_with_python(spark, payloads)


def test_payloads_with_random_character_edits_match_python_parser(spark):
    rng = random.Random(3)
    fuzz_tokens = ["", "\\q", "\\u12", *'"\\{}[],:\n\t 0-.eN/\x00\x7f\u00a0']
    valid_payloads = [
        as_json(make_ride()),
        as_json(make_ride())[:-1] + ', "note": "a", "stops": [1, {"b": null}]}',
    ]
    payloads = []
    for payload in rng.choices(valid_payloads, k=20_000):
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(payload))
            payload = (
                payload[:position]
                + rng.choice(fuzz_tokens)
                + payload[position + rng.randrange(2) :]
            )
        payloads.append(payload)
    assert_agrees_with_python(spark, payloads)


NUMBERS = (
    st.integers(-(2**64), 2**64)
    | st.integers(-99, 2**32)
    | st.floats(width=32)
    | st.floats(-1e4, 1e4)
)
NUMBER_LIKE = (
    NUMBERS
    | NUMBERS.map(str)
    | st.text("-+.0123456789eE ", max_size=4)
    | st.none()
    | st.booleans()
)
TEXT_LIKE = (
    st.text()
    | st.text('"\\:, {}I')
    | st.none()
    | st.integers()
    | st.lists(st.text('a:"é '), max_size=2)
)
EVENTS = st.tuples(
    TEXT_LIKE, NUMBER_LIKE, NUMBER_LIKE, TEXT_LIKE, NUMBER_LIKE, TEXT_LIKE
)


@settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.generate],
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(EVENTS, min_size=40, max_size=60))
def test_arbitrary_values_match_python_parser(spark, events):
    format_options = (
        {},
        {"ensure_ascii": False, "separators": (",", ":")},
        {"indent": 1, "sort_keys": True},
    )
    payloads = [
        json.dumps(dict(zip(RIDE_FIELDS, event)), **options)
        for event in events
        for options in format_options
    ]
    assert_agrees_with_python(spark, payloads)
