"""A small edge-case dataset for tests. All data, including the malformed JSON, is synthetic.

Timestamps are coarse-grained, so ties and boundary values are common. The data is skewed: one driver, one client,
one ride and one group of duplicates each account for a large share of the rows.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from cabledger.schemas import RIDE_FIELDS, STATUSES
from tests.support import as_json, make_ride

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")
_MONEY = pa.decimal128(18, 2)
_REVENUE_TYPES = {
    "driver_id": _ID,
    "total_rides": pa.int32(),
    "total_revenue": _MONEY,
    "calc_date": pa.date32(),
}
_SCHEMAS = {
    "stored_rides": dict(
        zip(RIDE_FIELDS, (_TEXT, _ID, _ID, _TEXT, pa.float32(), _TEXT))
    ),
    "ride_requests": {"request_id": _ID, "received_at": _TIME, "body": _TEXT},
    "ride_messages": {
        "partition_id": _ID,
        "msg_offset": _ID,
        "broker_time": _TIME,
        "value": pa.binary(),
    },
    "archive_objects": {"object_name": _TEXT, "written_at": _TIME, "body": _TEXT},
    "driver_revenue": _REVENUE_TYPES,
    "revenue_updates": {"batch_id": _ID, **_REVENUE_TYPES},
}

EDGE_CASE_IDS = [
    "",
    " ",
    "R1",
    "r1 ",
    'say "r1"',
    "поездка-🚕",
    "tab\tand\\slash\n",
    "x" * 3000,
    "\x00",
]
EDGE_CASE_STATUSES = [
    "Completed",
    "completed ",
    "",
    "annulé",
    "完成",
    "\U0001f695",
    "～",
]
EDGE_CASE_FARES = [
    0.0,
    -5.0,
    0.01,
    0.125,
    4500.0,
    131072.01,
    3e38,
    math.inf,
    -math.inf,
    math.nan,
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "garbage",
    "2024",
    "2024-01-15",
    "2024-01-1T10:00:00",
    "2024-1-15T10:00:00",
    " 2024-01-15T10:00:00",
    "2024-02-30T10:00:00",
    "2024-01-15T24:00:00",
    "2024-01-15T23:59:60",
    "2024-01-15t10:00:00",
    "2024-01-15 10:00",
    "2024-01-15T23:30:00-05:00",
    "2024-01-16 00:00:00Z",
    "2024-03-10T02:30:00",
    "1969-12-31T23:59:59",
    "0000-01-01T00:00:00",
    "0001-01-01T00:00:00",
    "1582-10-10T10:00:00",
    "9999-12-31T23:59:59",
    "２０２４-01-15T10:00:00",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "7",
    "-7",
    "7.0",
    "7.5",
    "7e0",
    '"7"',
    '"-007"',
    '" 7"',
    '"7.0"',
    '"1e2"',
    '"+7"',
    '""',
    '"NaN"',
    '"Infinity"',
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "[7]",
    '{"b": 1, "a": [true, null]}',
    '{"a": 1, "a": 2}',
]
EDGE_CASE_JSON_FARES = [
    "NaN",
    "Infinity",
    "1e39",
    "-1e39",
    "1e-50",
    "6.25E1",
    '"1e999"',
    "007",
    ".5",
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "\n",
    "null",
    "7",
    '"text"',
    "NaN",
    "[]",
    "{}",
    "driver=1",
    "{'ride_id': 'r'}",
    '{"": 1, "a.b": 2}',
]


def write(output_dir, tables):
    for name, columns in _SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=400)
    return str(output_dir)


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    stored_rides = _generate_stored_rides(rng)
    return {
        "stored_rides": stored_rides,
        "ride_messages": _messages(rng, stored_rides),
        "ride_requests": _generate_requests(rng),
        "archive_objects": _objects(rng, stored_rides),
        "driver_revenue": _generate_revenue(rng),
        "revenue_updates": _generate_revenue_updates(rng),
    }


def generate_malformed_payloads(rng, event):
    """Return malformed and unusually formatted variants of an event's JSON payload."""
    payload = as_json(event)
    field = rng.choice(RIDE_FIELDS)
    value = rng.choice(EDGE_CASE_JSON_VALUES)
    members = [
        f'"{name}": {json.dumps(field_value, ensure_ascii=False)}'
        for name, field_value in zip(RIDE_FIELDS, event)
    ]
    other_members = ", ".join(
        member for member in members if not member.startswith(f'"{field}"')
    )
    return [
        f"{{{other_members}}}",
        f'{{{other_members}, "{field}": {value}}}',
        f'{{"{field}": {value}, {payload[1:]}',
        f'{payload[:-1]}, "{field}": {value}}}',
        f'{payload[:-1]}, "{field.upper()}": {value}}}',
        f'{payload[:-1]}, "fare_amount": {rng.choice(EDGE_CASE_JSON_FARES)}}}',
        f'{payload[:-1]}, "extra": {{"{field}": {value}}}, "say \\"x\\": ": "1"}}',
        " {\r\n\t" + ",\n".join(reversed(members)) + "}\n",
        payload.replace('"status"', '"st\\u0061tus"'),
        payload[: rng.randrange(len(payload))],
        rng.choice(
            [
                f"{payload} x",
                f"{payload},{payload}",
                f"{payload}]",
                f"[{payload}]",
                f"{payload[:-1]},}}",
                f"\ufeff{payload}",
            ]
        ),
        rng.choice(MALFORMED_PAYLOADS),
    ]


def _generate_stored_rides(rng):
    rides = [
        event
        for _, event in _generate_events(
            rng, datetime(2024, 1, 13), days=12, count=2400
        )
    ]
    rides += [make_ride("copied", 1, 1, time="2024-01-15T10:00:00")] * 1200
    rides += [
        make_ride(f"far{n}", 2**40, -(2**40), time="2024-01-16T10:00:00")
        for n in range(6)
    ]
    for edge in range(24):
        rides += [
            make_ride(f"chain{n}", 900 + (edge + 1) // 2 * 5 % 13, 900 + edge // 2)
            for n in range(5)
        ]
    rng.shuffle(rides)
    return rides


def _messages(rng, stored_rides):
    arrivals = _generate_events(rng, datetime(2024, 1, 29), days=4, count=1200)
    arrivals += [(datetime(2024, 1, 31), event) for event in stored_rides[:60]]
    payloads = [(time, _text(rng, event).encode()) for time, event in arrivals]
    burst_time = datetime(2024, 1, 30, 9)
    payloads += [
        (burst_time, value)
        for value in (None, b"\xff\xfe", b'{"status": "\xe9"}', b"\xed\xa0\x80")
    ]
    payloads += [
        (
            burst_time,
            as_json(make_ride("busy", status="requested", time=burst_time)).encode(),
        )
    ] * 500
    offsets = {0: 5_000_000_000, 1: 0, 7: 65_000}
    messages = []
    for time, value in sorted(
        payloads, key=lambda arrival: arrival[0] + timedelta(minutes=rng.randrange(45))
    ):
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choices([1, 2, 70_000], [60, 2, 1])[0]
        messages.append((partition, offsets[partition], time, value))
    rng.shuffle(messages)
    return messages


def _generate_requests(rng):
    bodies = [
        (time, _text(rng, event))
        for time, event in _generate_events(
            rng, datetime(2024, 2, 5), days=2, count=900
        )
    ]
    retries = bodies[:150] + bodies[:1] * 300
    bodies += [
        (time + timedelta(minutes=rng.choice([-90, 0, 5, 90])), body)
        for time, body in retries
    ]
    return [
        (n, time, body)
        for n, (time, body) in enumerate(
            [*bodies, (datetime(2024, 3, 10, 2, 30), None)]
        )
    ]


def _objects(rng, stored_rides):
    archive_only_rides = [
        event
        for _, event in _generate_events(rng, datetime(2024, 1, 21), days=4, count=400)
    ]
    bodies = [
        "\n".join(
            _text(rng, event)
            for event in rng.sample(stored_rides + archive_only_rides, 50)
        )
        for _ in range(20)
    ]
    valid_body = "\n".join(
        as_json(make_ride(f"sound{n}", time="2024-01-23T08:00:00")) for n in range(50)
    )
    bodies += [valid_body] * 10 + [
        valid_body + "\n",
        valid_body[:-9],
        "",
        "",
        "\n\n",
        "\n\n",
        "a\r\n\nb\rc",
    ]
    objects = [
        (f"{rng.choice('wWé')}/{n}.jsonl", datetime(2024, 1, 22 + n % 3, 23), body)
        for n, body in enumerate(bodies)
    ]
    return [*objects, ("w/alone.jsonl", datetime(2024, 1, 28), "")]


def _generate_revenue(rng):
    days = [
        date(2023, 11, 20) + timedelta(days=n) for n in range(66) if n not in (40, 59)
    ]
    driver_days = (
        (driver_id, day)
        for driver_id in range(-1, 25)
        for day in days
        if rng.random() < 0.9 - driver_id / 30
    )
    revenue_rows = [
        _generate_revenue_row(rng, driver_id, day) for driver_id, day in driver_days
    ]
    return [
        *revenue_rows,
        (1, None, None, date(2023, 10, 2)),
        (1, 0, Decimal(0), date(2023, 10, 9)),
    ]


def _generate_revenue_updates(rng):
    updates = [
        (
            batch_id,
            *_generate_revenue_row(rng, driver_id, date(2023, 11, 20 + batch_id % 2)),
        )
        for batch_id in range(-1, 9)
        for driver_id in rng.sample(range(40), 20)
    ]
    return [
        *updates,
        (2, None, 1, None, date(2023, 11, 20)),
        (4, 99, 1, None, None),
        updates[-1],
    ]


def _text(rng, event):
    return (
        rng.choice(generate_malformed_payloads(rng, event))
        if rng.random() < 0.4
        else as_json(event)
    )


def _generate_events(rng, start, days, count):
    """Generate (arrival time, event) pairs."""

    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    events = []
    while len(events) < count:
        ride_id = rng.choice(["busy", f"r{len(events)}", f"r{len(events)}"])
        driver_id = rng.choice([1, rng.randrange(30)])
        client_id = rng.choice([1, rng.randrange(-1, 40)])
        event_time = start + timedelta(minutes=30 * rng.randrange(48 * days))
        for status in (
            *STATUSES[:2],
            rng.choice([*STATUSES[2:], "completed"]),
            rng.choice(STATUSES),
        ):
            event_time += timedelta(
                minutes=rng.choice([0, 30, 30, 60, 120, 360]),
                seconds=maybe_edge_case(0, [1]),
            )
            fare = maybe_edge_case(
                rng.choice([10.0, rng.randrange(500, 6000) / 100]), EDGE_CASE_FARES
            )
            timestamp = maybe_edge_case(
                event_time.isoformat(rng.choice("T ")), EDGE_CASE_TIMESTAMPS
            )
            delay = timedelta(
                minutes=rng.choice([0, 0, 0, 30, 120, -120, 1560]),
                milliseconds=maybe_edge_case(0, [1, -1]),
            )
            if rng.random() < 0.85:
                ids = (
                    maybe_edge_case(ride_id, EDGE_CASE_IDS),
                    maybe_edge_case(driver_id, [0]),
                    client_id,
                )
                events.append(
                    (
                        event_time + delay,
                        (
                            *ids,
                            maybe_edge_case(status, EDGE_CASE_STATUSES),
                            fare,
                            timestamp,
                        ),
                    )
                )
    return events


def _generate_revenue_row(rng, driver_id, day):
    typical_amounts = [Decimal(rng.randrange(90_000)) / 100 for _ in range(5)]
    amount = rng.choice([None, Decimal("50.00"), Decimal("-1.50"), *typical_amounts])
    return driver_id, rng.choice([None, 0, 1, 2, 3, 5, 8]), amount, day
