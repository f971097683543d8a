"""Tests for batch job output, reporting and idempotency.

The malformed messages and lines are synthetic test data.
"""

import json
import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cabledger import schemas
from cabledger.operators.lines import explode_object_lines
from cabledger.plans import erasure, ingest, maintenance
from cabledger.sources import dataset
from cabledger.sources.tables import AppendTable
from cabledger.sources.topics import LinesTopic
from tests.support import (
    as_json,
    assert_same_rows,
    make_df,
    make_messages_df,
    make_ride,
    make_rides_df,
    collect_sorted_rows,
    run_sql,
)

DAY, NEXT_DAY = date(2024, 2, 1), date(2024, 2, 2)


def booked(stores):
    return collect_sorted_rows(stores.revenue.read().select(*schemas.REVENUE_FIELDS))


def objects(spark, *bodies):
    rows = [(f"o{n}", datetime(2024, 2, 1), body) for n, body in enumerate(bodies)]
    return make_df(spark, rows, schemas.ARCHIVE_OBJECT_SCHEMA)


def test_every_request_is_published_or_rejected(spark, stores, awkward_dir):
    requests_df = dataset.requests(spark, awkward_dir)
    topic = LinesTopic(stores.path("topic"))
    ingest.ingest(requests_df, topic, stores)
    rejected = collect_sorted_rows(
        stores.rejected.read().select("request_id", "body", "faults")
    )
    published = [
        json.loads(value)
        for (value,) in collect_sorted_rows(topic.read(spark).select("value"))
    ]
    bodies_by_id = dict(collect_sorted_rows(requests_df.select("request_id", "body")))
    assert len(published) + len(rejected) == len(bodies_by_id)
    assert all(
        tuple(message) == schemas.RIDE_FIELDS and type(message["driver_id"]) is int
        for message in published
    )
    assert all(
        body == bodies_by_id[request_id] and errors
        for request_id, body, errors in rejected
    )


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir", "empty_dir"])
def test_republished_rides_round_trip_exactly(spark, request, source):
    data_dir = request.getfixturevalue(source)
    result_df = ingest.republish_stored_rides(spark, data_dir)
    finite_fare_rides = run_sql(
        data_dir, "FROM stored_rides WHERE isfinite(fare_amount)"
    )
    assert collect_sorted_rows(result_df.drop("message")) == collect_sorted_rows(
        finite_fare_rides
    )
    for message, *fields in collect_sorted_rows(result_df):
        decoded = json.loads(message, parse_float=lambda text: float(np.float32(text)))
        assert decoded == dict(zip(schemas.RIDE_FIELDS, fields))


def test_republish_quarantines_rides_with_non_finite_fares(spark, stores):
    non_finite_rides = [make_ride(fare=math.nan), make_ride(fare=-math.inf)]
    ingest.republish(
        make_rides_df(spark, [make_ride(), *non_finite_rides]),
        LinesTopic(stores.path("topic")),
        stores,
    )
    assert_same_rows(stores.unpublished.read(), non_finite_rides)


def test_dropped_messages_preserve_raw_bytes(spark, stores):
    ingest.save_dropped(
        make_messages_df(spark, [make_ride(), b"\xff", None]), stores, "today"
    )
    assert collect_sorted_rows(stores.dropped.read().select("msg_offset", "value")) == [
        (1, b"\xff"),
        (2, None),
    ]


def test_erasure_preserves_order_of_remaining_lines(spark, stores):
    objects_table = AppendTable(
        spark,
        stores.path("objects"),
        "object_name string, body string, day date",
        "day",
    ).create()
    escaped_line = as_json(make_ride(client=3)).replace("client_id", "client\\u005fid")
    lines = ["z", escaped_line, "", '"client_id":3', '"client_id":31']
    objects_table.append(
        make_df(
            spark,
            [("a", "\n".join(lines), DAY), ("b", "", DAY)],
            objects_table.schema.toDDL(),
        )
    )
    erasure.erase_from_objects(objects_table, [3])
    assert collect_sorted_rows(objects_table.read()) == [
        ("a", 'z\n\n"client_id":31', DAY),
        ("b", "", DAY),
    ]
    assert erasure.erase_from_objects(objects_table, [3]).id is None


def test_rewrite_partitions_by_day_and_sorts_timestamps_in_byte_order(
    spark, stores, awkward_dir
):
    maintenance.rewrite_in_time_order(dataset.rides(spark, awkward_dir), stores.rides)
    assert_same_rows(
        stores.rides.read().select(*schemas.RIDE_FIELDS),
        run_sql(awkward_dir, "FROM stored_rides"),
    )
    for path in Path(stores.path("rides")).rglob("*.parquet"):
        timestamps = pq.ParquetFile(path).read()["event_timestamp"].to_pylist()
        assert timestamps == sorted(timestamps, key=str.encode)
        assert "DEFAULT" in str(path) or all(
            f"event_date={timestamp[:10]}" in path.parts for timestamp in timestamps
        )


def test_replay_quarantines_invalid_lines_and_is_idempotent(spark, stores):
    lines_df = explode_object_lines(
        objects(
            spark,
            f"{as_json(make_ride())}\n\n{{\n{as_json(make_ride(driver=None))}\n{as_json(make_ride())}",
        )
    )
    for _ in range(2):
        maintenance.replay(lines_df, stores)
    assert collect_sorted_rows(stores.rides.read().select("line_no")) == [(1,), (5,)]
    quarantined_df = stores.quarantine.read().select("object_name", "line_no", "reason")
    assert collect_sorted_rows(quarantined_df) == [
        ("o0", 3, "unreadable"),
        ("o0", 4, "incomplete"),
    ]


def test_repair_inserts_missing_rides_once_and_returns_stale_days(spark, stores):
    existing = [make_ride(), make_ride(fare=math.nan, time="")]
    missing = [make_ride(fare=11.0), make_ride(status="requested", time="2024-02-02")]
    stores.rides.append(make_rides_df(spark, existing * 2))
    lines_df = explode_object_lines(
        objects(spark, "\n".join(map(as_json, existing + missing * 2)))
    )
    assert maintenance.repair(lines_df, stores.rides)[1] == [DAY]
    rerun_load, stale_days = maintenance.repair(lines_df, stores.rides)
    assert (rerun_load.id, stale_days) == (None, [])
    assert_same_rows(
        stores.rides.read().select(*schemas.RIDE_FIELDS), existing * 2 + missing
    )


def test_compaction_is_idempotent_and_detects_missing_lines(spark, stores):
    for _ in range(2):
        assert collect_sorted_rows(
            maintenance.compact(objects(spark, "a\né", "a\n", ""), stores.archive)
        ) == [(DAY, 3, 3, 2, 4)]
    with pytest.raises(RuntimeError, match="3 merged lines instead of 4"):
        maintenance.compact(objects(spark, "a\né", "a\nb"), stores.archive)
