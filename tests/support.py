"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabledger import schemas
from cabledger.functions.clock import event_day
from cabledger.operators.skew import SLICE_ROWS_SETTING

TABLES = (
    "stored_rides",
    "ride_requests",
    "ride_messages",
    "archive_objects",
    "driver_revenue",
    "revenue_updates",
)

NOON = datetime(2024, 2, 1, 12)

# Forces large-scale code paths on small inputs: disables automatic broadcast joins and splits hot keys.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "3",
}


def make_ride(
    ride_id="r",
    driver=1,
    client=2,
    status="completed",
    fare=10.0,
    time="2024-02-01T12:00:00",
):
    return (
        ride_id,
        driver,
        client,
        status,
        fare,
        time.isoformat() if isinstance(time, datetime) else time,
    )


def as_json(event):
    return json.dumps(dict(zip(schemas.RIDE_FIELDS, event)))


def make_df(spark, rows, schema):
    """Create a DataFrame via Arrow, which is much faster to read than one created from a list."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_rides_df(spark, events):
    return make_df(spark, events, schemas.RIDE_SCHEMA).withColumn(
        "event_date", event_day()
    )


def make_messages_df(spark, values, start_offset=0, arrival_time=NOON):
    """Create a DataFrame of messages for one topic partition from events, strings, bytes or nulls."""
    serialized = (
        as_json(value) if isinstance(value, tuple) else value for value in values
    )
    payloads = (
        value.encode() if isinstance(value, str) else value for value in serialized
    )
    return make_df(
        spark,
        [
            (0, offset, arrival_time, payload)
            for offset, payload in enumerate(payloads, start_offset)
        ],
        schemas.MESSAGE_SCHEMA,
    )


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir, sql):
    """Run DuckDB SQL on a dataset. Tables are loaded first because Parquet statistics exclude NaN."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. NaN equals NaN, and 64-bit floats may differ by rounding error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if value is None:
        return 0, 0
    return (1, 0) if isinstance(value, float) and math.isnan(value) else (2, value)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
