"""Tests for the JDBC tables, using the embedded Derby database bundled with Spark."""

import math
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from cabledger import schemas
from cabledger.sources.database import (
    SETTINGS_PREFIX,
    Database,
    DatabaseRevenueTable,
    DatabaseRideTable,
)
from tests.support import (
    assert_same_rows,
    make_df,
    make_ride,
    make_rides_df,
    collect_sorted_rows,
    settings,
)

DAY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def tasks_run_twice(monkeypatch):
    original_insert = Database.insert
    monkeypatch.setattr(
        Database,
        "insert",
        lambda self, df, table: original_insert(self, df.union(df), table),
    )


def make_revenue_rows(*ride_counts):
    return [
        (driver_id, count, count and Decimal(count) / 4, DAY)
        for driver_id, count in ride_counts
    ]


def test_connection_is_configured_from_spark_conf(spark):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    conf = {
        "url": "jdbc:postgresql://db.example/fleet",
        "user": "etl",
        "password": "not-a-secret",
        "connections": "3",
    }
    with settings(
        spark, {f"{SETTINGS_PREFIX}.{name}": value for name, value in conf.items()}
    ):
        configured_db = Database.from_settings(spark)
    assert (configured_db.url, configured_db.connections) == (conf["url"], 3)
    assert configured_db.properties == {"user": "etl", "password": "not-a-secret"}
    assert "not-a-secret" not in repr(configured_db)


def test_credentials_can_be_read_from_environment(spark, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("CABLEDGER_DATABASE_PASSWORD", "not-a-secret")
    with settings(
        spark, {f"{SETTINGS_PREFIX}.url": "jdbc:postgresql://db.example/fleet"}
    ):
        assert Database.from_settings(spark).properties == {"password": "not-a-secret"}


def test_create_and_upsert_are_idempotent_with_task_retries(
    spark, database, tasks_run_twice
):
    table = DatabaseRevenueTable(database, "upserted").create()
    table.upsert(
        make_df(spark, make_revenue_rows((1, 1), (2, 1)), schemas.REVENUE_SCHEMA)
    )
    for _ in range(2):
        load = table.create().upsert(
            make_df(
                spark, make_revenue_rows((2, None), (2**40, 3)), schemas.REVENUE_SCHEMA
            )
        )
        assert (load.days, load.upserted) == ((DAY,), 2)
        assert collect_sorted_rows(table.read()) == make_revenue_rows(
            (1, 1), (2, None), (2**40, 3)
        )


@pytest.mark.parametrize("bad", [(3, 100), (2, 6), (None, 1)])
def test_failed_upsert_rolls_back_and_drops_staging_table(spark, database, bad):
    table = DatabaseRevenueTable(database, f"guarded_{bad[1]}").create()
    with database.transaction() as transaction:
        transaction.execute(f"ALTER TABLE {table.table} ADD CHECK (total_rides < 100)")
    table.upsert(make_df(spark, make_revenue_rows((1, 1)), schemas.REVENUE_SCHEMA))
    with pytest.raises(Py4JJavaError):
        table.upsert(
            make_df(
                spark, make_revenue_rows((1, 5), (2, 5), bad), schemas.REVENUE_SCHEMA
            )
        )
    assert collect_sorted_rows(table.read()) == make_revenue_rows((1, 1))
    with database.transaction() as transaction:
        assert (
            transaction.fetch(
                "SELECT tablename FROM sys.systables WHERE tablename LIKE 'STAGE%'"
            )
            == []
        )


def test_append_is_idempotent_per_batch_and_preserves_duplicate_events(
    spark, database, tasks_run_twice
):
    events = [
        make_ride(),
        make_ride(),
        make_ride("é " * 2000, fare=math.nan),
        make_ride("", fare=math.inf, time=""),
    ]
    table = DatabaseRideTable(database).create()
    for _ in range(2):
        table.create().append(make_rides_df(spark, events), "batch-0")
    assert_same_rows(table.read().drop("event_date"), events)


def test_read_by_day_uses_index(spark, database):
    table = DatabaseRideTable(database, "indexed").create()
    timestamps = [
        f"2024-02-{day:02d}{time_suffix}"
        for day in range(1, 29)
        for time_suffix in ("", " 23:00:00", "T05:00:00", "T99")
    ]
    table.append(
        make_rides_df(
            spark, [make_ride(time=timestamp) for timestamp in [*timestamps, "soon"]]
        ),
        "all",
    )
    assert [table.read(days).count() for days in ([DAY], [None], [])] == [4, 1, 0]
    with database.transaction() as transaction:
        transaction.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
        assert (
            len(
                transaction.fetch(
                    f"SELECT ride_id FROM indexed WHERE {table.slices([DAY])[5]}"
                )
            )
            >= 1
        )
        [(plan,)] = transaction.fetch("VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()")
    assert "using index INDEXED_INDEX" in plan


def test_table_name_must_be_plain_identifier(database):
    with pytest.raises(ValueError, match="must match"):
        DatabaseRevenueTable(database, "totals; --")
