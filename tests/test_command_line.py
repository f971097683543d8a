"""End-to-end tests of CLI commands, chained as an operator would run them. Malformed bodies are synthetic test data."""

import os
import signal
import threading
import time
from datetime import date
from decimal import Decimal

import pytest

from cabledger import schemas
from cabledger.cli import main
from cabledger.sources.archive import Archive
from cabledger.sources.database import SETTINGS_PREFIX, Database, DatabaseRevenueTable
from cabledger.sources.stores import open_ride_table
from cabledger.sources.topics import BATCH_BYTES_SETTING
from tests.support import (
    NOON,
    as_json,
    make_df,
    make_messages_df,
    make_ride,
    collect_sorted_rows,
    settings,
)

DAY = date(2024, 2, 1)


@pytest.fixture
def run(stores):
    return lambda *args: main([*map(str, args), "--root", stores.root])


@pytest.fixture
def requests(spark, tmp_path):
    bodies = [
        as_json(make_ride()),
        as_json(make_ride()),
        as_json(make_ride(fare="2.5", time="2024-02-02T08:00:00")),
        "{",
    ]
    rows = [(request_id, NOON, body) for request_id, body in enumerate(bodies)]
    make_df(spark, rows, schemas.REQUEST_SCHEMA).write.parquet(str(tmp_path / "in"))
    return tmp_path / "in"


@pytest.fixture
def captured(spark, tmp_path):
    make_messages_df(spark, [make_ride(fare=1.0), make_ride(fare="4.0")]).write.parquet(
        str(tmp_path / "captured")
    )
    return f"parquet:{tmp_path}/captured"


def revenue_by_day(stores):
    return [
        amount
        for _, amount in collect_sorted_rows(
            stores.revenue.read().select("calc_date", "total_revenue")
        )
    ]


def test_pipeline_from_ingestion_to_restated_revenue(
    spark, run, stores, requests, captured, tmp_path
):
    topic = f"jsonl:{tmp_path}/topic"
    run("init")
    run("ingest", "--requests", requests, "--name", "first", "--topic", topic)
    run("stream", "rides", "archive", "--topic", topic)
    run("book", "--day", DAY)
    assert revenue_by_day(stores) == [20]
    run("catch-up", "--first", "2024-01-30", "--last", "2024-02-03")
    assert revenue_by_day(stores) == [20, 2.5]
    run("late-rides", "--topic", captured, "--name", "outage-1")
    assert revenue_by_day(stores) == [21, 2.5]
    make_df(
        spark, [(7, 1, 1, Decimal(3), DAY)], schemas.REVENUE_UPDATE_SCHEMA
    ).write.parquet(str(tmp_path / "updates"))
    run("restate", "--updates", tmp_path / "updates")
    for store in "revenue", "rides":
        run("compact", store, "--first", DAY, "--last", DAY)
    assert revenue_by_day(stores) == [3, 2.5]
    run("backfill", "--first", DAY, "--last", "2024-02-02")
    assert revenue_by_day(stores) == [21, 2.5]
    run("save-dropped", "--topic", captured, "--name", "quoted")
    assert [
        table.read().count()
        for table in (stores.archive, stores.rejected, stores.dropped)
    ] == [3, 1, 1]
    for _ in range(2):
        run("resend", "--topic", topic, "--name", "quoted")
    run("stream", "rides", "--topic", topic)
    run("book", "--day", DAY)
    assert revenue_by_day(stores) == [25, 2.5]


def test_maintenance_commands_copy_stores_populated_by_chain(
    spark, run, stores, requests, tmp_path, capsys
):
    for _ in range(2):
        run("chain", "--requests", requests, "--name", "first")
        assert revenue_by_day(stores) == [20, 2.5]
    run("sort-rides", "--into", tmp_path / "sorted")
    run("dedupe-rides", "--into", tmp_path / "deduped")
    run("replay", "--path", f"rides={tmp_path}/replayed")
    run("republish", "--topic", f"jsonl:{tmp_path}/again")
    run(
        "repair",
        "--path",
        f"rides={tmp_path}/repaired",
        "--objects",
        f"jsonl:{tmp_path}/again",
    )
    assert capsys.readouterr().out.split() == ["2024-02-01", "2024-02-02"]
    expected_counts = {"sorted": 3, "deduped": 2, "replayed": 3, "repaired": 2}
    assert {
        name: open_ride_table(spark, str(tmp_path / name)).read().count()
        for name in expected_counts
    } == expected_counts
    main(
        [
            "merge-archive",
            "--objects",
            f"jsonl:{stores.path('archive')}",
            "--into",
            str(tmp_path / "merged"),
        ]
    )
    assert Archive(spark, str(tmp_path / "merged")).read().count() == 3


def test_repair_does_not_restore_erased_client(spark, run, stores, tmp_path, capsys):
    messages = [
        make_ride(client=7),
        make_ride(client=70),
        make_ride(client=7, time="2024-02-02"),
        '{"client_id": "7", "cut off',
    ]
    make_messages_df(spark, messages).write.parquet(str(tmp_path / "topic"))
    with settings(spark, {BATCH_BYTES_SETTING: "0"}):
        run(
            "stream",
            "rides",
            "archive",
            "--topic",
            f"parquet:{tmp_path}/topic",
            "--batch-bytes",
            1,
        )
    assert len(stores.rides.loads()) > 1
    for _ in range(2):
        run("erase", 7)
        assert (
            capsys.readouterr().out.split()
            == [*stores.rides.superseded(), *stores.archive.superseded()]
            != []
        )
        assert collect_sorted_rows(stores.archive.read().select("line")) == [
            (as_json(make_ride(client=70)),)
        ]
    run("repair")
    assert (
        collect_sorted_rows(stores.rides.read().select("client_id")),
        stores.rides.days(),
    ) == ([(70,)], [DAY])


def test_rides_and_revenue_can_be_stored_in_database(spark, run, stores, captured):
    with pytest.raises(ValueError, match="database.url"):
        run("init", "--revenue-in-database")
    database = Database.embedded(spark)
    with settings(spark, {f"{SETTINGS_PREFIX}.url": database.url}):
        run("stream", "rides", "--topic", captured, "--rides-in-database")
        run(
            "book",
            "--day",
            DAY,
            "--rides-in-database",
            "--revenue-in-database",
            "payouts",
        )
        run("export", "--first", DAY, "--last", DAY)
    assert stores.rides.read().count() == 1
    assert collect_sorted_rows(DatabaseRevenueTable(database, "payouts").read()) == [
        (1, 1, Decimal(1), DAY)
    ]


def test_sigint_stops_streaming_query_gracefully(spark, run, stores, captured):
    rides_table = stores.rides
    deadline = time.monotonic() + 120

    def interrupt_after_first_load():
        while not rides_table.loads() and time.monotonic() < deadline:
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGINT)

    threading.Thread(target=interrupt_after_first_load, daemon=True).start()
    assert run("stream", "rides", "--topic", captured, "--every", "1 second") == 0
    assert not spark.streams.active
    run("stream", "rides", "--topic", captured)
    assert rides_table.read().count() == 1


@pytest.mark.parametrize(
    "words",
    [["book"], ["book", "--day", "today"], ["stream", "rides", "--topic", "somewhere"]],
)
def test_invalid_arguments_exit_with_error(run, words):
    with pytest.raises(SystemExit, match="2"):
        run(*words)
