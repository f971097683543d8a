"""Tests that writes to the Parquet tables and the archive are atomic and idempotent."""

import re
import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, md5

from cabledger import schemas
from cabledger.plans.setup import set_up_stores
from cabledger.sources.archive import Archive
from cabledger.sources.folders import Folder
from cabledger.sources.stores import Stores, open_revenue_table, open_ride_table
from tests.support import (
    make_df,
    make_ride,
    make_rides_df,
    collect_sorted_rows,
    settings,
)

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def make_revenue_df(spark, *rows):
    return make_df(
        spark,
        [(driver, count, Decimal(1), day) for driver, count, day in rows],
        schemas.REVENUE_SCHEMA,
    )


def booked(stores, days=None):
    return collect_sorted_rows(
        stores.revenue.read(days).select("driver_id", "total_rides", "calc_date")
    )


def test_setup_creates_empty_tables_with_expected_schema(stores):
    set_up_stores(stores)
    assert (
        collect_sorted_rows(stores.rides.read())
        == collect_sorted_rows(stores.revenue.read())
        == []
    )
    assert dict(stores.rides.read().dtypes)["fare_amount"] == "float"
    assert dict(stores.revenue.read().dtypes)["total_revenue"] == "decimal(18,2)"


def test_setup_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "revenue").mkdir()
    (tmp_path / "revenue" / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="not a table"):
        set_up_stores(Stores(spark, str(tmp_path)))
    assert (tmp_path / "revenue" / "notes.txt").read_text() == "keep"


def test_create_raises_on_schema_mismatch(spark, stores):
    set_up_stores(stores)
    with pytest.raises(ValueError, match="other columns"):
        open_ride_table(spark, stores.path("revenue")).create()


def test_read_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_ride_table(spark, str(tmp_path / "nowhere")).read()


def test_named_append_is_idempotent_and_preserves_duplicate_rows(spark, stores):
    rides_df = make_rides_df(
        spark, [make_ride(), make_ride(), make_ride(time="garbage")]
    )
    assert set(stores.rides.append(rides_df, "first").days) == {date(2024, 2, 1), None}
    assert stores.rides.append(rides_df, "first").id is None
    stores.rides.append(rides_df, "second")
    assert (
        stores.rides.read().count()
        == spark.read.parquet(stores.path("rides")).count()
        == 6
    )
    assert stores.rides.read([None]).count() == 2


def test_empty_append_writes_no_data_and_records_no_load(spark, stores):
    stores.rides.append(make_rides_df(spark, []), "empty")
    assert {path.name for path in Path(stores.path("rides")).rglob("[!.]*")} == {
        "_names",
        "_schema",
    }
    assert not stores.rides.holds("empty")


def test_uncommitted_write_is_not_visible_and_can_be_retried(
    spark, stores, monkeypatch
):
    stores.revenue.upsert(make_revenue_df(spark, (1, 1, MONDAY), (1, 1, TUESDAY)))
    updates_df = make_revenue_df(spark, (1, 2, MONDAY), (1, 2, TUESDAY))
    original_write_text = Folder.write_text

    def fail_on_commit_marker(file, text):
        if file.path.endswith("/_done"):
            raise OSError("disk failure")
        original_write_text(file, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk failure"):
        patch.setattr(Folder, "write_text", fail_on_commit_marker)
        stores.revenue.upsert(updates_df, "retried")
    assert booked(stores) == [(1, 1, MONDAY), (1, 1, TUESDAY)]
    stores.revenue.upsert(updates_df, "retried")
    assert booked(stores) == [(1, 2, MONDAY), (1, 2, TUESDAY)]


def test_retry_after_post_commit_failure_does_not_duplicate_rows(
    spark, stores, monkeypatch
):
    def raise_disk_error(*_):
        raise OSError("disk failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk failure"):
        patch.setattr(Folder, "move_to", raise_disk_error)
        stores.rides.append(make_rides_df(spark, [make_ride()]), "once")
    stores.rides.append(make_rides_df(spark, [make_ride()]), "once")
    assert stores.rides.read().count() == 1


def test_file_operation_count_stays_bounded_with_many_loads_and_partitions(
    spark, stores, monkeypatch
):
    call_counts, table = Counter(), stores.rides

    def wrap_with_counter(method_name):
        original_method = getattr(Folder, method_name)
        return lambda *args: call_counts.update([method_name]) or original_method(*args)

    def count_file_operations(load_name, events):
        call_counts.clear()
        table.append(make_rides_df(spark, events), load_name)
        table.read(date.fromisoformat(event[-1]) for event in events)
        return call_counts.copy()

    for method_name in "exists", "find", "move_to", "read_text", "write_text":
        monkeypatch.setattr(Folder, method_name, wrap_with_counter(method_name))
    baseline_counts = count_file_operations("first", [make_ride(time=str(MONDAY))])
    for load_number in range(2, 4001):
        Path(stores.path("rides"), "_numbers", str(load_number)).touch()
    large_table_counts = count_file_operations(
        "later", [make_ride(time=str(MONDAY + timedelta(days=n))) for n in range(100)]
    )
    assert table.find_load("later").number == 4001
    assert large_table_counts - baseline_counts <= Counter(exists=24)


def test_concurrent_appends_all_commit(spark, stores):
    table = stores.rides
    batches = [make_rides_df(spark, [make_ride(f"r{n}")] * 10) for n in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(table.append, batches))
    assert collect_sorted_rows(table.read().groupBy("ride_id").count()) == [
        (f"r{n}", 10) for n in range(4)
    ]


def test_upsert_updates_and_inserts_without_deleting(spark, stores):
    stores.revenue.upsert(
        make_revenue_df(spark, (1, 1, MONDAY), (2, 1, MONDAY), (2, 1, TUESDAY))
    )
    snapshot_df = stores.revenue.read()
    assert (
        stores.revenue.upsert(
            make_revenue_df(spark, (2, None, MONDAY), (3, 7, MONDAY))
        ).upserted
        == 2
    )
    assert booked(stores) == [
        (1, 1, MONDAY),
        (2, None, MONDAY),
        (2, 1, TUESDAY),
        (3, 7, MONDAY),
    ]
    assert booked(stores, [TUESDAY]) == [(2, 1, TUESDAY)]
    assert snapshot_df.count() == 3


@pytest.mark.parametrize("bad", [(None, 1, MONDAY), (3, 1, None), (2, 5, MONDAY)])
def test_upsert_rejects_entire_batch_on_null_or_duplicate_keys(spark, stores, bad):
    stores.revenue.upsert(make_revenue_df(spark, (1, 1, MONDAY)))
    with pytest.raises(ValueError, match="keys of"):
        stores.revenue.upsert(
            make_revenue_df(spark, (1, 5, MONDAY), (2, 5, MONDAY), bad)
        )
    assert booked(stores) == [(1, 1, MONDAY)]


def test_compaction_preserves_rows_and_reports_superseded_folders(spark, stores):
    stores.revenue.upsert(
        make_revenue_df(spark, (1, 1, MONDAY), (2, 1, MONDAY), (1, 1, TUESDAY))
    )
    for ride_count, superseded_count in (2, 2), (3, 4):
        stores.revenue.upsert(make_revenue_df(spark, (2, ride_count, MONDAY)))
        assert stores.revenue.compact().days == (MONDAY,)
        assert booked(stores) == [
            (1, 1, MONDAY),
            (1, 1, TUESDAY),
            (2, ride_count, MONDAY),
        ]
        assert len(stores.revenue.superseded()) == superseded_count
    files = stores.revenue.read().inputFiles()
    assert not any(
        folder in file for folder in stores.revenue.superseded() for file in files
    )
    assert stores.revenue.compact().id is None


def test_compaction_preserves_concurrent_append(spark, stores, monkeypatch):
    for load_name in "first", "second":
        stores.rides.append(
            make_rides_df(spark, [make_ride(), make_ride(time="2024-01-15")]), load_name
        )
    original_save = stores.rides._save

    def save_with_concurrent_append(writer, path):
        open_ride_table(spark, stores.path("rides")).append(
            make_rides_df(spark, [make_ride("meanwhile", time="2024-01-15")])
        )
        original_save(writer, path)

    monkeypatch.setattr(stores.rides, "_save", save_with_concurrent_append)
    assert stores.rides.compact([MONDAY]).days == (MONDAY,)
    assert collect_sorted_rows(stores.rides.read([MONDAY]).select("ride_id")) == [
        ("meanwhile",),
        ("r",),
        ("r",),
    ]
    assert stores.rides.append(make_rides_df(spark, [make_ride()]), "second").id is None
    assert (stores.rides.read().count(), len(stores.rides.superseded())) == (5, 2)


def test_compaction_preserves_concurrent_upsert(spark, stores, monkeypatch):
    for ride_count in 1, 2:
        stores.revenue.upsert(make_revenue_df(spark, (1, ride_count, MONDAY)))
    original_save = stores.revenue._save

    def save_with_concurrent_upsert(writer, path):
        open_revenue_table(spark, stores.path("revenue")).upsert(
            make_revenue_df(spark, (1, 3, MONDAY)), "a"
        )
        original_save(writer, path)

    monkeypatch.setattr(stores.revenue, "_save", save_with_concurrent_upsert)
    stores.revenue.compact()
    assert booked(stores) == [(1, 3, MONDAY)]


def test_removing_superseded_folders_preserves_rows_and_load_names(
    spark, stores, tmp_path
):
    for load_name in "first", "second", "third":
        stores.rides.append(make_rides_df(spark, [make_ride(load_name)]), load_name)
        stores.rides.compact()
    superseded = set(stores.rides.superseded())
    shutil.copytree(
        stores.path("rides"),
        tmp_path / "kept",
        ignore=lambda parent, names: [
            n for n in names if f"{parent}/{n}" in superseded
        ],
    )
    vacuumed_table = open_ride_table(spark, str(tmp_path / "kept"))
    assert (vacuumed_table.read().count(), vacuumed_table.holds("first")) == (3, True)
    assert spark.read.parquet(str(tmp_path / "kept")).count() == 3


def test_large_partition_is_split_into_files_sorted_by_timestamp(spark, stores):
    timestamp_col = concat(lit("2024-01-15T"), md5(col("id").cast("string")))
    columns = dict(zip(schemas.RIDE_FIELDS, map(lit, make_ride())))
    columns |= {"event_timestamp": timestamp_col, "event_date": lit(MONDAY)}
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        stores.rides.append(spark.range(40_000, numPartitions=8).withColumns(columns))
    paths = Path(stores.path("rides")).rglob("*.parquet")
    timestamps_per_file = [
        pq.read_table(path)["event_timestamp"].to_pylist() for path in paths
    ]
    assert len(timestamps_per_file) > 2
    assert all(timestamps == sorted(timestamps) for timestamps in timestamps_per_file)


def test_table_path_supports_spaces_and_commas(spark, tmp_path):
    stores = Stores(spark, str(tmp_path / "fleet 1, north"))
    stores.rides.append(
        make_rides_df(spark, [make_ride(), make_ride(time="2024-01-15")])
    )
    assert stores.rides.read().count() == 2


@pytest.mark.parametrize(
    ("lines_per_file", "sizes"), [(1, [1] * 120), (50, [20, 50, 50]), (10_000, [120])]
)
def test_archive_limits_lines_per_file_and_preserves_content(
    spark, tmp_path, lines_per_file, sizes
):
    lines = [
        ("\ufeffmarked", MONDAY),
        (" carriage\rreturn ", MONDAY),
        *((f"line {n}", MONDAY) for n in range(118)),
    ]
    archive = Archive(spark, str(tmp_path), lines_per_file).create()
    archive.append(make_df(spark, lines, "line string, archive_date date"))
    assert (
        sorted(
            len(re.findall(b"[^\n]\n", path.read_bytes()))
            for path in tmp_path.rglob("part-*")
        )
        == sizes
    )
    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(lines)


@pytest.mark.parametrize("lines_per_file", [1, 50, 1001])
def test_archive_preserves_byte_order_mark_at_start_of_file(
    spark, tmp_path, lines_per_file
):
    lines = [
        ("\N{BOM}first", MONDAY),
        ("\N{BOM}", MONDAY),
        ("\N{BOM}\N{BOM}twice", TUESDAY),
    ]
    Archive(spark, str(tmp_path), lines_per_file).create().append(
        make_df(spark, lines, "line string, archive_date date")
    )
    assert collect_sorted_rows(
        Archive(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(lines)
