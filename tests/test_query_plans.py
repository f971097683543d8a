"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest

from cabledger.catalog import QUERIES
from cabledger.operators.rides import (
    find_missing_rides,
    rounded_driver_day_totals,
    filter_by_dates,
)
from cabledger.operators.skew import HotKeys
from tests.support import (
    LARGE_SCALE_CONF,
    get_query_plan,
    make_ride,
    make_rides_df,
    settings,
)


def test_date_filter_prunes_ride_partitions(spark, stores):
    day = date(2024, 2, 1)
    stores.rides.append(
        make_rides_df(spark, [make_ride(), make_ride(time="2024-02-02")])
    )
    assert re.search(
        r"PartitionFilters: .*= 2024-02-01",
        get_query_plan(
            rounded_driver_day_totals(filter_by_dates(stores.rides.read(), [day]))
        ),
    )
    assert len(stores.rides.read([day]).inputFiles()) == 1


def test_days_upserted_once_are_read_without_shuffle(spark, stores):
    stores.revenue.upsert(
        rounded_driver_day_totals(make_rides_df(spark, [make_ride()]))
    )
    stores.revenue.upsert(
        rounded_driver_day_totals(make_rides_df(spark, [make_ride(time="2024-02-02")]))
    )
    assert "Exchange" not in get_query_plan(stores.revenue.read())


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    unfiltered_plan = get_query_plan(QUERIES["parse_ride_messages"](spark, sample_dir))
    filtered_plan = get_query_plan(QUERIES["late_arrival_report"](spark, sample_dir))
    assert filtered_plan.count("from_json(") == unfiltered_plan.count("from_json(") == 1
    assert "Python" not in filtered_plan


@pytest.mark.parametrize("name", ["top_drivers_daily", "ride_audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize("name", ["daily_fare_percentiles", "ride_audit_sample"])
def test_reports_with_two_branches_scan_rides_once(spark, sample_dir, name):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                re.findall(
                    r"\) Scan parquet", get_query_plan(QUERIES[name](spark, sample_dir))
                )
            )
            == 1
        )


def test_join_does_not_reshuffle_prepartitioned_rows(spark):
    rides_df = make_rides_df(
        spark, [make_ride(f"r{n}", driver=n % 2) for n in range(20)]
    )
    with settings(spark, LARGE_SCALE_CONF):
        hot_keys = HotKeys.count(rides_df, ["driver_id"])
        with hot_keys.laid_out(rides_df, 2) as partitioned_df:
            joined_df = hot_keys.join_scattered(
                partitioned_df, spark.range(2).toDF("driver_id")
            )
            shuffle_inputs = re.findall(
                r"\) Exchange\nInput(.*)\nArguments.*ENSURE_REQUIREMENTS",
                get_query_plan(joined_df),
            )
            assert joined_df.count() == 20
    assert len(shuffle_inputs) == 1 and "ride_id" not in shuffle_inputs[0]


def test_candidate_hour_range_is_pushed_down_to_stored_rides_scan(spark, stores):
    stores.rides.append(
        make_rides_df(spark, [make_ride(), make_ride(time="2024-02-01T19:00:00")])
    )
    plan = get_query_plan(
        find_missing_rides(make_rides_df(spark, [make_ride("new")]), stores.rides.read)
    )
    assert re.search(
        r"PushedFilters.*\(event_timestamp,2024-02-01T12\).*\(event_timestamp,2024-02-01T13\)",
        plan,
    )
