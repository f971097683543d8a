"""Tests that operators which split large groups return the same results as their naive equivalents."""

import random
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from cabledger import expected
from cabledger.operators.components import connected_components
from cabledger.operators.rides import find_missing_rides, filter_by_dates
from cabledger.operators.skew import SLICE_ROWS_SETTING, HotKeys
from cabledger.reports import activity, offsets
from cabledger.sources import dataset
from tests.support import (
    LARGE_SCALE_CONF,
    NOON,
    assert_same_rows,
    make_df,
    get_query_plan,
    make_ride,
    make_rides_df,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_duplicates_across_partitions(
    spark, how
):
    skewed_key = (
        when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, -1).otherwise(col("id"))
    )
    skewed_df = spark.range(9000, numPartitions=30).select(skewed_key.alias("key"))
    lookup_df = spark.range(100).select(
        col("id").alias("key"), (col("id") + 5).alias("found")
    )
    with settings(
        spark,
        LARGE_SCALE_CONF
        | {SLICE_ROWS_SETTING: "100", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = HotKeys.count(skewed_df, ["key"]).join(skewed_df, lookup_df, how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_ids = {
            partition_id
            for key, partition_id in collect_sorted_rows(
                joined_df.select("key", spark_partition_id())
            )
            if key == 0
        }
    assert len(partition_ids) >= 4


@pytest.mark.parametrize("block_bits", [0, 3])
def test_offset_reports_do_not_depend_on_block_size(spark, awkward_dir, block_bits):
    messages_df = dataset.messages(spark, awkward_dir)
    for name, report in ("topic_offset_gaps", offsets.offset_gaps), (
        "archive_batch_manifest",
        offsets.batch_manifest,
    ):
        assert_same_rows(
            report(messages_df, block_bits=block_bits),
            run_sql(awkward_dir, expected.sql(name)),
        )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_nodes = random.Random(5).sample(range(-20, 20), 40)
    star_edges = [(150, leaf) for leaf in range(100, 200)]
    cycle_edges = [(300, 301), (301, 302), (302, 300)]
    edges_df = make_df(
        spark,
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *cycle_edges, (400, 400)],
        "one bigint, other bigint",
    )
    expected_rows = [
        (node, root)
        for root, end in ((-20, 20), (100, 200), (300, 303))
        for node in range(root + 1, end)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected_rows


def test_trip_overlaps_match_brute_force_comparison(spark):
    rng = random.Random(6)
    trips = [
        (start, start + rng.randrange(1, 7)) for start in rng.choices(range(72), k=150)
    ]
    events = [
        make_ride(f"r{n}", status=status, time=NOON + timedelta(hours=hour))
        for n, trip in enumerate(trips)
        for status, hour in zip(("en_route", "completed"), trip)
    ]
    overlap_count = sum(
        left[0] < right[1] and right[0] < left[1]
        for left, right in combinations(trips, 2)
    )
    peak_concurrency = max(
        sum(start <= hour < end for start, end in trips) for hour in range(80)
    )
    assert collect_sorted_rows(
        activity.count_trip_overlaps(make_rides_df(spark, events * 2))
    ) == [(1, 150, overlap_count, peak_concurrency)]


@pytest.mark.parametrize(("limit", "broadcasts"), [(3, True), (2, False)])
def test_fingerprints_are_broadcast_only_within_limit(spark, limit, broadcasts):
    stored_df = make_rides_df(spark, [make_ride(), make_ride(), make_ride(time="")])
    candidates_df = make_rides_df(
        spark, [make_ride(), make_ride(driver=9), make_ride(time="")]
    )
    with settings(spark, LARGE_SCALE_CONF):
        missing_df = find_missing_rides(
            candidates_df, lambda days: filter_by_dates(stored_df, days), limit
        )
        assert ("BroadcastExchange" in get_query_plan(missing_df)) == broadcasts
        assert collect_sorted_rows(missing_df.drop("event_date")) == [
            make_ride(driver=9)
        ]
