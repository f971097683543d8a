"""Rewrite, rebuild and repair the ride table and the raw archive. These jobs never modify their source."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    size,
    spark_partition_id,
    when,
)

from cabledger.operators.lines import split_body_lines, explode_object_lines
from cabledger.operators.parsing import (
    is_valid_ride,
    filter_valid_rides,
    filter_invalid_rides,
    parse_lines,
)
from cabledger.operators.rides import (
    find_missing_rides,
    completed,
    filter_valid_dates,
    collect_event_dates,
)
from cabledger.plans.setup import import_rides
from cabledger.schemas import RIDE_FIELDS
from cabledger.session import cached, materialize, materialized
from cabledger.sources import dataset
from cabledger.sources.archive import Archive
from cabledger.sources.stores import Stores
from cabledger.sources.tables import AppendTable, Load

log = logging.getLogger(__name__)


def rewrite_in_time_order(rides: DataFrame, target: AppendTable) -> Load:
    """Write rides range-partitioned by date and timestamp, so that time filters can skip most files."""
    # Salt the last range key so that a heavily skewed timestamp can span multiple files.
    salted = rides.withColumn("_spread", F.hash(spark_partition_id(), "ride_id"))
    partitioned = salted.repartitionByRange("event_date", "event_timestamp", "_spread")
    return target.append(partitioned, "rewrite", rebalance=False)


def rewrite_deduplicated(rides: DataFrame, target: AppendTable) -> Load:
    """Write deduplicated ride events, with each event's occurrence count in ``copies``."""
    return target.append(
        rides.groupBy(*RIDE_FIELDS, "event_date").agg(count("*").alias("copies")),
        "dedupe",
    )


def replay(lines: DataFrame, stores: Stores, load_name: str = "replay") -> None:
    """Store valid rides from archived lines and quarantine invalid lines. Idempotent per ``load_name``."""
    invalid_payload = when(~is_valid_ride(), col("line").cast("binary"))
    with cached(
        parse_lines(lines).withColumn("value", invalid_payload).drop("line")
    ) as parsed:
        stores.rides.append(filter_valid_rides(parsed), load_name)
        stores.quarantine.append(filter_invalid_rides(parsed), load_name)


def repair(lines: DataFrame, rides: AppendTable) -> tuple[Load, list[date]]:
    """Backfill distinct archived rides missing from the table; return the load and the days to rebook."""
    with materialized(
        filter_valid_rides(parse_lines(lines))
        .select(*RIDE_FIELDS, "event_date")
        .distinct()
    ) as archived:
        load = rides.append(find_missing_rides(archived, rides.read))
    stale_days = sorted(
        collect_event_dates(filter_valid_dates(completed(rides.read_load(load))))
    )
    if stale_days:
        log.warning(
            "restored completed rides; book these days again: %s",
            ", ".join(map(str, stale_days)),
        )
    return load, stale_days


def compact(
    objects: DataFrame, target: Archive, load_name: str = "merged"
) -> DataFrame:
    """Compact small archive objects into large files partitioned by write date and return a daily summary.

    Raises ``RuntimeError`` if a day's output line count differs from its source line count.
    """
    objects = objects.withColumn("archive_date", col("written_at").cast("date"))
    target.append(explode_object_lines(objects), load_name)
    source_stats = objects.groupBy("archive_date").agg(
        count("*").alias("objects"),
        F.sum(size(split_body_lines())).alias("source_lines"),
    )
    line_counts = (
        target.read_load(target.find_load(load_name))
        .groupBy("archive_date", "line")
        .count()
    )
    target_stats = line_counts.groupBy("archive_date").agg(
        F.sum("count").alias("lines"),
        count("*").alias("distinct_lines"),
        F.sum(col("count") * octet_length("line")).alias("line_bytes"),
    )
    summary = materialize(
        source_stats.join(target_stats, "archive_date", "left").fillna(0)
    )
    if mismatch := summary.where(col("lines") != col("source_lines")).first():
        raise RuntimeError(
            f"{mismatch.archive_date} has {mismatch.lines} merged lines instead of {mismatch.source_lines}"
        )
    return summary.drop("source_lines")


def time_ordered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ride table clustered by time; return each day's row count and first and last timestamp."""
    target = Stores.fresh(spark, "layout").rides
    rewrite_in_time_order(dataset.rides(spark, data_dir), target)
    return (
        target.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("rides"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
        )
    )


def dedupe_stored_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ride table without exact duplicates and return the written rows."""
    target = Stores.fresh(spark, "dedupe").rides
    rewrite_deduplicated(dataset.rides(spark, data_dir), target)
    return target.read().select(*RIDE_FIELDS, "copies")


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a ride table from the raw archive; return each ride with its source object and line number."""
    stores = Stores.fresh(spark, "replay")
    replay(explode_object_lines(dataset.archive_objects(spark, data_dir)), stores)
    return stores.rides.read().select(
        "object_name", "line_no", *RIDE_FIELDS, "event_date"
    )


def repair_rides_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the ride table from the archive and return the restored rides."""
    stores = Stores.fresh(spark, "repair")
    import_rides(stores, data_dir)
    load, _ = repair(
        explode_object_lines(dataset.archive_objects(spark, data_dir)), stores.rides
    )
    return stores.rides.read_load(load).select(*RIDE_FIELDS)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into large daily files and return object, line and byte counts per day."""
    return compact(
        dataset.archive_objects(spark, data_dir), Stores.fresh(spark, "compact").archive
    )
