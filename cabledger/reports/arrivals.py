"""Reports on message arrival delays and topic outages, based on broker timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lag,
    length,
    lit,
    min_by,
    when,
)

from cabledger.functions.clock import HOUR, period_start, to_epoch_seconds
from cabledger.functions.fares import finite_fare_sum
from cabledger.operators.parsing import parse_valid_rides
from cabledger.operators.rides import completed, filter_valid_timestamps
from cabledger.sources import dataset


def compute_delay_profile(messages: DataFrame) -> DataFrame:
    """Build a histogram of completed rides by broker arrival delay, with the cumulative share per bucket.

    ``within_seconds`` is the delay rounded up to a power of two, or 0 if the event time is not before the arrival
    time, so the cumulative window covers only a few dozen rows.
    """
    delay = to_epoch_seconds(col("broker_time")) - col("second")
    next_power = F.pow(2, length(F.bin(delay - 1))).cast("bigint")
    delay_bucket = (
        when(delay <= 1, greatest(delay, lit(0)))
        .otherwise(next_power)
        .alias("within_seconds")
    )
    histogram = (
        filter_valid_timestamps(completed(parse_valid_rides(messages)))
        .groupBy(delay_bucket)
        .agg(count("*").alias("rides"), finite_fare_sum().alias("revenue"))
    )
    cumulative_rides = F.sum("rides").over(Window.orderBy("within_seconds"))
    return histogram.withColumn(
        "share_arrived", cumulative_rides / F.sum("rides").over(Window.partitionBy())
    )


def detect_outages(messages: DataFrame, longest_pause: int = HOUR) -> DataFrame:
    """Find gaps of over ``longest_pause`` seconds with no messages on any partition, and the burst after each.

    ``backlog`` counts the messages in the clock second that ended the gap. No outage fits inside a time bucket
    of ``longest_pause`` seconds, so only one row per bucket needs to be sorted.
    """
    per_second = messages.groupBy(
        to_epoch_seconds(col("broker_time")).alias("second")
    ).agg(
        F.min("broker_time").alias("first"),
        F.max("broker_time").alias("last"),
        count("*").alias("messages"),
    )
    buckets = per_second.groupBy(period_start(col("second"), longest_pause)).agg(
        F.min("first").alias("resumed_at"),
        F.max("last").alias("last"),
        min_by("messages", "second").alias("backlog"),
    )
    gaps = buckets.withColumn(
        "silent_since", lag("last").over(Window.orderBy("resumed_at"))
    )
    is_outage = col("resumed_at") - col("silent_since") > expr(
        f"INTERVAL {longest_pause:d} SECONDS"
    )
    return gaps.where(is_outage).select("silent_since", "resumed_at", "backlog")


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival delay distribution of completed rides, to help choose the daily booking cutoff."""
    return compute_delay_profile(dataset.messages(spark, data_dir))


def topic_outages(
    spark: SparkSession, data_dir: str, longest_pause: int = HOUR
) -> DataFrame:
    """Return topic-wide gaps in traffic, which indicate a broker or producer outage."""
    return detect_outages(dataset.messages(spark, data_dir), longest_pause)
