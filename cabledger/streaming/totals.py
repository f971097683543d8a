"""Streaming aggregations per driver. No watermark is used, so late rides are always counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import epoch_to_timestamp
from cabledger.operators.parsing import parse_valid_rides
from cabledger.operators.rides import rounded_driver_day_totals
from cabledger.schemas import POSITION_FIELDS, REVENUE_FIELDS
from cabledger.sources import dataset
from cabledger.sources.stores import Stores, open_revenue_table
from cabledger.sources.tables import KeyedTable
from cabledger.streaming.event_time import filter_rides_within_tolerance
from cabledger.streaming.runner import start_aggregate, wait


def open_driver_state_table(stores: Stores) -> KeyedTable:
    schema = "driver_id bigint, ride_id string, status string, status_time timestamp_ntz, events bigint"
    return KeyedTable(
        stores.spark, stores.path("driver_state"), schema, ["driver_id"]
    ).create()


def open_live_revenue_table(stores: Stores) -> KeyedTable:
    """Open the live revenue table, separate from booked revenue because it covers only what its query has read."""
    return open_revenue_table(stores.spark, stores.path("live_revenue")).create()


def track_revenue(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily totals changed by each batch.

    The state holds one count and one 64-bit sum per driver and day, so rounding applies to full daily totals.
    """
    totals_df = rounded_driver_day_totals(parse_valid_rides(messages))
    return start_aggregate(
        totals_df,
        open_live_revenue_table(stores),
        stores.progress("live_revenue"),
        every,
    )


def track_driver_state(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> StreamingQuery:
    """Upsert each driver's latest ride by event time, breaking ties by highest partition, then highest offset."""
    latest_event = F.max(struct("second", *POSITION_FIELDS, "ride_id", "status")).alias(
        "latest"
    )
    state_df = (
        filter_rides_within_tolerance(messages)
        .groupBy("driver_id")
        .agg(latest_event, count("*").alias("events"))
    )
    flattened_df = state_df.select("driver_id", "latest.*", "events").withColumn(
        "status_time", epoch_to_timestamp(col("second"))
    )
    return start_aggregate(
        flattened_df,
        open_driver_state_table(stores),
        stores.progress("driver_state"),
        every,
    )


def stream_driver_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return daily revenue per driver."""
    stores = Stores.fresh(spark, "live-revenue")
    wait(track_revenue(dataset.topic(data_dir).stream(spark), stores))
    return open_live_revenue_table(stores).read().select(*REVENUE_FIELDS)


def stream_driver_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each driver's latest ride and status."""
    stores = Stores.fresh(spark, "driver-state")
    wait(track_driver_state(dataset.topic(data_dir).stream(spark), stores))
    return open_driver_state_table(stores).read()
