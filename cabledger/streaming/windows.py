"""Streaming aggregations over time windows.

Counts and sums are additive, so each batch appends partial aggregates for its windows, which are merged on read
and during compaction. This needs neither a watermark nor a state store, and late events are always counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import (
    HOUR,
    MINUTE,
    period_start,
    epoch_to_date,
    to_epoch_seconds,
    epoch_to_timestamp,
)
from cabledger.functions.fares import is_finite, is_paid
from cabledger.operators.parsing import is_valid_ride, parse_messages
from cabledger.sources import dataset
from cabledger.sources.stores import Stores
from cabledger.sources.tables import MergedTable
from cabledger.streaming.event_time import (
    filter_rides_outside_tolerance,
    filter_rides_within_tolerance,
)
from cabledger.streaming.runner import append_and_compact, start, wait

QUARTER_HOUR = 15 * MINUTE


def open_status_windows_table(stores: Stores) -> MergedTable:
    return _open_window_table(
        stores,
        "status_windows",
        ["status string"],
        ["events bigint", "fare_sum double"],
    )


def open_sliding_revenue_table(stores: Stores) -> MergedTable:
    return _open_window_table(
        stores,
        "sliding_revenue",
        ["driver_id bigint"],
        ["rides bigint", "revenue double"],
    )


def open_drop_counts_table(stores: Stores) -> MergedTable:
    return _open_window_table(
        stores, "drop_rates", [], ["messages bigint", "dropped bigint"]
    )


def track_statuses(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> StreamingQuery:
    """Count events and sum fares by status in five-minute tumbling windows."""
    events_df = _with_window_columns(
        filter_rides_within_tolerance(messages), period_start(col("second"), 5 * MINUTE)
    )
    fare = when(is_finite(), col("fare_amount").cast("double")).otherwise(0.0)
    measures_df = events_df.withColumns({"events": lit(1), "fare_sum": fare})
    return _start_window_aggregation(
        measures_df,
        open_status_windows_table(stores),
        stores.progress("status_windows"),
        every,
    )


def set_aside_mistimed(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> StreamingQuery:
    """Quarantine otherwise valid rides that are excluded from windows because their event time is unreliable."""
    return start(
        filter_rides_outside_tolerance(messages),
        stores.progress("mistimed"),
        stores.mistimed.append,
        every,
    )


def track_sliding_revenue(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> StreamingQuery:
    """Aggregate each driver's paid rides over one-hour windows that slide every 15 minutes."""
    latest_start = period_start(col("second"), QUARTER_HOUR)
    window_starts = explode(
        sequence(latest_start - HOUR + QUARTER_HOUR, latest_start, lit(QUARTER_HOUR))
    )
    rides_df = _with_window_columns(
        filter_rides_within_tolerance(messages)
        .where(is_paid())
        .withColumn("start", window_starts),
        col("start"),
    )
    measures_df = rides_df.withColumns({"rides": lit(1), "revenue": col("fare_amount")})
    return _start_window_aggregation(
        measures_df,
        open_sliding_revenue_table(stores),
        stores.progress("sliding_revenue"),
        every,
    )


def watch_drop_rate(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> StreamingQuery:
    """Count total and dropped messages per 15-minute window of broker time, for `read_drop_rates`."""
    parsed_df = _with_window_columns(
        parse_messages(messages),
        period_start(to_epoch_seconds(col("broker_time")), QUARTER_HOUR),
    )
    measures_df = parsed_df.withColumns(
        {"messages": lit(1), "dropped": (~is_valid_ride()).cast("int")}
    )
    return _start_window_aggregation(
        measures_df,
        open_drop_counts_table(stores),
        stores.progress("drop_rates"),
        every,
    )


def read_drop_rates(stores: Stores, limit: float = 0.1) -> DataFrame:
    """Return the drop rate per 15-minute window, setting ``alert`` when it exceeds ``limit``."""
    rates_df = (
        open_drop_counts_table(stores)
        .read()
        .withColumn("drop_rate", col("dropped") / col("messages"))
    )
    return rates_df.withColumn("alert", col("drop_rate") > limit).drop("window_date")


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return event counts and fare sums by status per five-minute event-time window."""
    stores = Stores.fresh(spark, "status-windows")
    messages = dataset.topic(data_dir).stream(spark)
    wait(track_statuses(messages, stores), set_aside_mistimed(messages, stores))
    return open_status_windows_table(stores).read().drop("window_date")


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each driver's rides and revenue per one-hour window, sliding every 15 minutes."""
    stores = Stores.fresh(spark, "sliding-revenue")
    wait(track_sliding_revenue(dataset.topic(data_dir).stream(spark), stores))
    return (
        open_sliding_revenue_table(stores)
        .read()
        .select("driver_id", "window_start", "rides", "revenue")
    )


def stream_drop_rate_alerts(
    spark: SparkSession, data_dir: str, limit: float = 0.1
) -> DataFrame:
    """Stream the topic and return the fraction of messages excluded from the ride table per 15-minute window."""
    stores = Stores.fresh(spark, "drop-rates")
    wait(watch_drop_rate(dataset.topic(data_dir).stream(spark), stores))
    return read_drop_rates(stores, limit)


def _open_window_table(
    stores: Stores, name: str, keys: Sequence[str], measures: Sequence[str]
) -> MergedTable:
    """Open a table of windowed aggregates. ``keys`` and ``measures`` are DDL column definitions."""
    schema = ", ".join(
        ["window_start timestamp_ntz", *keys, *measures, "window_date date"]
    )
    key_names, measure_names = (
        [column.split()[0] for column in columns] for columns in (keys, measures)
    )

    def sum_measures(measures_df: DataFrame) -> DataFrame:
        by_window = measures_df.groupBy("window_date", "window_start", *key_names)
        return by_window.agg(
            *(F.sum(measure).alias(measure) for measure in measure_names)
        )

    table = MergedTable(
        stores.spark,
        stores.path(name),
        schema,
        sum_measures,
        day="window_date",
        sort_by=["window_start"],
    )
    return table.create()


def _with_window_columns(df: DataFrame, start_seconds: Column) -> DataFrame:
    return df.withColumns(
        {
            "window_start": epoch_to_timestamp(start_seconds),
            "window_date": epoch_to_date(start_seconds),
        }
    )


def _start_window_aggregation(
    measures_df: DataFrame, table: MergedTable, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    return start(
        measures_df,
        checkpoint_dir,
        lambda batch_df, batch_name: append_and_compact(
            table, table.merge(batch_df), batch_name
        ),
        every,
    )
