"""Group each client's streamed events into booking sessions.

Each batch writes partial sessions, split at midnight. These are merged on read and during compaction,
so a late event can still extend a session or merge two sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import (
    MINUTE,
    period_start,
    timestamp_literal,
    epoch_to_date,
    to_epoch_seconds,
    epoch_to_timestamp,
)
from cabledger.functions.fares import has_status
from cabledger.schemas import CANCELLED, COMPLETED, REQUESTED
from cabledger.sources import dataset
from cabledger.sources.stores import Stores
from cabledger.sources.tables import MergedTable
from cabledger.streaming.event_time import (
    CLOCK_SKEW_TOLERANCE,
    filter_rides_within_tolerance,
)
from cabledger.streaming.runner import append_and_compact, start, wait

# A session ends only when inactivity is strictly longer than this.
SESSION_GAP = 30 * MINUTE

_COUNTED_STATUSES = (REQUESTED, COMPLETED, CANCELLED)
_COUNT_COLUMNS = ("events", *_COUNTED_STATUSES)


def open_sessions_table(stores: Stores) -> MergedTable:
    """Open the sessions table, with one row per session and day."""
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = f"client_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, {count_fields}, session_date date"
    merge_within_day = partial(
        _merge_partial_sessions, keys=["client_id", "session_date"]
    )
    return MergedTable(
        stores.spark,
        stores.path("sessions"),
        schema,
        merge_within_day,
        day="session_date",
    ).create()


def track_sessions(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> StreamingQuery:
    """Write each batch's sessions, pre-aggregating events into `SESSION_GAP` slots (48 per client per day)."""
    table = open_sessions_table(stores)
    second = col("second")
    events_df = filter_rides_within_tolerance(messages).select(
        "client_id",
        epoch_to_date(second).alias("session_date"),
        period_start(second, SESSION_GAP).alias("slot"),
        epoch_to_timestamp(second).alias("session_start"),
        epoch_to_timestamp(second).alias("session_end"),
        lit(1).alias("events"),
        *(has_status(status).cast("int").alias(status) for status in _COUNTED_STATUSES),
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        append_and_compact(
            table,
            table.merge(
                _aggregate_sessions(
                    batch_df.groupBy("client_id", "session_date", "slot")
                )
            ),
            batch_name,
        )

    return start(events_df, stores.progress("sessions"), write_batch, every)


def read_all_sessions(stores: Stores) -> DataFrame:
    """Return all sessions, both open and closed."""
    return _merge_partial_sessions(open_sessions_table(stores).read(), ["client_id"])


def read_closed_sessions(stores: Stores, now: datetime) -> DataFrame:
    """Return the sessions that cannot be extended by events reaching the broker after ``now``."""
    open_until = (
        to_epoch_seconds(col("session_end")) + SESSION_GAP + CLOCK_SKEW_TOLERANCE
    )
    return read_all_sessions(stores).where(
        open_until < to_epoch_seconds(timestamp_literal(now))
    )


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each client's sessions with request, completion and cancellation counts."""
    stores = Stores.fresh(spark, "sessions")
    wait(track_sessions(dataset.topic(data_dir).stream(spark), stores))
    return read_all_sessions(stores)


def _merge_partial_sessions(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial sessions with the same key that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = pieces.withColumn(
        "after_pause",
        to_epoch_seconds(col("session_start")) - to_epoch_seconds(max_previous_end)
        > SESSION_GAP,
    )
    sessionized_df = flagged_df.withColumn(
        "session", count_if("after_pause").over(window)
    )
    return _aggregate_sessions(sessionized_df.groupBy(*keys, "session")).drop("session")


def _aggregate_sessions(pieces: GroupedData) -> DataFrame:
    bounds = F.min("session_start").alias("session_start"), F.max("session_end").alias(
        "session_end"
    )
    return pieces.agg(*bounds, *(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
