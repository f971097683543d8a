"""Match each streamed ride request with its completion or cancellation.

A stream-stream join would pair every request of a ride with all of its closing events in a single task. Instead,
events are stored in a table sorted by time, and each batch recomputes the outcomes of requests near its own events.
This needs no watermark, so the result does not depend on arrival order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import (
    HOUR,
    timestamp_literal,
    epoch_to_date,
    to_epoch_seconds,
    epoch_to_timestamp,
)
from cabledger.functions.fares import has_status
from cabledger.operators.rides import filter_non_empty_ride_ids
from cabledger.operators.skew import HotKeys
from cabledger.schemas import (
    CANCELLED,
    COMPLETED,
    POSITION_SCHEMA,
    POSITION_FIELDS,
    REQUESTED,
)
from cabledger.session import cached
from cabledger.sources import dataset
from cabledger.sources.stores import Stores
from cabledger.sources.tables import AppendTable, KeyedTable, Load
from cabledger.streaming.event_time import (
    CLOCK_SKEW_TOLERANCE,
    filter_rides_within_tolerance,
)
from cabledger.streaming.runner import append_and_compact, start, wait

TIMEOUT = 2 * HOUR


def open_outcomes_table(stores: Stores) -> KeyedTable:
    """Open the outcomes table, with one row per request message. ``outcome`` is null until it is matched."""
    schema = f"{POSITION_SCHEMA}, ride_id string, requested_at timestamp_ntz, outcome string, seconds_to_close bigint"
    key_columns = ["event_date", *POSITION_FIELDS]
    return KeyedTable(
        stores.spark,
        stores.path("outcomes"),
        f"{schema}, event_date date",
        key_columns,
        "event_date",
    ).create()


def match_requests(events_df: DataFrame) -> DataFrame:
    """Match each request to its ride's first closing event within `TIMEOUT`, preferring completions on ties.

    Events are pre-aggregated to one row per ride and second, and each window partition spans two timeouts,
    so partitions stay small even for a heavily skewed ride id.
    """
    second = col("second")
    # Pack time and status into one sort key that orders closing events by time, then by status.
    closing_key = when(
        ~has_status(REQUESTED), second * 2 + has_status(CANCELLED).cast("int")
    )
    per_second_df = events_df.groupBy("ride_id", "second").agg(
        F.min(closing_key).alias("closing"),
        bool_or(has_status(REQUESTED)).alias("asked"),
    )
    event_slot = floor(second / TIMEOUT)
    slots = when(isnull("closing"), array(event_slot)).otherwise(
        array(event_slot, event_slot - 1)
    )
    lookahead_window = Window.partitionBy("ride_id", "slot").orderBy(second.desc())
    seconds_to_close = shiftright("closing", 1) - second
    matches_df = (
        per_second_df.withColumn("slot", explode(slots))
        .withColumn("closing", F.min("closing").over(lookahead_window))
        .where(
            col("asked") & (col("slot") == event_slot) & (seconds_to_close <= TIMEOUT)
        )
        .select(
            "ride_id",
            "second",
            when(pmod("closing", lit(2)) == 0, COMPLETED)
            .otherwise(CANCELLED)
            .alias("outcome"),
            seconds_to_close.alias("seconds_to_close"),
        )
    )
    requests_df = events_df.where(has_status(REQUESTED))
    joined_df = HotKeys.count(requests_df, ["ride_id", "second"]).join(
        requests_df, matches_df, "left"
    )
    return joined_df.withColumn("requested_at", epoch_to_timestamp(second))


def track_outcomes(
    messages: DataFrame, stores: Stores, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the outcome of each request. The topic's messages must have offsets."""
    schema = f"{POSITION_SCHEMA}, ride_id string, status string, second bigint, slot bigint, event_date date"
    events_table = AppendTable(
        stores.spark, stores.path("outcome_events"), schema, "event_date", ["second"]
    ).create()
    outcomes_table = open_outcomes_table(stores)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        append_and_compact(
            events_table,
            batch_df.withColumn("slot", floor(col("second") / TIMEOUT)),
            batch_name,
        )
        load = events_table.find_load(batch_name)
        if load.id and not outcomes_table.holds(batch_name):
            _update_outcomes(events_table, load, outcomes_table, batch_name)

    events_df = filter_non_empty_ride_ids(
        filter_rides_within_tolerance(messages)
    ).where(col("status").isin(REQUESTED, COMPLETED, CANCELLED))
    return start(events_df, stores.progress("outcomes"), write_batch, every)


def read_outcomes(stores: Stores, now: datetime | None = None) -> DataFrame:
    """Read outcomes. Unmatched requests are ``timed_out``, or ``open`` if a match could arrive after ``now``."""
    default_outcome = lit("timed_out")
    if now:
        deadline = (
            to_epoch_seconds(col("requested_at")) + TIMEOUT + CLOCK_SKEW_TOLERANCE
        )
        default_outcome = when(
            deadline >= to_epoch_seconds(timestamp_literal(now)), "open"
        ).otherwise(default_outcome)
    return (
        open_outcomes_table(stores)
        .read()
        .withColumn("outcome", coalesce("outcome", default_outcome))
        .drop("event_date")
    )


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each request with its outcome and seconds to close."""
    stores = Stores.fresh(spark, "outcomes")
    wait(track_outcomes(dataset.topic(data_dir).stream(spark), stores))
    return read_outcomes(stores)


def _update_outcomes(
    events_table: AppendTable, load: Load, outcomes_table: KeyedTable, batch_name: str
) -> None:
    """Upsert outcomes for the requests in ``load`` and for earlier requests that it may have closed.

    Events are bucketed into slots of one timeout. An event can affect its ride's requests in the same slot and the
    previous one. The next slot is also read, so that those requests are matched against all candidate closing events.
    """
    new_events_df = events_table.read_load(load)
    if load.number == 1:
        append_and_compact(outcomes_table, match_requests(new_events_df), batch_name)
        return
    slot_offsets_df = new_events_df.select(
        "ride_id", "slot", explode(lit([-1, 0, 1])).alias("step")
    )
    by_slot = slot_offsets_df.groupBy(
        "ride_id", (col("slot") + col("step")).alias("slot")
    )
    with cached(
        by_slot.agg((F.min("step") <= 0).alias("is_affected"))
    ) as ride_slots_df:
        slot_to_date = dict(
            ride_slots_df.select("slot", epoch_to_date(col("slot") * TIMEOUT))
            .distinct()
            .collect()
        )
        candidates_df = events_table.read(set(slot_to_date.values())).where(
            f"slot IN ({', '.join(map(str, slot_to_date))})"
        )
        with cached(
            HotKeys.count(candidates_df, ["ride_id", "slot"]).join(
                candidates_df, ride_slots_df
            )
        ) as related_df:
            append_and_compact(
                outcomes_table,
                match_requests(related_df).where("is_affected"),
                batch_name,
            )
