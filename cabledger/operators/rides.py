"""Filter ride events and aggregate them by driver and day."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from cabledger.functions.clock import (
    DAY,
    HOUR,
    parse_epoch_seconds,
    day_start_seconds,
    to_epoch_seconds,
)
from cabledger.functions.fares import has_status, round_to_cents
from cabledger.schemas import COMPLETED, REVENUE_FIELDS, RIDE_FIELDS

# Delay between the end of a day and the nightly run that books its revenue.
NIGHTLY_RUN_DELAY = 2 * HOUR

# Maximum number of 8-byte fingerprints to broadcast to executors.
MAX_BROADCAST_FINGERPRINTS = 1_000_000

# Candidate hours are merged into at most this many timestamp ranges for predicate pushdown.
MAX_TIME_RANGES = 64


def completed(rides: DataFrame) -> DataFrame:
    """Return events whose status is exactly ``completed``."""
    return rides.where(has_status(COMPLETED))


def filter_valid_dates(rides: DataFrame) -> DataFrame:
    """Return events whose timestamp has a parseable date."""
    return rides.where(isnotnull("event_date"))


def filter_valid_timestamps(rides: DataFrame) -> DataFrame:
    """Return events with a parseable timestamp, adding its epoch seconds as ``second``."""
    # The generator blocks predicate pushdown, which would parse each timestamp twice.
    return rides.withColumn("second", explode(array(parse_epoch_seconds()))).where(
        isnotnull("second")
    )


def filter_non_empty_ride_ids(rides: DataFrame) -> DataFrame:
    """Return events with a non-empty ``ride_id``; events with an empty id cannot be correlated."""
    return rides.where(col("ride_id") != "")


def filter_by_dates(rides: DataFrame, dates: Collection[date | None]) -> DataFrame:
    """Return events on the given dates; ``None`` matches events without a parseable date.

    The ``event_date`` predicate enables partition pruning. The redundant predicate on the timestamp string
    allows data skipping with Parquet statistics when ``event_date`` is only a derived column.
    """
    non_null_dates = sorted(day for day in dates if day)
    date_literals = ", ".join(f"DATE '{day}'" for day in non_null_dates)
    predicate = expr(f"event_date IN ({date_literals})" if date_literals else "false")
    if None in dates:
        return rides.where(predicate | isnull("event_date"))
    if non_null_dates and non_null_dates[-1] < date.max:
        timestamp = col("event_timestamp")
        end_exclusive = non_null_dates[-1] + timedelta(days=1)
        predicate = (
            (timestamp >= non_null_dates[0].isoformat())
            & (timestamp < end_exclusive.isoformat())
            & predicate
        )
    return rides.where(predicate)


def missed_nightly_run() -> Column:
    """Return whether a ride reached the broker at or after the start of the nightly run for its event date."""
    return (
        to_epoch_seconds(col("broker_time"))
        >= day_start_seconds(col("event_date")) + DAY + NIGHTLY_RUN_DELAY
    )


def collect_event_dates(rides: DataFrame) -> list[date | None]:
    """Collect the distinct event dates; the result size is bounded by the number of calendar days."""
    return [row.event_date for row in rides.select("event_date").distinct().collect()]


def driver_day_totals(rides: DataFrame) -> DataFrame:
    """Count completed rides and sum fares per driver and day, for batch or streaming input.

    Events are not deduplicated. Fares are summed as 64-bit doubles and the total is cast to a 32-bit float.
    """
    totals = (
        filter_valid_dates(completed(rides))
        .groupBy("driver_id", col("event_date").alias("calc_date"))
        .agg(
            F.count("*").cast("int").alias("total_rides"),
            F.sum("fare_amount").cast("float").alias("total_revenue"),
        )
    )
    return totals.select(*REVENUE_FIELDS)


def rounded_driver_day_totals(rides: DataFrame) -> DataFrame:
    """Return `driver_day_totals` with revenue rounded to cents, as stored in the revenue table."""
    return driver_day_totals(rides).withColumn(
        "total_revenue", round_to_cents(col("total_revenue"))
    )


def find_missing_rides(
    candidates: DataFrame,
    read_stored: Callable[[list[date | None]], DataFrame],
    max_fingerprints: int = MAX_BROADCAST_FINGERPRINTS,
) -> DataFrame:
    """Anti-join already deduplicated ``candidates`` against the stored rides on all six fields.

    ``read_stored`` is called only for the candidate dates. Within those, time-sorted files are scanned only around
    the candidate hours. For small candidate sets, a broadcast semi-join on fingerprints prefilters the stored rows
    before the shuffle. ``candidates`` is read several times, so it should be cached or materialized.
    """
    hour_prefix = regexp_extract("event_timestamp", r"\A.{10}[T ][0-2]\d", 0)
    hourly_counts = (
        candidates.groupBy("event_date", when(isnotnull("event_date"), hour_prefix))
        .count()
        .collect()
    )
    dates = {day for day, _, _ in hourly_counts}
    prefixes = sorted({prefix or str(day) for day, prefix, _ in hourly_counts if day})
    stored = (
        read_stored(list(dates - {None}))
        .select(*RIDE_FIELDS)
        .where(_prefix_range_predicate(prefixes))
    )
    if None in dates:
        stored = stored.unionByName(read_stored([None]).select(*RIDE_FIELDS))
    if sum(count for _, _, count in hourly_counts) <= max_fingerprints:
        fingerprint = xxhash64("ride_id", "event_timestamp")
        candidate_fingerprints = broadcast(
            candidates.select(fingerprint.alias("fingerprint"))
        )
        stored = stored.join(
            candidate_fingerprints, fingerprint == col("fingerprint"), "left_semi"
        )
    return candidates.join(stored.distinct(), list(RIDE_FIELDS), "left_anti")


def _prefix_range_predicate(prefixes: list[str]) -> Column:
    """Build an ``event_timestamp`` range predicate covering all prefixes, which must be sorted and end in a digit."""
    chunk_size = len(prefixes) // MAX_TIME_RANGES + 1
    timestamp = col("event_timestamp")
    ranges = [
        (timestamp >= chunk[0])
        & (timestamp < max(prefix[:-1] + chr(ord(prefix[-1]) + 1) for prefix in chunk))
        for chunk in (
            prefixes[start : start + chunk_size]
            for start in range(0, len(prefixes), chunk_size)
        )
    ]
    return reduce(or_, ranges, lit(False))
