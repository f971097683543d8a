"""Driver, client and ride activity reports built from the ride table.

Every report aggregates before sorting, so skewed keys such as a shared account or a heavily duplicated ride are
reduced map-side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from cabledger.functions.clock import (
    DAY,
    HOUR,
    period_start,
    epoch_to_date,
    epoch_to_timestamp,
)
from cabledger.functions.fares import finite_fare_sum, has_status, is_paid, ratio
from cabledger.operators.ordered import quantile, running_sums
from cabledger.operators.rides import filter_non_empty_ride_ids, filter_valid_timestamps
from cabledger.schemas import CANCELLED, COMPLETED, EN_ROUTE, REQUESTED, STATUSES
from cabledger.session import materialize
from cabledger.sources import dataset

MAX_TRIP_SECONDS = 6 * HOUR

# Tie-breaker for a ride's events with the same timestamp: the status listed first is treated as current.
STATUS_PRECEDENCE = (COMPLETED, CANCELLED, EN_ROUTE, REQUESTED)


def compute_lifetime_totals(rides: DataFrame) -> DataFrame:
    """Return each driver's event and completed ride counts, finite revenue, and first and last completion date."""
    is_completed = has_status(COMPLETED)
    return (
        rides.withColumn("day_done", when(is_completed, col("event_date")))
        .groupBy("driver_id")
        .agg(
            count("*").alias("events"),
            count_if(is_completed).alias("total_rides"),
            finite_fare_sum(is_completed).alias("total_revenue"),
            F.min("day_done").alias("first_day"),
            F.max("day_done").alias("last_day"),
        )
    )


def count_hourly_statuses(rides: DataFrame) -> DataFrame:
    """Count events by status for each clock hour and compute the cancellation rate among closed rides."""
    hourly_counts = (
        filter_valid_timestamps(rides)
        .groupBy(period_start(col("second"), HOUR).alias("hour"))
        .agg(
            *(count_if(has_status(status)).alias(status) for status in STATUSES),
            count_if(~col("status").isin(*STATUSES)).alias("other"),
        )
    )
    cancel_rate = ratio(col(CANCELLED), col(COMPLETED) + col(CANCELLED)).alias(
        "cancel_rate"
    )
    return hourly_counts.select(
        epoch_to_timestamp(col("hour")).alias("hour_start"),
        *STATUSES,
        "other",
        cancel_rate,
    )


def get_latest_statuses(rides: DataFrame) -> DataFrame:
    """Return each ride's latest event, breaking ties by `STATUS_PRECEDENCE`, then lowest status and driver ID."""
    ranks = (
        when(has_status(status), rank) for rank, status in enumerate(STATUS_PRECEDENCE)
    )
    precedence = coalesce(*ranks, lit(len(STATUS_PRECEDENCE)))
    latest = F.min(
        struct((-col("second")).alias("age"), precedence, "status", "driver_id")
    ).alias("latest")
    per_ride = (
        filter_valid_timestamps(filter_non_empty_ride_ids(rides))
        .groupBy("ride_id")
        .agg(latest, count("*").alias("events"))
    )
    status_time = epoch_to_timestamp(-col("latest.age")).alias("status_time")
    return per_ride.select(
        "ride_id", "latest.driver_id", "latest.status", status_time, "events"
    )


def compute_daily_funnel(rides: DataFrame) -> DataFrame:
    """Count picked-up, completed, cancelled and open rides by request date, and compute the median wait."""
    status_times = (
        filter_valid_timestamps(filter_non_empty_ride_ids(rides))
        .groupBy("ride_id")
        .agg(*(_first_status_time(status) for status in STATUSES))
    )
    wait_seconds = when(col(EN_ROUTE) >= col(REQUESTED), col(EN_ROUTE) - col(REQUESTED))
    wait_histogram = materialize(
        status_times.where(isnotnull(REQUESTED))
        .groupBy(
            epoch_to_date(col(REQUESTED)).alias("request_date"),
            wait_seconds.alias("wait"),
        )
        .agg(
            *(count(status).alias(status) for status in STATUSES),
            count_if(isnull(COMPLETED) & isnull(CANCELLED)).alias("unclosed"),
        )
    )
    # Rides with a null wait get zero weight, which excludes them from the median.
    weights = {"position": when(isnotnull("wait"), col(REQUESTED)).otherwise(0)}
    cumulative = running_sums(
        wait_histogram, ["request_date"], floor(col("wait") / DAY), ["wait"], weights
    )
    return cumulative.groupBy("request_date").agg(
        *(F.sum(name).alias(name) for name in (*STATUSES, "unclosed")),
        quantile("wait", 1, 2).alias("median_wait_seconds"),
    )


def sessionize_shifts(rides: DataFrame, gap: int = 4 * HOUR) -> DataFrame:
    """Sessionize each driver's events into shifts, splitting on inactivity longer than ``gap`` seconds.

    Events in a time bucket spanning ``gap`` seconds always belong to the same shift. Pre-aggregating by bucket
    leaves only a few rows per driver per day to sort.
    """
    is_completed = has_status(COMPLETED)
    buckets = (
        filter_valid_timestamps(rides)
        .groupBy("driver_id", period_start(col("second"), gap + 1).alias("stretch"))
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("events"),
            count_if(is_completed).alias("completed_rides"),
            finite_fare_sum(is_completed).alias("revenue"),
        )
    )
    driver_window = Window.partitionBy("driver_id").orderBy("first")
    sessionized = buckets.withColumn(
        "pause", col("first") - lag("last").over(driver_window)
    ).withColumn("shift", count_if(col("pause") > gap).over(driver_window))
    per_shift = sessionized.groupBy("driver_id", "shift").agg(
        epoch_to_timestamp(F.min("first")).alias("shift_start"),
        epoch_to_timestamp(F.max("last")).alias("shift_end"),
        *(F.sum(name).alias(name) for name in ("events", "completed_rides", "revenue")),
    )
    return per_shift.drop("shift")


def compute_client_spend(rides: DataFrame, report_day: date) -> DataFrame:
    """Return each client's paid ride count, spend, recency and most frequent driver as of ``report_day``."""
    pair_totals = (
        rides.where(is_paid() & (col("event_date") <= report_day))
        .groupBy("client_id", "driver_id")
        .agg(
            count("*").alias("rides"),
            F.sum("fare_amount").alias("spend"),
            F.max("event_date").alias("last_day"),
        )
    )
    return pair_totals.groupBy("client_id").agg(
        F.sum("rides").alias("rides"),
        F.sum("spend").alias("spend"),
        F.max("last_day").alias("last_day"),
        datediff(lit(report_day), F.max("last_day")).alias("days_since"),
        count("*").alias("drivers"),
        min_by("driver_id", struct(-col("rides"), "driver_id")).alias("top_driver_id"),
        F.max("rides").alias("top_driver_rides"),
    )


def count_trip_overlaps(rides: DataFrame) -> DataFrame:
    """Count each driver's trips, overlapping trip pairs and peak concurrent trips.

    A sweep line counts pairs without enumerating them: each starting trip overlaps those already active. A trip
    that spans midnight is carried into the next day, so the sweep can be partitioned by driver and day.
    """
    start, end = col(EN_ROUTE), col(COMPLETED)
    trips = (
        filter_valid_timestamps(
            filter_non_empty_ride_ids(rides).where(
                col("status").isin(EN_ROUTE, COMPLETED)
            )
        )
        .groupBy("driver_id", "ride_id")
        .agg(_first_status_time(EN_ROUTE), _first_status_time(COMPLETED))
        .where((end - start).between(1, MAX_TRIP_SECONDS))
    )

    def build_event(epoch_seconds: Column, starts: int, delta: int) -> Column:
        return struct(
            epoch_seconds.alias("second"),
            lit(starts).alias("starts"),
            lit(delta).alias("change"),
        )

    midnight = period_start(end, DAY)
    endpoints = (build_event(start, 1, 1), build_event(end, 0, -1))
    events = when(
        start < midnight, array(*endpoints, build_event(midnight, 0, 1))
    ).otherwise(array(*endpoints))
    deltas = (
        trips.select("driver_id", inline(events))
        .groupBy("driver_id", "second")
        .agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"))
    )
    driver_day_window = Window.partitionBy(
        "driver_id", period_start(col("second"), DAY)
    ).orderBy("second")
    starts = col("starts")
    active = col("under_way")
    new_pairs = starts * (active - starts) + shiftright(starts * (starts - 1), 1)
    return (
        deltas.withColumn("under_way", F.sum("change").over(driver_day_window))
        .groupBy("driver_id")
        .agg(
            F.sum(starts).alias("trips"),
            F.sum(new_pairs).alias("overlapping_pairs"),
            F.max(active).alias("peak_trips"),
        )
    )


def driver_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's event count, completed ride count and revenue over the whole ride table."""
    return compute_lifetime_totals(dataset.rides(spark, data_dir))


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts by status and the cancellation rate for each hour."""
    return count_hourly_statuses(dataset.rides(spark, data_dir))


def latest_ride_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's current status from the event log."""
    return get_latest_statuses(dataset.rides(spark, data_dir))


def ride_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ride funnel from request to pickup, completion or cancellation."""
    return compute_daily_funnel(dataset.rides(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str, gap: int = 4 * HOUR) -> DataFrame:
    """Return each driver's shifts, with the ride count and revenue per shift."""
    return sessionize_shifts(dataset.rides(spark, data_dir), gap)


def client_spend_summary(
    spark: SparkSession, data_dir: str, report_day: date = date(2024, 1, 28)
) -> DataFrame:
    """Return each client's recency, ride count, spend and most frequent driver."""
    return compute_client_spend(dataset.rides(spark, data_dir), report_day)


def overlapping_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report concurrent trips per driver, which can indicate shared accounts or fake rides."""
    return count_trip_overlaps(dataset.rides(spark, data_dir))


def _first_status_time(status: str) -> Column:
    return F.min(when(has_status(status), col("second"))).alias(status)
