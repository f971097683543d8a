"""Reconcile stored revenue against its source rides, and serve live totals for days that are not closed yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cabledger.functions.clock import days_between, event_day
from cabledger.functions.fares import finite_fare_sum, is_paid
from cabledger.operators.parsing import parse_valid_rides
from cabledger.operators.rides import (
    rounded_driver_day_totals,
    completed,
    filter_valid_dates,
    filter_non_empty_ride_ids,
    missed_nightly_run,
    filter_by_dates,
)
from cabledger.schemas import REVENUE_FIELDS, REVENUE_KEY
from cabledger.sources import dataset


def build_serving_view(
    revenue: DataFrame, rides: DataFrame, messages: DataFrame, last_closed: date
) -> DataFrame:
    """Union stored totals through ``last_closed`` with later live totals from stored rides and pending messages."""
    closed = revenue.where(col("calc_date") <= last_closed).select(
        *REVENUE_FIELDS, lit("stored").alias("origin")
    )
    # The timestamp string filter is implied by the date filter, but enables Parquet predicate pushdown.
    is_open = (col("event_timestamp") > last_closed.isoformat()) & (
        col("event_date") > last_closed
    )
    recent_rides = rides.unionByName(
        parse_valid_rides(messages), allowMissingColumns=True
    ).where(is_open)
    return closed.unionByName(
        rounded_driver_day_totals(recent_rides).withColumn("origin", lit("live"))
    )


def reconcile_revenue(
    revenue: DataFrame, rides: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the drivers and days whose stored totals are ``missing``, ``unsupported`` by rides, or ``different``."""
    actual = revenue.where(col("calc_date").between(start_date, end_date)).withColumn(
        "booked", lit(True)
    )
    expected = rounded_driver_day_totals(
        filter_by_dates(rides, days_between(start_date, end_date))
    ).withColumnsRenamed(
        {"total_rides": "expected_rides", "total_revenue": "expected_revenue"}
    )
    is_match = equal_null("total_rides", "expected_rides") & equal_null(
        "total_revenue", "expected_revenue"
    )
    finding = (
        when(isnull("booked"), "missing")
        .when(isnull("expected_rides"), "unsupported")
        .when(~is_match, "different")
    )
    measures = ("total_rides", "total_revenue", "expected_rides", "expected_revenue")
    joined = actual.join(expected, list(REVENUE_KEY), "full")
    return joined.select(*REVENUE_KEY, finding.alias("finding"), *measures).where(
        isnotnull("finding")
    )


def compute_duplicate_overcount(rides: DataFrame) -> DataFrame:
    """Compute the rides and revenue overcounted by duplicate paid completions, per driver and day.

    Each ride's earliest row is unioned back in with a count of -1, which avoids a join on the ride id.
    Counts are netted per fare before revenue is summed, so no precision is lost.
    """
    paid = filter_valid_dates(filter_non_empty_ride_ids(rides).where(is_paid()))
    first_row = F.min(struct("event_timestamp", "driver_id", "fare_amount")).alias(
        "genuine"
    )
    earliest = (
        paid.groupBy("ride_id")
        .agg(first_row)
        .select("genuine.*")
        .withColumn("event_date", event_day())
    )
    keys = ("driver_id", "event_date", "fare_amount")
    deltas = paid.select(*keys, lit(1).alias("rides")).unionByName(
        earliest.select(*keys, lit(-1).alias("rides"))
    )
    duplicate_counts = (
        deltas.groupBy(*keys).agg(F.sum("rides").alias("rides")).where(col("rides") > 0)
    )
    return duplicate_counts.groupBy(
        "driver_id", col("event_date").alias("calc_date")
    ).agg(
        F.sum("rides").alias("surplus_rides"),
        F.sum(col("rides") * col("fare_amount").cast("double")).alias(
            "surplus_revenue"
        ),
    )


def summarize_late_arrivals(messages: DataFrame) -> DataFrame:
    """Summarize by day the completed rides, drivers and revenue that reached the broker after the nightly run."""
    rides = filter_valid_dates(completed(parse_valid_rides(messages))).withColumn(
        "late", missed_nightly_run()
    )
    return rides.groupBy("event_date").agg(
        count("*").alias("rides"),
        count_if("late").alias("late_rides"),
        count_distinct(when(col("late"), col("driver_id"))).alias("late_drivers"),
        finite_fare_sum(col("late")).alias("late_revenue"),
        F.max("broker_time").alias("last_arrival"),
    )


def revenue_serving_view(
    spark: SparkSession, data_dir: str, last_closed: date = date(2024, 1, 21)
) -> DataFrame:
    """Return current driver revenue: stored totals for closed days and live totals for later ones."""
    revenue = dataset.revenue(spark, data_dir)
    rides = dataset.rides(spark, data_dir)
    return build_serving_view(
        revenue, rides, dataset.messages(spark, data_dir), last_closed
    )


def audit_stored_revenue(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 1, 28),
) -> DataFrame:
    """Report discrepancies between stored revenue totals and the ride table over a date range."""
    return reconcile_revenue(
        dataset.revenue(spark, data_dir), dataset.rides(spark, data_dir), first, last
    )


def repeated_ride_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much daily revenue is overstated by duplicate ride completions."""
    return compute_duplicate_overcount(dataset.rides(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completed rides and revenue that arrived after each day's 02:00 run."""
    return summarize_late_arrivals(dataset.messages(spark, data_dir))
