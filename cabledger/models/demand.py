"""Forecast completed rides per hour for driver capacity planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, median, try_divide, weekday, when

from cabledger.functions.clock import (
    HOUR,
    days_between,
    day_start_seconds,
    hour_of_day,
    is_weekend,
    period_start,
    epoch_to_date,
    epoch_to_timestamp,
)
from cabledger.operators.rides import (
    completed,
    filter_by_dates,
    filter_valid_timestamps,
)
from cabledger.sources import dataset


def forecast_week(
    rides: DataFrame, first_day: date, weeks_of_history: int = 3
) -> DataFrame:
    """Forecast the 168 hours starting on ``first_day`` from the preceding weeks, alongside the actual counts.

    Each forecast is the weekday's median daily total multiplied by the hour's share of the day. The share is
    estimated half from all days and half from days of the same type (weekday or weekend). Medians are used throughout
    so that a single holiday or spike in duplicate events does not distort the forecast.
    """
    days = days_between(
        first_day - timedelta(weeks=weeks_of_history), first_day + timedelta(days=6)
    )
    hour = col("hour")
    observed = filter_valid_timestamps(completed(filter_by_dates(rides, days))).select(
        period_start(col("second"), HOUR), lit(1)
    )
    hour_spine = rides.sparkSession.range(24 * len(days)).select(
        day_start_seconds(days[0]) + col("id") * HOUR, lit(0)
    )
    hourly_counts = (
        observed.union(hour_spine)
        .toDF("hour", "rides")
        .groupBy("hour")
        .agg(F.sum("rides").alias("actual_rides"))
    )

    day = epoch_to_date(hour)
    is_train = hour < day_start_seconds(first_day)
    daily_median, hourly_median = (
        median(when(is_train, col(name))) for name in ("day_rides", "actual_rides")
    )
    seasonal_profile = hourly_counts.withColumn(
        "day_rides", F.sum("actual_rides").over(Window.partitionBy(day))
    ).withColumns(
        {
            "day_total": daily_median.over(Window.partitionBy(weekday(day))),
            "weight": hourly_median.over(Window.partitionBy(hour_of_day(hour)))
            + hourly_median.over(
                Window.partitionBy(hour_of_day(hour), is_weekend(day))
            ),
        }
    )
    hourly_share = try_divide("weight", F.sum("weight").over(Window.partitionBy(day)))
    forecast = seasonal_profile.withColumn(
        "forecast_rides", coalesce(col("day_total") * hourly_share, lit(0.0))
    )
    return forecast.where(~is_train).select(
        epoch_to_timestamp(hour).alias("hour_start"), "actual_rides", "forecast_rides"
    )


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 1, 22)
) -> DataFrame:
    """Return one week of actual and forecast completed rides per hour, using three weeks of history."""
    return forecast_week(dataset.rides(spark, data_dir), first_day)
