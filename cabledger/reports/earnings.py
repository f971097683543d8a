"""Reports on the stored revenue table.

The table has one row per driver and day, so windows partitioned by driver are bounded by the number of days.
Null measures are treated as zero unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    inline,
    isnotnull,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from cabledger.functions.clock import week_start
from cabledger.functions.fares import MONEY_TOTAL_TYPE, money_or_zero, ratio
from cabledger.operators.ordered import first_per_group, rank_all
from cabledger.session import new_scratch_path
from cabledger.sources import dataset
from cabledger.sources.tables import KeyedTable


def compute_revenue_rollup(revenue: DataFrame) -> DataFrame:
    """Aggregate active drivers, rides and revenue by day, week and month, and overall."""
    day = col("calc_date")
    driver = col("driver_id")

    def period_struct(grain: str, start: Column, member: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), start.alias("start"), member.alias("member")
        )

    # There is one row per driver and day, so the daily grain counts rows instead of distinct drivers.
    periods = array(
        period_struct("day", day, lit(None).cast("bigint")),
        period_struct("week", week_start(day), driver),
        period_struct("month", trunc(day, "month"), driver),
        period_struct("all", lit(None).cast("date"), driver),
    )
    member_totals = (
        revenue.select("*", inline(periods))
        .groupBy("grain", "start", "member")
        .agg(
            count("*").alias("rows"),
            F.min(day).alias("first_day"),
            *_ride_and_revenue_sums(),
        )
    )
    period_totals = member_totals.groupBy("grain", "start").agg(
        coalesce("start", F.min("first_day")).alias("period_start"),
        F.sum(when(col("grain") == "day", col("rows")).otherwise(1)).alias("drivers"),
        F.sum("rides").alias("rides"),
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
    )
    return period_totals.drop("start").withColumn(
        "revenue_per_ride", ratio(col("revenue"), col("rides"))
    )


def rank_top_drivers(revenue: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top drivers with their share of daily revenue, breaking ties by lowest driver id."""
    non_null_revenue = revenue.where(isnotnull("total_revenue"))
    daily_totals = non_null_revenue.groupBy("calc_date").agg(
        F.sum("total_revenue").alias("day_revenue")
    )
    share = ratio(col("total_revenue"), col("day_revenue")).alias("share")
    top_drivers = first_per_group(
        non_null_revenue,
        ["calc_date"],
        [desc("total_revenue"), "driver_id"],
        top_n,
        "place",
    )
    joined = top_drivers.join(daily_totals, "calc_date")
    return joined.select(
        "calc_date", "place", "driver_id", "total_rides", "total_revenue", share
    )


def compute_rolling_revenue(revenue: DataFrame) -> DataFrame:
    """Compute trailing seven-calendar-day, month-to-date and running totals for each driver and day worked."""
    epoch_day = unix_date("calc_date")
    running_window = Window.partitionBy("driver_id").orderBy(epoch_day)
    trailing_7d_window = running_window.rangeBetween(-6, 0)
    month_window = Window.partitionBy("driver_id", trunc("calc_date", "month")).orderBy(
        epoch_day
    )
    return revenue.repartition("driver_id").select(
        "driver_id",
        "calc_date",
        F.sum(_ride_count_or_zero()).over(trailing_7d_window).alias("rides_7d"),
        F.sum(money_or_zero())
        .over(trailing_7d_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_7d"),
        F.sum(money_or_zero())
        .over(month_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("month_to_date"),
        F.sum(money_or_zero())
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("running_revenue"),
    )


def build_weekly_statements(revenue: DataFrame) -> DataFrame:
    """Build weekly totals per driver, with the best day and the revenue change from the previous calendar week."""
    best_day = min_by("calc_date", struct(-money_or_zero(), "calc_date")).alias(
        "best_day"
    )
    weekly_totals = revenue.groupBy(
        "driver_id", week_start("calc_date").alias("week_start")
    ).agg(
        count("*").cast("int").alias("days_worked"), *_ride_and_revenue_sums(), best_day
    )
    driver_window = Window.partitionBy("driver_id").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(driver_window)) == 7
    change = col("revenue") - lag("revenue").over(driver_window)
    return weekly_totals.withColumn(
        "revenue_change", when(is_consecutive, change).cast(MONEY_TOTAL_TYPE)
    )


def write_weekly_statements(revenue: DataFrame, path: str) -> KeyedTable:
    """Upsert the statements into a table partitioned by week."""
    statements = build_weekly_statements(revenue)
    table = KeyedTable(
        revenue.sparkSession,
        path,
        statements.schema.toDDL(),
        ["driver_id", "week_start"],
        "week_start",
    )
    table.create().append(statements)
    return table


def find_activity_streaks(revenue: DataFrame) -> DataFrame:
    """Find each driver's streaks of consecutive days with at least one ride."""
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = unix_date("calc_date") - row_number().over(
        Window.partitionBy("driver_id").orderBy("calc_date")
    )
    streaks = (
        revenue.where(col("total_rides") > 0)
        .withColumn("run", streak_id)
        .groupBy("driver_id", "run")
        .agg(
            F.min("calc_date").alias("first_day"),
            F.max("calc_date").alias("last_day"),
            count("*").cast("int").alias("days"),
            *_ride_and_revenue_sums(),
        )
    )
    return streaks.drop("run")


def compute_cohort_retention(revenue: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of drivers grouped by their first active week."""
    driver_weeks = revenue.select(
        "driver_id", week_start("calc_date").alias("week")
    ).distinct()
    active_counts = (
        driver_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("driver_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("active_drivers"))
    )
    # The whole cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohort_size = (
        F.max("active_drivers")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_size")
    )
    cohorts = active_counts.select(
        "cohort_week", "weeks_later", cohort_size, "active_drivers"
    )
    return cohorts.withColumn("retention", col("active_drivers") / col("cohort_size"))


def compute_revenue_concentration(revenue: DataFrame) -> DataFrame:
    """Rank all drivers by total revenue, with the cumulative share of drivers and revenue at each rank."""
    driver_totals = revenue.groupBy("driver_id").agg(
        F.sum(money_or_zero()).alias("revenue")
    )
    ranked = rank_all(
        driver_totals, [desc("revenue"), "driver_id"], {"cumulative": col("revenue")}
    )
    return ranked.select(
        "driver_id",
        "revenue",
        "place",
        ratio(col("place"), col("place_total")).alias("driver_share"),
        ratio(col("cumulative"), col("cumulative_total")).alias("cumulative_share"),
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet revenue, rides and active drivers by day, week and month, and overall."""
    return compute_revenue_rollup(dataset.revenue(spark, data_dir))


def top_drivers_daily(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Report each day's highest-earning drivers."""
    return rank_top_drivers(dataset.revenue(spark, data_dir), places)


def driver_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each driver's trailing, month-to-date and running revenue."""
    return compute_rolling_revenue(dataset.revenue(spark, data_dir))


def weekly_driver_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each driver's weekly earnings statement and return the written table's contents."""
    return write_weekly_statements(
        dataset.revenue(spark, data_dir), new_scratch_path(spark, "statements")
    ).read()


def driver_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of consecutive working days, for rest checks and bonuses."""
    return find_activity_streaks(dataset.revenue(spark, data_dir))


def driver_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many drivers in each weekly cohort are still active in later weeks."""
    return compute_cohort_retention(dataset.revenue(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the revenue comes from the top earners."""
    return compute_revenue_concentration(dataset.revenue(spark, data_dir))


def _ride_count_or_zero() -> Column:
    return coalesce("total_rides", lit(0))


def _ride_and_revenue_sums() -> tuple[Column, Column]:
    return F.sum(_ride_count_or_zero()).alias("rides"), F.sum(money_or_zero()).cast(
        MONEY_TOTAL_TYPE
    ).alias("revenue")
