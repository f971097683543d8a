"""Driver segmentation and churn prediction based on the booked revenue table."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    size,
    stddev_pop,
)

from cabledger.functions.clock import is_weekend
from cabledger.functions.fares import ratio
from cabledger.models.logistic import fit_probability
from cabledger.session import cached, materialize
from cabledger.sources import dataset

# A driver is considered active until this many days pass without activity, and churned after that.
CHURN_DAYS = 14

# Default number of weekly snapshots used to train the churn model, covering the last 119 days.
TRAINING_WEEKS = 10

_LOOKBACK_DAYS = 42
_MIN_STDDEV = 1e-12


def build_driver_features(revenue: DataFrame) -> DataFrame:
    """Compute each driver's days worked, rides per day, revenue per ride and share of weekend days."""
    return (
        revenue.where((col("total_rides") > 0) & (col("total_revenue") > 0))
        .groupBy("driver_id")
        .agg(
            count("*").alias("days_worked"),
            avg("total_rides").alias("rides_per_day"),
            ratio(F.sum("total_revenue"), F.sum("total_rides")).alias(
                "revenue_per_ride"
            ),
            avg(is_weekend("calc_date").cast("int")).alias("weekend_share"),
        )
    )


def segment(revenue: DataFrame, num_segments: int = 5, num_runs: int = 2) -> DataFrame:
    """Add a ``segment`` to `build_driver_features`, using the best of several k-means runs on standardised features."""
    driver_features = materialize(build_driver_features(revenue))
    features = [
        log("days_worked"),
        log("rides_per_day"),
        log("revenue_per_ride"),
        col("weekend_share"),
    ]
    means, stddevs = driver_features.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if all((stddev or 0.0) <= _MIN_STDDEV for stddev in stddevs):
        return driver_features.withColumn("segment", lit(0))
    standardised = (
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    )
    with cached(
        driver_features.withColumn("features", array_to_vector(array(*standardised)))
    ) as vectors:
        estimators = [
            KMeans(
                k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
            )
            for seed in range(num_runs)
        ]
        best_model = min(
            (estimator.fit(vectors) for estimator in estimators),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(vectors).drop("features")


def predict_churn(
    revenue: DataFrame, scoring_day: date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict each active driver's ``probability`` of having no activity in the two weeks after ``scoring_day``.

    The model trains on the latest ``training_weeks`` weekly driver snapshots whose labels were known on that day.
    Each snapshot has a six-week lookback window; older history is ignored.
    """
    snapshot_offsets = [0, *(CHURN_DAYS + 7 * week for week in range(training_weeks))]
    activity = revenue.select(
        "driver_id", datediff(lit(scoring_day), "calc_date").alias("age")
    )
    # Each driver's array is bounded, because there is one row per driver and day over a fixed date range.
    history = (
        activity.where(
            col("age").between(-CHURN_DAYS, snapshot_offsets[-1] + _LOOKBACK_DAYS)
        )
        .groupBy("driver_id")
        .agg(collect_set("age").alias("ages"))
    )

    def filter_active_days(min_age: int, max_age: int) -> Column:
        return F.filter(
            "ages", lambda age: (age - col("days_back")).between(min_age, max_age)
        )

    snapshots = materialize(
        history.withColumn("days_back", explode(lit(snapshot_offsets)))
        .select(
            "driver_id",
            "days_back",
            (array_min(filter_active_days(0, CHURN_DAYS - 1)) - col("days_back")).alias(
                "idle"
            ),
            (array_max(filter_active_days(0, _LOOKBACK_DAYS)) - col("days_back")).alias(
                "known_for"
            ),
            size(filter_active_days(0, _LOOKBACK_DAYS)).alias("active_days"),
            (size(filter_active_days(-CHURN_DAYS, -1)) == 0).alias("churned"),
        )
        .where(isnotnull("idle"))
    )
    # Inactivity is a stronger churn signal for drivers who previously worked regularly.
    idle_days = col("idle")
    regularity = -log(1 - col("active_days") / (col("known_for") - idle_days + 2))
    features = [
        log1p(idle_days),
        log(regularity),
        log1p(idle_days * regularity),
        log("active_days"),
    ]
    train_df = snapshots.where(col("days_back") > 0).drop("driver_id", "days_back")
    probability = fit_probability(train_df, "churned", features).alias("probability")
    last_active_day = date_sub(lit(scoring_day), idle_days).alias("last_day")
    return snapshots.where(col("days_back") == 0).select(
        "driver_id", last_active_day, "churned", probability
    )


def driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into five segments by work frequency, schedule and earnings."""
    return segment(dataset.revenue(spark, data_dir))


def driver_churn_model(
    spark: SparkSession,
    data_dir: str,
    scoring_day: date = date(2024, 1, 10),
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Return active drivers with their actual churn over the next two weeks and its predicted probability."""
    return predict_churn(dataset.revenue(spark, data_dir), scoring_day, training_weeks)
