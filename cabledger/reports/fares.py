"""Exact fare percentiles, and fare outliers and audit samples to review before payout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sha2

from cabledger.functions.fares import is_paid
from cabledger.operators.ordered import fare_distribution, first_per_group, quantile
from cabledger.operators.rides import (
    completed,
    filter_valid_dates,
    filter_non_empty_ride_ids,
)
from cabledger.operators.skew import HotKeys
from cabledger.session import materialize
from cabledger.sources import dataset

MIN_RIDES_FOR_OUTLIER_CHECK = 20
OUTLIER_IQR_MULTIPLIER = 3


def compute_daily_percentiles(rides: DataFrame) -> DataFrame:
    """Compute the daily count of paid rides and their mean, min, max and exact p50, p90 and p99 fares."""
    return (
        fare_distribution(filter_valid_dates(rides.where(is_paid())), ["event_date"])
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("rides"),
            (
                F.sum(col("fare_amount").cast("double") * col("copies"))
                / F.sum("copies")
            ).alias("mean_fare"),
            F.min("fare_amount").alias("min_fare"),
            *(
                quantile("fare_amount", percentile, 100).alias(f"p{percentile}")
                for percentile in (50, 90, 99)
            ),
            F.max("fare_amount").alias("max_fare"),
        )
    )


def find_outliers(rides: DataFrame) -> DataFrame:
    """Return paid rides whose fare exceeds Q3 + 3 * IQR of their driver's fares."""
    paid_rides = rides.where(is_paid()).select(
        "ride_id", "driver_id", "event_timestamp", "fare_amount"
    )
    q1, q3 = (
        quantile("fare_amount", quartile, 4).cast("double") for quartile in (1, 3)
    )
    thresholds = materialize(
        fare_distribution(paid_rides, ["driver_id"])
        .groupBy("driver_id")
        .agg(
            F.sum("copies").alias("rides"),
            F.max("fare_amount").alias("highest"),
            (q3 + OUTLIER_IQR_MULTIPLIER * (q3 - q1)).alias("fare_limit"),
        )
        .where(
            (col("rides") >= MIN_RIDES_FOR_OUTLIER_CHECK)
            & (col("highest") > col("fare_limit"))
        )
    )
    joined = HotKeys(thresholds, ["driver_id"], "rides").join(paid_rides, thresholds)
    return joined.where(col("fare_amount") > col("fare_limit")).select(
        *paid_rides.columns, "fare_limit"
    )


def sample_rides_for_audit(
    rides: DataFrame, seed: str = "audit-1:", size: int = 5
) -> DataFrame:
    """Sample up to ``size`` completed rides per driver by hash order, reproducibly for a given ``seed``."""
    candidates = (
        filter_non_empty_ride_ids(completed(rides))
        .select("driver_id", "ride_id")
        .distinct()
    )
    counts = candidates.groupBy("driver_id").agg(count("*").alias("candidates"))
    hashed = candidates.withColumn("digest", sha2(concat(lit(seed), "ride_id"), 256))
    sampled = first_per_group(hashed, ["driver_id"], ["digest"], size, "pick_no")
    return sampled.join(counts, "driver_id").select(
        "driver_id", "pick_no", "ride_id", "candidates"
    )


def daily_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily fare percentiles for completed rides."""
    return compute_daily_percentiles(dataset.rides(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fares far above their driver's usual range, such as amounts entered in cents."""
    return find_outliers(dataset.rides(spark, data_dir))


def ride_audit_sample(
    spark: SparkSession, data_dir: str, seed: str = "audit-1:", size: int = 5
) -> DataFrame:
    """Return a deterministic sample of each driver's completed rides, for manual payout checks."""
    return sample_rides_for_audit(dataset.rides(spark, data_dir), seed, size)
