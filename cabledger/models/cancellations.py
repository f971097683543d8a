"""Predict ride cancellation probability from driver, client, time and fare features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    pmod,
    rint,
    when,
)

from cabledger.functions.clock import (
    day_start_seconds,
    hour_of_day,
    is_weekend,
    epoch_to_date,
)
from cabledger.functions.fares import has_status
from cabledger.models.logistic import fit_probability
from cabledger.operators.rides import filter_valid_timestamps
from cabledger.operators.skew import HotKeys
from cabledger.schemas import CANCELLED, COMPLETED
from cabledger.session import materialize
from cabledger.sources import dataset

# Prior weight, in rides, used to smooth each account's cancellation rate toward the global rate.
PRIOR_RIDES = 10

# Fares are clipped to this range, because values outside it are mostly errors.
FARE_THRESHOLDS = (5.0, 200.0)

_RIDE_COLUMNS = ("ride_id", "driver_id", "client_id", "event_timestamp")
_NUM_FOLDS = 5
_HOLDOUT_FOLD = -1


def predict_cancellations(rides: DataFrame, cutoff: date) -> DataFrame:
    """Train on closed rides before ``cutoff`` and predict a cancellation ``probability`` for the remaining ones."""
    closed_rides = materialize(_closed_rides(rides, cutoff))
    is_train = col("fold") != _HOLDOUT_FOLD
    global_rate = (
        closed_rides.where(is_train)
        .agg((count_if("cancelled") + 1) / (count("*") + 2))
        .first()[0]
    )

    encoded_rides = closed_rides
    for account_col in "driver_id", "client_id":
        log_odds = materialize(
            _out_of_fold_log_odds(closed_rides, account_col, global_rate)
        )
        encoded_rides = HotKeys(log_odds, [account_col, "fold"], "rides").join(
            encoded_rides, log_odds.drop("rides")
        )

    feature_cols = ("driver_id_odds", "client_id_odds", "log_fare", "weekend")
    features = [*map(col, feature_cols), *(col("hour") == hour for hour in range(24))]
    train_df = encoded_rides.where(is_train).select("cancelled", "hour", *feature_cols)
    probability = fit_probability(train_df, "cancelled", features).alias("probability")
    return encoded_rides.where(~is_train).select(
        *_RIDE_COLUMNS, "cancelled", probability
    )


def cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 22)
) -> DataFrame:
    """Return closed rides in the holdout period with their outcome and predicted cancellation probability."""
    return predict_cancellations(dataset.rides(spark, data_dir), cutoff)


def _closed_rides(rides: DataFrame, cutoff: date) -> DataFrame:
    """Add labels, folds and features to completed and cancelled rides. Only training events are deduplicated."""
    epoch_seconds = col("second")
    is_train = epoch_seconds < day_start_seconds(cutoff)
    closed_rides = filter_valid_timestamps(
        rides.where(col("status").isin(COMPLETED, CANCELLED))
    )
    train_df = (
        closed_rides.where(is_train)
        .select(*_RIDE_COLUMNS, "second", "status", "fare_amount")
        .distinct()
    )
    fold = when(
        is_train, pmod(F.hash("driver_id", "client_id", epoch_seconds), lit(_NUM_FOLDS))
    ).otherwise(_HOLDOUT_FOLD)
    clipped_fare = least(
        greatest("fare_amount", lit(FARE_THRESHOLDS[0])), lit(FARE_THRESHOLDS[1])
    )
    return train_df.unionByName(
        closed_rides.where(~is_train), allowMissingColumns=True
    ).select(
        *_RIDE_COLUMNS,
        has_status(CANCELLED).alias("cancelled"),
        fold.alias("fold"),
        hour_of_day(epoch_seconds).alias("hour"),
        is_weekend(epoch_to_date(epoch_seconds)).alias("weekend"),
        (rint(log(clipped_fare) * 4) / 4).alias("log_fare"),
    )


def _out_of_fold_log_odds(
    closed_rides: DataFrame, account_col: str, global_rate: float
) -> DataFrame:
    """Compute cancellation log odds per account and fold from the training rides in the other folds.

    Excluding a ride's own label prevents target leakage, which would overfit accounts with few rides.
    """
    is_train = col("fold") != _HOLDOUT_FOLD
    fold_counts = closed_rides.groupBy(account_col, "fold").agg(
        count("*").alias("rides"),
        count_if(is_train & col("cancelled")).alias("lost"),
        count_if(is_train & ~col("cancelled")).alias("kept"),
    )
    num_cancelled, num_completed = (
        F.sum(name).over(Window.partitionBy(account_col)) - col(name)
        for name in ("lost", "kept")
    )
    log_odds = log(
        (num_cancelled + PRIOR_RIDES * global_rate)
        / (num_completed + PRIOR_RIDES * (1 - global_rate))
    )
    return fold_counts.select(
        account_col,
        "fold",
        "rides",
        (rint(log_odds * 10) / 10).alias(f"{account_col}_odds"),
    )
