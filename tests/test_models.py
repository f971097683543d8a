"""Tests that models beat their baselines on later holdout data, avoid leakage, and handle edge cases and empty tables."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from cabledger import expected
from cabledger.catalog import QUERIES
from cabledger.models import cancellations, demand, drivers
from cabledger.sources import dataset
from tests.support import (
    assert_same_rows,
    make_ride,
    make_rides_df,
    collect_sorted_rows,
    run_sql,
)

CUTOFF = date(2024, 1, 22)
SCORING_DAY = date(2024, 1, 10)


def stored(data_dir, columns, condition):
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({expected.sql('rides')}) WHERE {condition}"
    )


def area_under_roc(predictions, label_column):
    ranks = predictions["probability"].rank()
    is_positive = predictions[label_column]
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def table(df):
    return df.toArrow().to_pandas()


def assert_same_values(left_df, right_df, column):
    assert np.sort(table(left_df)[column]) == pytest.approx(
        np.sort(table(right_df)[column]), rel=1e-6
    )


def test_cancellation_model_ranks_cancelled_rides_higher(spark, sample_dir):
    assert (
        area_under_roc(
            table(cancellations.cancellation_model(spark, sample_dir)), "cancelled"
        )
        >= 0.62
    )


@pytest.mark.parametrize(
    ("predict", "column"),
    [
        (cancellations.predict_cancellations, "probability"),
        (demand.forecast_week, "forecast_rides"),
    ],
)
def test_more_duplicates_of_training_event_do_not_change_predictions(
    spark, awkward_dir, predict, column
):
    rides_df = dataset.rides(spark, awkward_dir)
    event = make_ride(fare=900.0, time="2024-01-17T04:00:00")
    smaller_df, larger_df = (
        rides_df.unionByName(make_rides_df(spark, [event] * num_copies))
        for num_copies in (2_000, 6_000)
    )
    assert_same_values(predict(smaller_df, CUTOFF), predict(larger_df, CUTOFF), column)


def test_demand_forecast_without_rides_is_zero(spark, empty_dir):
    assert [
        row[1:]
        for row in collect_sorted_rows(demand.hourly_demand_forecast(spark, empty_dir))
    ] == [(0, 0.0)] * 168


@pytest.mark.parametrize("source", ["sample_dir", "large_dir"])
def test_segments_have_low_inertia_and_assign_drivers_to_nearest_centroid(
    spark, request, source
):
    segments_pdf = table(
        drivers.driver_segments(spark, request.getfixturevalue(source))
    )
    features = np.log(
        segments_pdf[["days_worked", "rides_per_day", "revenue_per_ride"]]
    ).join(segments_pdf["weekend_share"])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf["segment"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_pdf["segment"]).mean() >= 0.95
    assert (
        squared_distances[range(len(segments_pdf)), segments_pdf["segment"]].sum()
        <= 0.55 * (features**2).to_numpy().sum()
    )


def test_segment_features_match_reference_sql(spark, awkward_dir):
    expected_rows = run_sql(
        awkward_dir,
        "SELECT driver_id, count(*), sum(total_rides) / count(*), sum(total_revenue) / sum(total_rides), "
        "count(*) FILTER (isodow(calc_date) > 5) / count(*) "
        "FROM driver_revenue WHERE total_rides > 0 AND total_revenue > 0 GROUP BY ALL",
    )
    assert_same_rows(
        drivers.driver_segments(spark, awkward_dir).drop("segment"), expected_rows
    )


def test_segmentation_handles_single_driver(spark, awkward_dir):
    assert list(
        table(
            drivers.segment(dataset.revenue(spark, awkward_dir).where("driver_id = 1"))
        )["segment"]
    ) == [0]


def test_churn_model_ranks_churned_drivers_higher_without_leakage(spark, large_dir):
    predictions_df = drivers.driver_churn_model(spark, large_dir)
    expected_rows = run_sql(
        large_dir,
        "SELECT driver_id, max(calc_date) FILTER (age BETWEEN 0 AND 13) AS last_day, "
        "NOT bool_or(age BETWEEN -14 AND -1) "
        f"FROM (SELECT *, DATE '{SCORING_DAY}' - calc_date AS age FROM driver_revenue) "
        "GROUP BY driver_id HAVING last_day IS NOT NULL",
    )
    assert_same_rows(predictions_df.drop("probability"), expected_rows)
    assert area_under_roc(table(predictions_df), "churned") >= 0.8
    history_df = dataset.revenue(spark, large_dir).where(
        col("calc_date") <= SCORING_DAY
    )
    assert_same_values(
        predictions_df, drivers.predict_churn(history_df, SCORING_DAY), "probability"
    )


def test_churn_model_handles_training_data_without_churned_drivers(spark, awkward_dir):
    retained_driver_df = dataset.revenue(spark, awkward_dir).where("driver_id = 0")
    [(_, _, churned, probability)] = collect_sorted_rows(
        drivers.predict_churn(retained_driver_df, SCORING_DAY)
    )
    assert not churned and 0 < probability < 0.5


@pytest.mark.parametrize(
    "name",
    [
        "cancellation_model",
        "driver_segments",
        "driver_churn_model",
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert collect_sorted_rows(QUERIES[name](spark, empty_dir)) == []
