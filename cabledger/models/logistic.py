"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from cabledger.session import cached


def fit_probability(
    train_df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a model and return the probability that boolean ``label_col`` is true, as an expression over ``features``.

    Identical examples are aggregated into one weighted row, so low-cardinality inputs keep training small at any
    table size. If either class is missing, no model can be fitted and a smoothed constant is returned.
    """
    features = [feature.cast("double") for feature in features]
    with cached(train_df.groupBy(*train_df.columns).count()) as weighted_df:
        class_counts = dict(weighted_df.groupBy(label_col).sum("count").collect())
        if len(class_counts) < 2:
            return lit(
                (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
            )
        feature_vector = array_to_vector(array(*features)).alias("features")
        vectors = weighted_df.select(
            feature_vector, col(label_col).cast("double"), "count"
        )
        model = LogisticRegression(
            labelCol=label_col, weightCol="count", regParam=0.002, tol=1e-4
        ).fit(vectors)
    margin = (
        sum(
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        )
        + model.intercept
    )
    return 1 / (1 + exp(-margin))
