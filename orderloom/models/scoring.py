"""Shared helpers for the three risk and propensity models: historical snapshots and logistic regression."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import MICROSECOND, timestamp

# Round weights to this many decimals to mask floating-point noise from non-deterministic summation order.
_WEIGHT_DECIMALS = 4


def with_snapshots(df: DataFrame, horizon_days: int, num_snapshots: int) -> DataFrame:
    """Replicate each row for the cutoff and for ``num_snapshots`` earlier snapshots, identified by ``days_back``.

    The outcomes of earlier snapshots are known by the cutoff, so their rows can be used as training examples.
    """
    days_back = F.sequence(
        F.lit(0), F.lit(num_snapshots * horizon_days), F.lit(horizon_days)
    )
    return df.withColumn("days_back", F.explode(days_back))


def order_age(cutoff: datetime) -> Column:
    """Return an order's age in whole days, below ``n`` exactly when it falls in the ``n`` days before ``cutoff``."""
    return F.extract(
        F.lit("day"), timestamp(cutoff - MICROSECOND) - F.col("order_date")
    )


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble the features into a ``features`` array column, replacing nulls with 0."""
    return F.array(
        *[F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values()]
    ).alias("features")


def fit_probability_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression of the boolean ``label`` on ``features`` and return the probability expression.

    If the training data does not contain both classes, skip fitting and return the smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    vectors = train_df.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(vectors)
    terms = [
        F.col("features")[index] * round(float(weight), _WEIGHT_DECIMALS)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, _WEIGHT_DECIMALS)))))
