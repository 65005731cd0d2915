"""Fit models using a time-based train/test split and generate predictions for all rows."""

import datetime
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit well-defined with few rows or collinear features.
_REG_PARAM = 0.001


def train_test_label(date_col: str, first_test_day: datetime.date) -> Column:
    """Return 'train' for dates before `first_test_day`, otherwise 'test' (including null dates)."""
    return F.when(F.col(date_col) < first_test_day, "train").otherwise("test")


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter("split = 'train'")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def fit_linear(
    df: DataFrame, features: Sequence[str], label: Column, untrained: float
) -> Column:
    """Predict `label` by linear regression, falling back to `untrained` without training rows."""
    return _fit_linear_predictor(
        LinearRegression(regParam=_REG_PARAM), df, features, label, untrained
    )


def fit_probability(df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Predict the probability of `label` by logistic regression, or 0.5 without training rows."""
    estimator = LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-4)
    return 1 / (
        1 + F.exp(-_fit_linear_predictor(estimator, df, features, label, untrained=0.0))
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    untrained: float,
) -> Column:
    """Fit on the training split and return the linear predictor as a native column expression."""
    train_df = (
        filter_training_rows(df)
        .select(*features, label.cast("double").alias("label"))
        .dropna()
    )
    if train_df.isEmpty():
        return F.lit(untrained)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
