"""Linear models, fitted by Spark ML and applied as plain column expressions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

log = logging.getLogger(__name__)

_RIDGE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: dict[str, float]
    intercept: float = 0.0

    def score(self) -> Column:
        """Return the weighted sum of the features plus the intercept as a column expression."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], prior: LinearModel
) -> LinearModel:
    """Fit a ridge regression on ``label``, or return ``prior`` if the training set is empty."""
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE), train_df, features, prior
    )


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str]
) -> LinearModel:
    """Fit the log odds that ``label`` is 1. An empty training set gives a probability of 0.5."""
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE, tol=1e-5)
    return _fit(estimator, train_df, features, LinearModel({}))


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    features: Sequence[str],
    prior: LinearModel,
) -> LinearModel:
    if train_df.isEmpty():
        log.warning("No labelled row to learn from; the forecast follows %s", prior)
        return prior
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(assembled_df.select("features", "label"))
    return LinearModel(
        dict(zip(features, map(float, model.coefficients))), model.intercept
    )
