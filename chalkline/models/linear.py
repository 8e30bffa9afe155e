"""Linear regressors, fitted in one pass over the data.

The squared error of a linear model depends on the data only through the second-moment matrix of
the inputs and target. Spark aggregates that small matrix once (:mod:`chalkline.models.moments`),
which is sufficient for the closed-form solution or any number of full-batch epochs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chalkline.models import adam
from chalkline.sources import storage

RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class LinearRegressor:
    """A linear model that predicts a weighted sum of the inputs plus an intercept."""

    weights: Sequence[float]
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an ``output`` column with the prediction for each row's ``inputs``."""
        terms = (
            f"inputs[{i}] * double('{weight}')" for i, weight in enumerate(self.weights)
        )
        return df.withColumn("output", expr(" + ".join(terms)) + self.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights and intercept as JSON."""
        storage.write_json(spark, f"{path}/weights.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a regressor from a directory written by :meth:`save`."""
        return cls(**storage.read_json(spark, f"{path}/weights.json"))


def fit_ridge(
    products: np.ndarray, penalty: float = RIDGE_PENALTY
) -> tuple[LinearRegressor, adam.LossHistory]:
    """Fit ridge regression in closed form, minimising MSE plus an L2 ``penalty`` on the weights.

    The intercept is not penalised. The history holds the MSE at zero weights and at the solution.
    """
    l2_matrix = np.diag([penalty] * (len(products) - 2) + [0.0])
    params = np.linalg.lstsq(products[:-1, :-1] + l2_matrix, products[:-1, -1])[0]
    history = [
        (0, float(products[-1, -1])),
        (1, _loss_and_gradient(products, params)[0]),
    ]
    return _build_regressor(params), history


def fit_by_epochs(
    products: np.ndarray, epochs: int = adam.EPOCHS
) -> tuple[LinearRegressor, adam.LossHistory]:
    """Minimise the mean squared error with full-batch Adam, starting from zero weights."""
    initial_params = np.zeros(len(products) - 1)
    params, history = adam.minimise(
        lambda weights, _: _loss_and_gradient(products, weights), initial_params, epochs
    )
    return _build_regressor(params), history


def _loss_and_gradient(
    products: np.ndarray, params: np.ndarray
) -> tuple[float, np.ndarray]:
    error_coefficients = np.append(params, -1.0)
    moments = products @ error_coefficients
    return float(error_coefficients @ moments), 2 * moments[:-1]


def _build_regressor(params: np.ndarray) -> LinearRegressor:
    *weights, intercept = params.tolist()
    return LinearRegressor(weights, intercept)
