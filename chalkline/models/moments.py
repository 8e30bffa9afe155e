"""First and second moments of examples: sufficient statistics for the scaler and linear models."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chalkline.columns import FEATURES
from chalkline.functions.aggregates import steady_mean
from chalkline.models.scaling import DEVIATION_FLOOR, Scaler


@dataclass(frozen=True)
class Moments:
    """Means and population covariances of the flattened time steps followed by the target."""

    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, examples_df: DataFrame, num_steps: int) -> Self | None:
        """Compute moments of ``num_steps``-step examples in one aggregation, or None if empty."""
        covar_sql = ", ".join(
            f"covar_pop(col, v[{i}])" for i in range(num_steps * len(FEATURES) + 1)
        )
        matrix_rows = (
            examples_df.selectExpr("concat(flatten(steps), array(target)) AS v")
            .selectExpr("v", "posexplode_outer(v)")
            .groupBy("pos")
            .agg(
                steady_mean("col"),
                F.min("col") < F.max("col"),
                expr(f"array({covar_sql})"),
            )
            .collect()
        )
        if not matrix_rows:
            return None
        _, means, has_variance, covariances = map(
            np.array, zip(*sorted(matrix_rows), strict=True)
        )
        # Zero the covariances of constant columns, since scaling would amplify rounding errors.
        return cls(
            means, np.where(np.outer(has_variance, has_variance), covariances, 0.0)
        )

    def scaler(self) -> Scaler:
        """Build a scaler, pooling each feature's statistics across all time steps."""
        variances = self.covariances.diagonal()
        means, within_var = (
            x[:-1].reshape(-1, len(FEATURES)) for x in (self.means, variances)
        )
        pooled_mean = means.mean(axis=0).clip(means.min(axis=0), means.max(axis=0))
        total_var = np.append(
            (within_var + (means - pooled_mean) ** 2).mean(axis=0), variances[-1]
        )
        *x_std, y_std = (np.sqrt(total_var) + DEVIATION_FLOOR).tolist()
        return Scaler(pooled_mean.tolist(), x_std, float(self.means[-1]), y_std)

    def mean_products(self, scaler: Scaler) -> np.ndarray:
        """Return the second-moment matrix E[v v^T], where v = [scaled inputs, 1, label]."""
        num_steps = len(self.means) // len(FEATURES)
        centres = np.append(np.tile(scaler.x_mean, num_steps), scaler.y_mean)
        scales = np.append(np.tile(scaler.x_std, num_steps), scaler.y_std)
        means = np.insert((self.means - centres) / scales, -1, 1.0)
        covariances = np.insert(
            self.covariances / np.outer(scales, scales), -1, 0.0, axis=0
        )
        return np.insert(covariances, -1, 0.0, axis=1) + np.outer(means, means)
