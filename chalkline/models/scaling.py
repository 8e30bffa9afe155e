"""Feature and target standardisation."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from chalkline.columns import FEATURES
from chalkline.functions.aggregates import steady_deviation, steady_mean
from chalkline.sources import storage

# Added to every standard deviation so a constant column scales to 0 instead of dividing by zero.
DEVIATION_FLOOR = 1e-8


@dataclass(frozen=True)
class Scaler:
    """Means and standard deviations of the features (x) and target (y). Defaults to no scaling."""

    x_mean: Sequence[float] = (0.0,) * len(FEATURES)
    x_std: Sequence[float] = (1.0,) * len(FEATURES)
    y_mean: float = 0.0
    y_std: float = 1.0

    @classmethod
    def fit(cls, examples: DataFrame) -> Self | None:
        """Compute population statistics over all steps, including padding. Return None if empty."""
        steps_df = examples.selectExpr(
            "posexplode(steps) AS (pos, step)", "target"
        ).selectExpr(
            *(f"step[{i}] AS {name}" for i, name in enumerate(FEATURES)),
            "if(pos = 0, target, NULL) AS target",
        )
        stats = (
            array(*map(agg, steps_df.columns))
            for agg in (steady_mean, steady_deviation)
        )
        (*x_mean, y_mean), stddevs = steps_df.agg(*stats).first()
        if y_mean is None:
            return None
        *x_std, y_std = (stddev + DEVIATION_FLOOR for stddev in stddevs)
        return cls(x_mean, x_std, y_mean, y_std)

    def scale_steps(self, *step_exprs: str) -> Column:
        """Standardise and concatenate the feature vectors given as SQL expressions.

        Per-element expressions allow code generation, whereas ``transform`` is interpreted.
        """
        stats = list(enumerate(zip(self.x_mean, self.x_std, strict=True)))
        scaled_sql = ", ".join(
            f"({step}[{i}] - double('{mean}')) / double('{stddev}')"
            for step in step_exprs
            for i, (mean, stddev) in stats
        )
        return expr(f"array({scaled_sql})")

    def inputs(self, steps: int) -> Column:
        """Build the regressor's scaled input array for a sequence of length ``steps``."""
        return self.scale_steps(*(f"steps[{i}]" for i in range(steps)))

    def scale_target(self, target: Column) -> Column:
        """Standardise the target."""
        return (target - self.y_mean) / self.y_std

    def restore_target(self, scaled: Column) -> Column:
        """Convert a standardised target or prediction back to percentage points."""
        return scaled * self.y_std + self.y_mean

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the statistics to ``folder`` as JSON."""
        storage.write_json(spark, f"{folder}/scaler.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the scaler written to ``folder`` by :meth:`save`."""
        return cls(**storage.read_json(spark, f"{folder}/scaler.json"))
