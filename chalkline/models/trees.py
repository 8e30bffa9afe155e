"""Spark ML gradient-boosted trees, for cases where a linear model underfits."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from chalkline.models.adam import LossHistory
from chalkline.sources.storage import checkpoint

# Target limit on examples per task. Spark ML caches them at many times their Parquet size and
# rescans them for every level of every tree.
TASK_ROWS = 200_000


@dataclass(frozen=True)
class TreeRegressor:
    """A fitted ensemble of trees."""

    ensemble: GBTRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an ``output`` column with the prediction for each row's ``inputs``."""
        return self.ensemble.transform(_with_vector(df)).drop("_vector")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ensemble to ``folder``."""
        self.ensemble.write().session(spark).save(f"{folder}/trees")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the regressor written to ``folder`` by :meth:`save`."""
        return cls(GBTRegressionModel.read().session(spark).load(f"{folder}/trees"))


def fit_trees(
    scaled: DataFrame, width: int, trees: int = 20, depth: int = 5
) -> tuple[TreeRegressor, LossHistory]:
    """Fit boosted trees on squared error. Return the regressor and the loss after each tree."""
    train_df = checkpoint(
        _with_vector(_limit_partition_size(scaled)).select("_vector", "label")
    )
    ensemble = GBTRegressor(
        featuresCol="_vector",
        predictionCol="output",
        maxIter=trees,
        maxDepth=depth,
        seed=0,
    ).fit(train_df)
    losses = ensemble.evaluateEachIteration(train_df, "squared")
    return TreeRegressor(ensemble), list(enumerate(losses, start=1))


def _limit_partition_size(scaled: DataFrame) -> DataFrame:
    """Repartition the examples if any partition has more than ``TASK_ROWS`` rows.

    Spark ML samples split candidates by row position, so new partitions are sorted for determinism.
    """
    partition_sizes = scaled.groupBy(spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows or max_partition_rows <= TASK_ROWS:
        return scaled
    parallelism = scaled.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(total_rows / (parallelism * TASK_ROWS))
    return scaled.repartition(num_partitions, "key").sortWithinPartitions("key")


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vector", array_to_vector(col("inputs")))
