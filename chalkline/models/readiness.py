"""End-to-end readiness model that bundles a feature encoder, a scaler and a regressor."""

from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from chalkline.columns import FEATURES, TRAINING_YEARS
from chalkline.models.adam import LossHistory
from chalkline.models.encoding import FeatureEncoder
from chalkline.models.examples import to_single_step_examples
from chalkline.models.linear import LinearRegressor, fit_by_epochs, fit_ridge
from chalkline.models.moments import Moments
from chalkline.models.network import RecurrentRegressor, fit_network
from chalkline.models.scaling import Scaler
from chalkline.models.trees import TreeRegressor, fit_trees
from chalkline.sources import storage
from chalkline.sources.versions import get_latest_version_path, new_version

Regressor = LinearRegressor | TreeRegressor | RecurrentRegressor

# Trainers that fit a regressor from the second moments (mean products) of the scaled examples.
_MOMENT_TRAINERS = {"ridge": fit_ridge, "linear_epochs": fit_by_epochs}
# Trainers that take rows of ``key``, scaled ``inputs`` and ``label``, plus the input width.
_ROW_TRAINERS = {"trees": fit_trees, "network": fit_network}

METHODS = (*_MOMENT_TRAINERS, *_ROW_TRAINERS)

_REGRESSORS = {
    cls.__name__: cls for cls in (LinearRegressor, TreeRegressor, RecurrentRegressor)
}


@dataclass(frozen=True)
class ReadinessModel:
    """Predicts the percentage of students who are college and career ready.

    Nothing is refitted during scoring, so a prediction depends only on its row and the model.
    """

    encoder: FeatureEncoder
    scaler: Scaler
    regressor: Regressor
    loss_history: LossHistory = field(default_factory=list)
    fitted_steps: int = len(TRAINING_YEARS)

    @classmethod
    def fit(
        cls,
        encoder: FeatureEncoder,
        examples: DataFrame,
        steps: int,
        method: str,
        **options,
    ) -> Self:
        """Fit the scaler and a regressor on sequences of length ``steps`` encoded by ``encoder``.

        Linear methods need a single pass over the data. If ``examples`` is empty, the model has
        no loss history and always predicts 0.
        """
        if method not in METHODS:
            raise ValueError(
                f"method must be one of {', '.join(METHODS)}, not {method!r}."
            )
        width = steps * len(FEATURES)
        moments = Moments.of(examples, steps)
        if moments is None:
            return cls(
                encoder,
                Scaler(),
                LinearRegressor([0.0] * width, 0.0),
                fitted_steps=steps,
            )
        scaler = moments.scaler()
        if method in _MOMENT_TRAINERS:
            fit_result = _MOMENT_TRAINERS[method](
                moments.mean_products(scaler), **options
            )
            return cls(encoder, scaler, *fit_result, fitted_steps=steps)
        id_column = "row_id" if "row_id" in examples.columns else "school_code"
        scaled_df = examples.select(
            xxhash64(id_column).alias("key"),
            scaler.inputs(steps).alias("inputs"),
            scaler.scale_target(col("target")).alias("label"),
        )
        fit_result = _ROW_TRAINERS[method](scaled_df, width, **options)
        return cls(encoder, scaler, *fit_result, fitted_steps=steps)

    def score_sequences(
        self, examples: DataFrame, steps: int = len(TRAINING_YEARS)
    ) -> DataFrame:
        """Add ``predicted_pct_ccr`` to examples with sequence length ``steps``."""
        return self._score(examples, steps)

    def score_rows(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_pct_ccr``, scoring each raw row as one time step. Supports streaming."""
        return self._score(to_single_step_examples(self.encoder.encode(df)), steps=1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all components as one new version, so readers never see a mix of old and new."""
        metadata = {
            "regressor": type(self.regressor).__name__,
            "loss_history": self.loss_history,
            "fitted_steps": self.fitted_steps,
        }
        with new_version(spark, path) as folder:
            self.encoder.save(folder)
            self.scaler.save(spark, folder)
            self.regressor.save(spark, folder)
            storage.write_json(spark, f"{folder}/training.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version written to ``path`` by :meth:`save`."""
        folder = get_latest_version_path(spark, path)
        metadata = storage.read_json(spark, f"{folder}/training.json")
        return cls(
            FeatureEncoder.load(spark, folder),
            Scaler.load(spark, folder),
            _REGRESSORS[metadata["regressor"]].load(spark, folder),
            [tuple(entry) for entry in metadata["loss_history"]],
            metadata["fitted_steps"],
        )

    def _score(self, examples: DataFrame, steps: int) -> DataFrame:
        if steps != self.fitted_steps and not isinstance(
            self.regressor, RecurrentRegressor
        ):
            raise ValueError(
                f"This model takes sequences of {self.fitted_steps}, not {steps}."
            )
        return (
            self.regressor.predict(
                examples.withColumn("inputs", self.scaler.inputs(steps))
            )
            .withColumn("predicted_pct_ccr", self.scaler.restore_target(col("output")))
            .drop("inputs", "output")
        )
