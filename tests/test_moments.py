"""Test the scaler and cross products computed in a single aggregation against NumPy."""

import numpy as np
import pytest

from chalkline.columns import FEATURES
from chalkline.models.moments import Moments
from chalkline.models.readiness import ReadinessModel
from chalkline.models.scaling import DEVIATION_FLOOR
from chalkline.sources.literals import create_small_dataframe


def generate_random_examples(spark, steps):
    """Return features with a large offset (the first is constant), targets and a DataFrame of both."""
    rng = np.random.default_rng(steps)
    features = rng.normal(2000, 1, (200, steps, len(FEATURES)))
    targets = rng.uniform(0, 100, 200)
    features[..., 0] = 0.1
    rows = list(zip(features.tolist(), targets.tolist(), strict=True))
    df = create_small_dataframe(
        spark, rows, "steps array<array<double>>, target double"
    )
    return features, targets, df.repartition(7)


@pytest.mark.parametrize("steps", [1, 3])
def test_scaler_and_cross_products_match_numpy(spark, steps):
    features, targets, examples_df = generate_random_examples(spark, steps)
    moments = Moments.of(examples_df, steps)
    scaler = moments.scaler()
    assert scaler.x_mean == pytest.approx(features.mean(axis=(0, 1)), rel=1e-12)
    assert scaler.x_std == pytest.approx(
        features.std(axis=(0, 1)) + DEVIATION_FLOOR, abs=1e-11
    )
    assert (scaler.y_mean, scaler.y_std) == pytest.approx(
        (targets.mean(), targets.std())
    )

    inputs = ((features - scaler.x_mean) / scaler.x_std).reshape(len(targets), -1)
    labels = (targets - scaler.y_mean) / scaler.y_std
    scaled = np.column_stack([inputs, np.ones(len(targets)), labels])
    cross_products = moments.mean_products(scaler)
    assert cross_products == pytest.approx(scaled.T @ scaled / len(targets), abs=1e-10)
    assert not cross_products[0].any()


@pytest.mark.parametrize("method", ["ridge", "linear_epochs"])
def test_linear_model_scans_training_data_once(spark, method):
    _, targets, examples_df = generate_random_examples(spark, 1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    model = ReadinessModel.fit(
        None, examples_df.mapInArrow(count_rows, examples_df.schema), 1, method
    )
    assert model.loss_history and rows_read.value == len(targets)
