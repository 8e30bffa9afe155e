"""Test model training against reference computations and by accuracy on held-out years."""

import math
import tracemalloc

import numpy as np
import pytest
from chalkline.models import lstm, network, trees
from chalkline.models.encoding import LabelIndex
from chalkline.plans.modelling import features, sql
from chalkline.sources.versions import get_latest_version_path
from tests.brute_force import ReferenceModel, table, target
from tests.support import query


def load_scaled_examples(data_dir):
    """Return the design matrix (39 features plus an intercept per school) and the targets."""
    steps = query(
        data_dir, f"FROM ({sql.SCALED_SEQUENCES}) ORDER BY school_code, school_year"
    )
    inputs = np.reshape(steps["scaled_features"].to_pylist(), (-1, 39))
    return np.c_[inputs, np.ones(len(inputs))], np.array(
        steps["scaled_target"].to_pylist()[::3]
    )


def targets(history, years):
    values = (target(row) for row in history if row["school_year"] in years)
    return np.array([value for value in values if value is not None])


def test_label_encoders_are_saved_with_training_years(spark, awkward_dir, tmp_path):
    encoder_rows = features.build_label_encoders(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    label_index = LabelIndex.load(
        spark, get_latest_version_path(spark, f"{tmp_path}/label_encoders")
    )
    assert label_index.years == [2021, 2022, 2023]
    assert sum(label_index.sizes.values()) == len(encoder_rows)
    assert "city" not in label_index.short_lists


@pytest.mark.parametrize(("count", "tasks"), [(400, 1), (1600, 4), (6400, 16)])
def test_tree_training_scales_partition_count_with_input_size(
    spark, monkeypatch, count, tasks
):
    original_fit = trees.GBTRegressor.fit
    partitions = []

    def spy_fit(regressor, train_df):
        partitions.extend(train_df.select("label").rdd.glom().collect())
        return original_fit(regressor, train_df)

    monkeypatch.setattr(trees.GBTRegressor, "fit", spy_fit)
    monkeypatch.setattr(trees, "TASK_ROWS", 500, raising=False)
    scaled_df = spark.range(0, count, 1, 1).selectExpr(
        "xxhash64(id) AS key", "array(double(id)) AS inputs", "double(id) AS label"
    )
    trees.fit_trees(scaled_df, 1, trees=1, depth=1)
    assert len(partitions) == tasks and max(map(len, partitions)) <= 500
    assert sorted(row.label for rows in partitions for row in rows) == list(
        range(count)
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.2, sum(lstm.SIZES))
    block = lstm.as_block(rng.normal(size=(5, 39)))
    labels = rng.normal(size=5)
    mask = lstm.dropout_mask(
        rng.integers(1 << 62, size=5), steps=3, dropout=0.2, seed=[2]
    )
    assert np.mean(mask == 0) == pytest.approx(0.2, abs=0.04)

    def evaluate(trial_weights):
        return lstm.squared_error_and_gradient(trial_weights, block, labels, mask)

    _, gradient = evaluate(weights)
    for tensor_index in range(len(lstm.SHAPES)):
        delta = np.zeros_like(weights)
        lstm.split_weights(delta)[tensor_index] += rng.normal(
            0, 1e-6, lstm.split_weights(delta)[tensor_index].shape
        )
        central_difference = (
            evaluate(weights + delta)[0] - evaluate(weights - delta)[0]
        ) / 2
        assert gradient @ delta == pytest.approx(central_difference, rel=1e-6)


def generate_random_block(rng, num_sequences):
    """Return random time steps, labels and a dropout mask for `num_sequences` sequences."""
    mask = lstm.dropout_mask(
        rng.integers(1 << 62, size=num_sequences), steps=3, dropout=0.2, seed=[2]
    )
    return (
        lstm.as_block(rng.normal(size=(num_sequences, 39))),
        rng.normal(size=num_sequences),
        mask,
    )


def test_network_accumulates_gradients_across_variable_size_blocks():
    rng = np.random.default_rng(4)
    weights = rng.normal(0, 0.2, sum(lstm.SIZES))
    full_block = generate_random_block(rng, 30)
    model = lstm.Network(weights)
    blocks = zip(
        *(np.split(array, [8, 16, 17], axis=-1) for array in full_block), strict=True
    )
    errors = [model.add_gradient(*block) for block in blocks]
    expected_error, expected_gradient = lstm.squared_error_and_gradient(
        weights, *full_block
    )
    assert sum(errors) == pytest.approx(expected_error, rel=1e-12)
    np.testing.assert_allclose(model.gradient(), expected_gradient, rtol=0, atol=1e-12)


def test_network_reuses_buffers_across_blocks():
    rng = np.random.default_rng(5)
    model = lstm.Network(rng.normal(0, 0.2, sum(lstm.SIZES)))
    block = generate_random_block(rng, 256)
    model.add_gradient(*block)
    tracemalloc.start()
    try:
        model.add_gradient(*block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    single_step_gates = np.empty((4 * lstm.UNITS, 256))
    assert peak_bytes < single_step_gates.nbytes


def test_network_training_with_dropout_is_independent_of_task_count(spark):
    inputs = np.random.default_rng(3).normal(size=(1100, 39))
    rows = [(row.tolist(), float(row[-1])) for row in inputs]
    scaled_df = spark.createDataFrame(rows, "inputs array<double>, label double")
    scaled_df = scaled_df.selectExpr("xxhash64(label) AS key", "*")

    def fit_weights(tasks, dropout=0.2):
        return network.fit_network(
            scaled_df, 39, epochs=8, dropout=dropout, tasks=tasks
        )[0].weights

    single_task_weights = fit_weights(tasks=1)
    for tasks in (4, 8):
        np.testing.assert_allclose(fit_weights(tasks), single_task_weights, atol=1e-5)
    assert np.abs(fit_weights(tasks=1, dropout=0.0) - single_task_weights).max() > 1e-3


def test_training_task_reads_batched_records_and_returns_float32(spark):
    examples_df = spark.range(0, 1500, 1, 2).selectExpr(
        "id AS key", "array_repeat(id / 1024, 39) AS inputs", "id / 512 AS label"
    )
    network.ship_package(spark)
    batches = network._to_block_rdd(examples_df).collect()
    assert len(batches) == 2
    blocks = [block for batch in batches for block in batch]
    keys, steps, labels = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*blocks, strict=True)
    )
    assert keys.tolist() == list(range(1500))
    assert (steps == keys / 1024).all() and (labels == keys / 512).all()

    weights = np.random.default_rng(6).normal(0, 0.1, sum(lstm.SIZES))
    (total,) = network._sum_error_and_gradient(
        weights.astype(np.float32), 0.2, [1], batches
    )
    mask = lstm.dropout_mask(keys, steps=3, dropout=0.2, seed=[1])
    expected = np.append(*lstm.squared_error_and_gradient(weights, steps, labels, mask))
    assert total.dtype == np.float32
    np.testing.assert_allclose(
        total / len(keys), expected / len(keys), rtol=1e-5, atol=1e-6
    )
