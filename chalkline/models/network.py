"""LSTM inference in Arrow batches and data-parallel training on Spark."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf

from chalkline.models import adam, lstm
from chalkline.session import ship_package
from chalkline.sources import storage

DROPOUT = 0.2

# Sequences per block, kept small so that intermediate arrays fit in the CPU cache.
BLOCK_ROWS = 256
# Maximum sequences per training task, about 80 MB.
TASK_ROWS = 500_000


class _Block(NamedTuple):
    keys: np.ndarray
    steps: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class RecurrentRegressor:
    """A fixed-size, two-layer LSTM whose roughly 53,000 weights are shipped in the task closure."""

    weights: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``output`` for each row. All ``inputs`` must have the same length."""
        ship_package(df.sparkSession)
        weights = self.weights

        @arrow_udf("double")
        def lstm_output(inputs: pa.Array) -> pa.Array:
            network = lstm.Network(weights)
            predictions = np.empty(len(inputs))
            for start in range(0, len(inputs), BLOCK_ROWS):
                chunk = inputs.slice(start, BLOCK_ROWS)
                block = lstm.as_block(
                    chunk.flatten().to_numpy().reshape(len(chunk), -1)
                )
                predictions[start : start + BLOCK_ROWS] = network.outputs(block)
            return pa.array(predictions)

        return df.withColumn("output", lstm_output("inputs"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights as JSON."""
        storage.write_json(spark, f"{path}/weights.json", self.weights.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a regressor from a directory written by :meth:`save`."""
        return cls(np.array(storage.read_json(spark, f"{path}/weights.json")))


def fit_network(
    scaled: DataFrame,
    width: int,
    epochs: int = adam.EPOCHS,
    dropout: float = DROPOUT,
    seed: int = 0,
    tasks: int | None = None,
) -> tuple[RecurrentRegressor, adam.LossHistory]:
    """Train the LSTM on full-batch mean squared error, running one Spark job per epoch.

    Examples are packed into blocks and cached on the executors. Each epoch ships the weights to the
    tasks and sums their gradients with a tree reduction. If an executor is lost, its blocks are
    recomputed from a checkpoint. Dropout is determined by the seed, the epoch and each example's
    ``key``, so the weights do not depend on the number of ``tasks``, which by default is derived
    from the row count and the available cores.
    """
    ship_package(scaled.sparkSession)
    train_df = storage.checkpoint(scaled.select("key", "inputs", "label"))
    num_rows = train_df.count()
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    tasks = tasks or max(
        min(num_cores, num_rows // BLOCK_ROWS + 1), num_rows // TASK_ROWS + 1
    )
    blocks = _to_block_rdd(train_df.repartition(tasks)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    # Choose the tree depth so that each node combines at most 64 partial sums.
    depth = max(math.ceil(math.log(tasks, 64)), 1)

    def compute_loss_and_gradient(
        weights: np.ndarray, epoch: int
    ) -> tuple[float, np.ndarray]:
        task = partial(
            _sum_error_and_gradient, weights.astype(np.float32), dropout, [seed, epoch]
        )
        partial_sums = blocks.mapPartitions(task)
        total = (
            partial_sums.treeReduce(np.add, depth)
            if depth > 1
            else partial_sums.reduce(np.add)
        )
        means = total.astype(float) / max(num_rows, 1)
        return means[0], means[1:]

    bound = 1 / math.sqrt(lstm.UNITS)
    initial_weights = np.random.default_rng(seed).uniform(
        -bound, bound, sum(lstm.SIZES)
    )
    try:
        weights, history = adam.minimise(
            compute_loss_and_gradient, initial_weights, epochs
        )
    finally:
        blocks.unpersist()
    return RecurrentRegressor(weights), history


def _sum_error_and_gradient(
    weights: np.ndarray,
    dropout: float,
    seed: list[int],
    batches: Iterable[list[_Block]],
) -> list[np.ndarray]:
    """Return a partition's squared error followed by its gradient, in the dtype of the weights."""
    network = lstm.Network(weights)
    squared_error = 0.0
    for keys, steps, labels in chain.from_iterable(batches):
        mask = lstm.dropout_mask(keys, len(steps), dropout, seed)
        squared_error += network.add_gradient(steps, labels, mask)
    return [np.insert(network.gradient(), 0, squared_error)]


def _to_block_rdd(examples_df: DataFrame) -> RDD[list[_Block]]:
    """Pack the examples into an RDD of blocks.

    An RDD can cache NumPy arrays, which avoids converting the data every epoch. Each record holds
    all blocks of an Arrow batch, because transferring many small records to Python is slow.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, inputs, labels = batch.columns
            columns = [
                [array.to_numpy().tobytes()]
                for array in (keys, inputs.flatten(), labels)
            ]
            yield pa.record_batch(columns, names=_Block._fields)

    def unpack(row: Row) -> list[_Block]:
        keys = np.frombuffer(row[0], np.int64)
        inputs, labels = (
            np.frombuffer(buffer).astype(np.float32) for buffer in row[1:]
        )
        inputs = inputs.reshape(len(keys), -1)
        spans = (
            slice(start, start + BLOCK_ROWS)
            for start in range(0, len(keys), BLOCK_ROWS)
        )
        return [
            _Block(keys[span], lstm.as_block(inputs[span]), labels[span])
            for span in spans
        ]

    return examples_df.mapInArrow(
        pack, "keys binary, steps binary, labels binary"
    ).rdd.map(unpack)
