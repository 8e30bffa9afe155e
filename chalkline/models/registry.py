"""Model registry: ``saved_models`` has one row per recurrent network, with its labels and scaler.

Label lists grow with the data, so they are built and read in Spark. Only the weights, the scaler
and lists of at most ``SHORT_LIST_LIMIT`` labels are collected to the driver.
"""

from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from chalkline.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from chalkline.functions.arrays import constant_array
from chalkline.models import lstm
from chalkline.models.encoding import SHORT_LIST_LIMIT, FeatureEncoder, LabelIndex
from chalkline.models.network import RecurrentRegressor
from chalkline.models.readiness import ReadinessModel
from chalkline.models.scaling import Scaler
from chalkline.sources.tables import read_parquet_table, read_table, get_stored_table

_LABEL_LIST_COLUMNS = {feature: f"{feature}_labels" for feature in CATEGORICAL_FEATURES}


def load_serving_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> ReadinessModel:
    """Load the trained model from ``model_dir`` if given, otherwise the current network.

    The current network is the one with the highest ``model_id`` in ``saved_models``.
    """
    if model_dir:
        return ReadinessModel.load(spark, model_dir)
    saved_models = read_table(spark, data_dir, "saved_models")
    row = _drop_long_label_lists(saved_models).orderBy(desc("model_id")).first()
    if row is None:
        raise ValueError("There is no saved model.")
    return _model_from_row(row, saved_models)


def load_all_models(saved_models: DataFrame) -> dict[int, ReadinessModel]:
    """Load all networks, keyed by ID. With one row per training run, collecting is safe."""
    rows = _drop_long_label_lists(saved_models).collect()
    return {row.model_id: _model_from_row(row, saved_models) for row in rows}


def register_model(model: ReadinessModel, folder: str) -> int:
    """Append a network to the registry in ``folder``, making it current, and return its new ID."""
    labels_df = model.encoder.labels.table
    spark = labels_df.sparkSession
    last_id = (
        read_parquet_table(spark, folder, "saved_models")
        .agg(F.max("model_id"))
        .first()[0]
    )
    values = asdict(model.scaler) | {"model_id": (last_id or 0) + 1}
    for name, weights in zip(
        lstm.SHAPES, lstm.split_weights(model.regressor.weights), strict=True
    ):
        values[name] = (
            weights.item() if name == "out_bias" else weights.ravel().tolist()
        )

    def collect_labels(feature: str) -> Column:
        entry = when(col("feature") == feature, struct("label_index", "label"))
        return sort_array(collect_list(entry))["label"].alias(
            _LABEL_LIST_COLUMNS[feature]
        )

    literals = {
        name: constant_array(value, "double") if isinstance(value, list) else lit(value)
        for name, value in values.items()
    }
    table = get_stored_table(spark, folder, "saved_models")
    table.append(
        labels_df.agg(*map(collect_labels, _LABEL_LIST_COLUMNS))
        .withColumns(literals)
        .to(table.schema)
    )
    return values["model_id"]


def _drop_long_label_lists(saved_models: DataFrame) -> DataFrame:
    short_lists = {
        name: when(size(name) <= SHORT_LIST_LIMIT, col(name))
        for name in _LABEL_LIST_COLUMNS.values()
    }
    return saved_models.withColumns(
        short_lists | {"sizes": array(*map(size, _LABEL_LIST_COLUMNS.values()))}
    )


def _model_from_row(row: Row, saved_models: DataFrame) -> ReadinessModel:
    """Build a model from a registry row. Imputation means are not stored, so use the scaler's."""
    labels_df = (
        saved_models.where(col("model_id") == row.model_id)
        .unpivot(
            [],
            [col(name).alias(feature) for feature, name in _LABEL_LIST_COLUMNS.items()],
            "feature",
            "labels",
        )
        .select("feature", posexplode("labels").alias("label_index", "label"))
        .selectExpr("feature", "label", "bigint(NULL) AS label_count", "label_index")
    )
    short_lists = {
        feature: row[name]
        for feature, name in _LABEL_LIST_COLUMNS.items()
        if row[name] is not None
    }
    labels = LabelIndex(
        labels_df, dict(zip(_LABEL_LIST_COLUMNS, row.sizes, strict=True)), short_lists
    )
    return ReadinessModel(
        FeatureEncoder(dict(zip(NUMERIC_FEATURES, row.x_mean, strict=False)), labels),
        Scaler(row.x_mean, row.x_std, row.y_mean, row.y_std),
        RecurrentRegressor(np.hstack([row[name] for name in lstm.SHAPES])),
    )
