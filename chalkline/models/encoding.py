"""Feature encoding with imputation means and label indexes that are fitted once and reused."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    expr,
    map_from_arrays,
    nullifzero,
)

from chalkline.columns import FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from chalkline.functions.aggregates import steady_mean
from chalkline.functions.arrays import constant_array
from chalkline.operators.cleaning import parse_numeric_columns
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import with_row_number
from chalkline.session import run_concurrently
from chalkline.sources import storage

INDEX_COLUMNS = tuple(f"{feature}_index" for feature in CATEGORICAL_FEATURES)

# Features with at most this many labels are encoded with an array literal to avoid a join.
SHORT_LIST_LIMIT = 128

_LABEL_INDEX_SCHEMA = (
    "feature string, label string, label_count bigint, label_index int"
)


@dataclass(frozen=True)
class LabelIndex:
    """Label-to-index mapping for the categorical features. Null is treated as the label ``''``.

    Attributes:
        table: each ``feature``'s ``label``, ``label_count`` and ``label_index``. City cardinality
            grows with the data, so labels are kept in a DataFrame rather than a ``StringIndexer``.
        sizes: the cardinality of each feature, which is also the index assigned to unseen labels.
        short_lists: the labels of each low-cardinality feature, in index order.
        years: the years the index was fitted on, if known.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    short_lists: Mapping[str, Sequence[str]]
    years: Sequence[int] = ()

    @classmethod
    def fit(cls, df: DataFrame, years: Sequence[int]) -> Self:
        """Index each feature's labels in the given years by descending frequency, then by label."""
        counts_df = (
            df.where(col("school_year").isin(*years))
            .unpivot([], list(CATEGORICAL_FEATURES), "feature", "label")
            .fillna({"label": ""})
            .groupBy("feature", "label")
            .agg(count("*").alias("label_count"))
        )
        ranked_df = with_row_number(
            counts_df, ["feature", desc("label_count"), "label"]
        )
        offsets = dict.fromkeys(CATEGORICAL_FEATURES, 0)
        sizes = dict.fromkeys(CATEGORICAL_FEATURES, 0)
        ranges_df = ranked_df.groupBy("feature").agg(F.min("place"), count("*"))
        for feature, offset, size in ranges_df.collect():
            offsets[feature], sizes[feature] = offset, size
        offset = map_from_arrays(
            constant_array(offsets.keys(), "string"),
            constant_array(offsets.values(), "bigint"),
        )[col("feature")]
        table = ranked_df.withColumn(
            "label_index", (col("place") - offset).cast("int")
        ).drop("place")

        short_lists = {
            name: [""] * size
            for name, size in sizes.items()
            if size <= SHORT_LIST_LIMIT
        }
        for row in table.where(col("feature").isin(*short_lists)).collect():
            short_lists[row.feature][row.label_index] = row.label
        return cls(table, sizes, short_lists, list(years))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``<feature>_index`` columns and a per-row count of ``unknown_labels``."""
        index_exprs = {}
        for feature, column in zip(CATEGORICAL_FEATURES, INDEX_COLUMNS, strict=True):
            label = expr(f"coalesce({feature}, '')")
            if feature in self.short_lists:
                labels = constant_array(self.short_lists[feature], "string")
                index_exprs[column] = (
                    nullifzero(array_position(labels, label)) - 1
                ).cast("int")
            else:
                lookup_df = self.table.where(col("feature") == feature).selectExpr(
                    "label AS _label", f"label_index AS {column}"
                )
                keyed_df = df.withColumn("_label", label)
                df = lookup_join(keyed_df, lookup_df, ["_label"]).drop("_label")
        unknown_indexes = {
            f"{feature}_index": size for feature, size in self.sizes.items()
        }
        return _fill_and_count(
            df.withColumns(index_exprs), unknown_indexes, "unknown_labels"
        )

    def save(self, path: str) -> None:
        """Save the index along with the model's feature count and the years it was fitted on."""
        self.table.write.parquet(f"{path}/labels")
        metadata = {
            "feature_count": len(FEATURES),
            "years": self.years,
            "sizes": self.sizes,
            "short_lists": self.short_lists,
        }
        storage.write_json(self.table.sparkSession, f"{path}/labels.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index from a directory written by :meth:`save`."""
        metadata = storage.read_json(spark, f"{path}/labels.json")
        if metadata.pop("feature_count") != len(FEATURES):
            raise ValueError(
                f"The labels in {path} belong to a model with other features."
            )
        table = spark.read.schema(_LABEL_INDEX_SCHEMA).parquet(
            storage.escape_glob(f"{path}/labels")
        )
        return cls(table, **metadata)


def fit_means(df: DataFrame, years: Sequence[int]) -> dict[str, float]:
    """Return each numeric feature's mean over the given years, or 0 if it has no valid values."""
    parsed_df = parse_numeric_columns(
        df.where(col("school_year").isin(*years)), NUMERIC_FEATURES
    )
    (means,) = parsed_df.agg(*map(steady_mean, NUMERIC_FEATURES)).collect()
    return {
        name: mean or 0.0 for name, mean in zip(NUMERIC_FEATURES, means, strict=True)
    }


def impute(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Parse the columns as numbers, fill nulls with means, and add an ``imputed_cells`` count."""
    return _fill_and_count(
        parse_numeric_columns(df, list(means)), means, "imputed_cells"
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """The fitted means and label index used to encode a raw row as a vector of 13 features."""

    means: Mapping[str, float]
    labels: LabelIndex

    @classmethod
    def fit(cls, df: DataFrame, years: Sequence[int]) -> Self:
        """Fit the encoder using only rows from the given years."""
        jobs = (lambda: fit_means(df, years), lambda: LabelIndex.fit(df, years))
        return cls(*run_concurrently(df.sparkSession, *jobs))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add an unscaled ``features`` array with no nulls. Supports streaming DataFrames."""
        features_sql = ", ".join(
            f"double({name})" for name in NUMERIC_FEATURES + INDEX_COLUMNS
        )
        encoded_df = self.labels.encode(impute(df, self.means))
        return encoded_df.withColumn("features", expr(f"array({features_sql})"))

    def save(self, path: str) -> None:
        """Save the means and the label index."""
        self.labels.save(path)
        storage.write_json(
            self.labels.table.sparkSession, f"{path}/means.json", self.means
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder from a directory written by :meth:`save`."""
        return cls(
            storage.read_json(spark, f"{path}/means.json"), LabelIndex.load(spark, path)
        )


def _fill_and_count(
    df: DataFrame, fill_values: Mapping[str, float], count_col: str
) -> DataFrame:
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in fill_values)
    return df.withColumn(count_col, expr(null_count_sql)).fillna(dict(fill_values))
