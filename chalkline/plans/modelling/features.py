"""Target and feature preparation. Encoders and means are fitted on the training years only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, count, desc, posexplode

from chalkline.columns import (
    CATEGORICAL_FEATURES,
    LATEST_YEAR,
    MEASURED_FEATURES,
    MODEL_YEARS,
    TARGET,
    TRAINING_YEARS,
)
from chalkline.functions.numbers import is_censored
from chalkline.jobs import job
from chalkline.models.encoding import (
    INDEX_COLUMNS,
    FeatureEncoder,
    LabelIndex,
    fit_means,
    impute,
)
from chalkline.models.examples import get_labelled_rows, with_target
from chalkline.sources.storage import resolve_output_folder
from chalkline.sources.tables import read_recent_years, read_table
from chalkline.sources.versions import new_version


def read_labelled_history(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> DataFrame:
    """Read the history rows with a non-null target for the given years."""
    return get_labelled_rows(read_recent_years(spark, data_dir), years)


@job
def clean_readiness_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readiness percentage into a numeric target and flag censored values."""
    history = with_target(read_table(spark, data_dir, "cohort_years"))
    censored = is_censored(TARGET).alias("censored")
    return history.select("row_id", "school_year", "school_code", "target", censored)


@job
def build_label_encoders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the label-to-index mappings for the five categorical features."""
    label_index = LabelIndex.fit(
        read_labelled_history(spark, data_dir, TRAINING_YEARS), TRAINING_YEARS
    )
    with new_version(
        spark, f"{resolve_output_folder(spark, out_dir)}/label_encoders"
    ) as version_dir:
        label_index.save(version_dir)
    return LabelIndex.load(spark, version_dir).table


@job
def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the latest year's labels with the training mappings; unseen labels share an index."""
    history = read_labelled_history(spark, data_dir, MODEL_YEARS)
    label_index = LabelIndex.fit(history, TRAINING_YEARS)
    latest_year_df = history.where(col("school_year") == LATEST_YEAR)
    return label_index.encode(latest_year_df).select("row_id", *INDEX_COLUMNS)


@job
def encoder_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest saved model's label mappings with refitted ones to detect drift."""
    rebuilt_labels = LabelIndex.fit(
        read_labelled_history(spark, data_dir, TRAINING_YEARS), TRAINING_YEARS
    ).table
    saved_labels = (
        read_table(spark, data_dir, "saved_models")
        .selectExpr(
            "model_id", *(f"{name}_labels AS {name}" for name in CATEGORICAL_FEATURES)
        )
        .orderBy(desc("model_id"))
        .limit(1)
        .unpivot([], list(CATEGORICAL_FEATURES), "feature", "labels")
        .select("feature", posexplode("labels").alias("saved_index", "label"))
    )
    return rebuilt_labels.join(saved_labels, ["feature", "label"], "full").selectExpr(
        "feature",
        "label",
        "coalesce(label_count, 0) AS label_count",
        "label_index AS rebuilt_index",
        "saved_index",
        """CASE WHEN saved_index IS NULL THEN 'new'
                WHEN label_index IS NULL THEN 'gone'
                WHEN label_index = saved_index THEN 'same'
                ELSE 'moved' END AS status""",
    )


@job
def impute_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in both training and scoring rows with the training means."""
    history = read_labelled_history(spark, data_dir, MODEL_YEARS)
    means = fit_means(history, TRAINING_YEARS)
    return impute(history, {name: means[name] for name in MEASURED_FEATURES}).select(
        "row_id", "school_year", *MEASURED_FEATURES, "imputed_cells"
    )


@job
def assemble_feature_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the encoder, then reload it to vectorize the training and scoring rows."""
    history = read_labelled_history(spark, data_dir, MODEL_YEARS)
    with new_version(
        spark, f"{resolve_output_folder(spark, out_dir)}/feature_encoder"
    ) as version_dir:
        FeatureEncoder.fit(history, TRAINING_YEARS).save(version_dir)
    vectors = FeatureEncoder.load(spark, version_dir).encode(history)
    return vectors.selectExpr(
        "row_id", "int(school_year) AS school_year", "school_code", "features", "target"
    )


@job
def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct school codes, names, counties and cities per year to size a training run.

    The HyperLogLog++ sketches have about 1% standard error and a fixed size at any cardinality.
    """
    columns = ["school_code", "school_name", "county", "city"]
    return (
        read_table(spark, data_dir, "cohort_years")
        .unpivot("school_year", columns, "column_name", "value")
        .groupBy("school_year", "column_name")
        .agg(
            count("value").alias("filled_rows"),
            approx_count_distinct("value", rsd=0.0125).alias("approx_distinct"),
        )
    )
