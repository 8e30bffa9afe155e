"""Prediction form jobs: school selection, default values and batch scoring of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, min_by

from chalkline.columns import COHORT_KEY, LATEST_YEAR, MEASURED_FEATURES
from chalkline.functions.text import display_label
from chalkline.jobs import job
from chalkline.models.evaluation import with_residual
from chalkline.models.registry import load_serving_model
from chalkline.operators.cleaning import parse_numeric_columns, where_equal
from chalkline.operators.joins import lookup, lookup_join
from chalkline.operators.ranking import with_row_number
from chalkline.plans.dashboard.common import school_facts
from chalkline.sources.tables import read_recent_years, read_table

# Defaults for numeric fields that are missing from both the request and the school's data.
FALLBACKS = dict.fromkeys(MEASURED_FEATURES, 0.0) | {"ratio": 15.0}

# Inclusive range of school years allowed in a request.
YEAR_RANGE = (2000, 2100)

_DEFAULTED_COLUMNS = ("county", "city", *MEASURED_FEATURES)


def complete_requests(requests_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Deduplicate requests and fill nulls from the school's latest data, then from ``FALLBACKS``.

    Retries are assumed to match the original request in every column except ``requested_at``.
    ``school_found`` indicates whether the school is known.
    """
    defaults_df = parse_numeric_columns(
        school_facts(history_df, _DEFAULTED_COLUMNS), MEASURED_FEATURES
    ).selectExpr(
        "school_code", *(f"{name} AS default_{name}" for name in _DEFAULTED_COLUMNS)
    )
    deduped_df = parse_numeric_columns(
        requests_df.drop("requested_at").distinct(), MEASURED_FEATURES
    )
    return (
        lookup(deduped_df, defaults_df, ["school_code"], flag="school_found")
        .withColumns(
            {
                name: expr(f"coalesce({name}, default_{name})")
                for name in _DEFAULTED_COLUMNS
            }
        )
        .select(*deduped_df.columns, "school_found")
        .fillna(FALLBACKS | {"school_year": LATEST_YEAR})
    )


@job
def school_picker_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted list of schools and display labels for the school picker.

    Until the latest year is merged, fall back to schools with published predictions, leaving
    their names empty.
    """
    history_df = read_recent_years(spark, data_dir)
    if where_equal(history_df, school_year=LATEST_YEAR).isEmpty():
        codes_df = read_table(spark, data_dir, "published_predictions").select(
            "school_code"
        )
        schools_df = codes_df.dropna().distinct().withColumn("school_name", lit(""))
    else:
        schools_df = school_facts(history_df, ["school_name"])
    label = display_label(col("school_code"), col("school_name"))
    return with_row_number(schools_df, ["school_code"]).select(
        "school_code", "school_name", label.alias("display_label"), "place"
    )


@job
def fill_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each request's missing fields from its school's latest data or fixed fallbacks."""
    requests_df = _load_completed_requests(spark, data_dir)
    return requests_df.select(
        "request_id", "school_found", "school_year", *_DEFAULTED_COLUMNS
    )


@job
def predict_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the completed requests with the serving model and join any published actuals.

    Requests for a year outside ``YEAR_RANGE`` are dropped.
    """
    model = load_serving_model(spark, data_dir, model_dir)
    requests_df = _load_completed_requests(spark, data_dir).where(
        col("school_year").between(*YEAR_RANGE)
    )
    predictions_df = model.score_rows(requests_df).select(
        "request_id", *COHORT_KEY, "predicted_pct_ccr"
    )
    actuals_df = (
        read_table(spark, data_dir, "published_predictions")
        .groupBy(*COHORT_KEY)
        .agg(min_by("actual_pct_ccr", "prediction_id").alias("actual_pct_ccr"))
    )
    return with_residual(lookup_join(predictions_df, actuals_df, COHORT_KEY)).select(
        "request_id", "predicted_pct_ccr", "actual_pct_ccr", "residual"
    )


def _load_completed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = read_table(spark, data_dir, "score_requests")
    return complete_requests(requests_df, read_recent_years(spark, data_dir))
