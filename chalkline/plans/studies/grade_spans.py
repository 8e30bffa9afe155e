"""Grade span study: results in municipalities, grouped by subject and school grade span."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.columns import CRIME_MEASURES, MEASURES
from chalkline.jobs import job
from chalkline.operators.correlation import (
    correlation_matrix,
    mean_absolute_correlation,
)
from chalkline.operators.reshaping import pivot_mean
from chalkline.plans.studies.common import (
    ALL_TESTS,
    IN_MUNICIPALITY,
    MIN_ROWS,
    compute_crime_correlations,
    read_selection,
    parse_measures,
    write_report,
)
from chalkline.session import cached, checkpoint_concurrently

_GROUP_KEYS = ["subject", "grade_span"]


def compute_subject_correlations(df: DataFrame) -> DataFrame:
    """Correlate each ``crime`` with each ``edu_metric`` per subject and grade span."""
    return compute_crime_correlations(df.dropna(subset=_GROUP_KEYS), _GROUP_KEYS).drop(
        "avg_crime_rate"
    )


def compute_span_matrices(df: DataFrame) -> DataFrame:
    """Compute the correlation matrix for each grade span across all subjects."""
    return correlation_matrix(
        df.dropna(subset="grade_span"), MEASURES, ["grade_span"], MIN_ROWS
    )


def compute_subject_impact(corr_df: DataFrame) -> DataFrame:
    """Pivot :func:`compute_subject_correlations` to one mean absolute correlation column per crime."""
    impact_df = mean_absolute_correlation(corr_df, [*_GROUP_KEYS, "crime"]).where(
        "defined_pairs > 0"
    )
    pivot_columns = {crime: crime for crime in CRIME_MEASURES}
    return pivot_mean(
        impact_df, _GROUP_KEYS, "crime", "avg_abs_correlation", pivot_columns
    )


@job
def gradespan_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three grade span study tables from one scan and return the correlations."""
    with cached(_read_study_rows(spark, data_dir)) as df:
        corr_df, matrices_df = checkpoint_concurrently(
            compute_subject_correlations(df), compute_span_matrices(df)
        )
    tables = {
        "gradespan_correlations": corr_df,
        "gradespan_correlation_matrix": matrices_df,
        "gradespan_crime_impact": compute_subject_impact(corr_df),
    }
    return write_report(spark, out_dir, tables, "subject")[
        "gradespan_correlations"
    ].read()


@job
def gradespan_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the eight measures for each grade span."""
    return compute_span_matrices(_read_study_rows(spark, data_dir))


@job
def gradespan_crime_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each crime's correlation with education per subject and grade span."""
    return compute_subject_impact(
        compute_subject_correlations(_read_study_rows(spark, data_dir))
    )


def _read_study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_measures(
        read_selection(spark, data_dir, ALL_TESTS | IN_MUNICIPALITY, _GROUP_KEYS)
    )
