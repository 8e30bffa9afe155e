"""Yearly study: school-level results in municipalities, grouped by school year."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.columns import CRIME_MEASURES, MEASURES, TARGET
from chalkline.jobs import job
from chalkline.operators.correlation import (
    as_named_pairs,
    correlation_matrix,
    correlations,
    explained_variance,
)
from chalkline.operators.reshaping import pivot_mean
from chalkline.plans.studies.common import (
    IN_MUNICIPALITY,
    MIN_ROWS,
    SCHOOL_TOTALS,
    read_selection,
    parse_measures,
)
from chalkline.sources.storage import resolve_output_folder
from chalkline.sources.stored import save

SELECTION = SCHOOL_TOTALS | IN_MUNICIPALITY
BY_YEAR = ["school_year"]

# Measure pairs for the five key correlations.
KEY_PAIRS = (
    ("ratio", "pct_ccr"),
    ("ratio", "pct_l3"),
    ("ratio", "motor_vehicle_theft"),
    ("pct_l3", "larceny_theft"),
    ("pct_l3", "violent_crime_total"),
)


def compute_key_correlations(df: DataFrame) -> DataFrame:
    """Compute the key correlations per year from a filtered batch or streaming DataFrame."""
    corr_df = correlations(parse_measures(df), KEY_PAIRS, BY_YEAR)
    return as_named_pairs(corr_df, BY_YEAR, "measure_x", "measure_y")


@job
def yearly_correlation_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each year's correlation matrix of the education and crime measures."""
    matrices_df = correlation_matrix(
        parse_measures(_read_study_rows(spark, data_dir)), MEASURES, BY_YEAR
    )
    path = f"{resolve_output_folder(spark, out_dir)}/yearly_correlation_matrix"
    return save(matrices_df, path, partition_by=BY_YEAR).read()


@job
def yearly_key_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each year's five key correlations among pupil-teacher ratio, achievement and crime."""
    path = f"{resolve_output_folder(spark, out_dir)}/yearly_key_correlations"
    return save(
        compute_key_correlations(_read_study_rows(spark, data_dir)),
        path,
        partition_by=BY_YEAR,
    ).read()


@job
def correlation_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the key correlations as a time series with one row per year and one column per pair."""
    pivot_columns = {f"{x} vs {y}": f"{x}_vs_{y}" for x, y in KEY_PAIRS}
    trend_df = pivot_mean(
        compute_key_correlations(_read_study_rows(spark, data_dir)),
        BY_YEAR,
        "pair",
        "r",
        pivot_columns,
    )
    path = f"{resolve_output_folder(spark, out_dir)}/correlation_trend"
    return save(trend_df.orderBy(BY_YEAR), path).read()


@job
def crime_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's readiness variance explained by crime beyond the pupil-teacher ratio."""
    predictors_by_stage = {"r2_ratio": ["ratio"], "r2_with_crime": CRIME_MEASURES}
    df = parse_measures(_read_study_rows(spark, data_dir))
    return explained_variance(df, TARGET, predictors_by_stage, BY_YEAR, MIN_ROWS)


def _read_study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_selection(spark, data_dir, SELECTION, BY_YEAR)
