"""Area type study: the grade span analysis and highest-crime schools for each area type."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, desc, map_from_entries, struct

from chalkline.columns import CRIME_MEASURES, MEASURES
from chalkline.jobs import job
from chalkline.operators.correlation import (
    as_named_pairs,
    correlations,
    mean_absolute_correlation,
)
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import top_n_per_group
from chalkline.plans.studies.common import (
    ALL_TESTS,
    MIN_ROWS,
    compute_crime_correlations,
    select_crime_correlations,
    read_selection,
    parse_measures,
    write_report,
)
from chalkline.plans.studies.safety import SCHOOL_KEYS, compute_crime_levels
from chalkline.session import cached, checkpoint_concurrently
from chalkline.sources.storage import checkpoint

_SPAN_KEYS = ["area_type", "grade_span"]
_SUBJECT_KEYS = [*_SPAN_KEYS, "subject"]
_RANKING_KEYS = ["area_type", "crime"]


def compute_subject_correlations(df: DataFrame) -> DataFrame:
    """Compute crime-education correlations per area type, grade span and subject."""
    return compute_crime_correlations(df.dropna(subset=_SUBJECT_KEYS), _SUBJECT_KEYS)


def compute_span_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise correlations of all measures per area type and grade span."""
    pairs = list(product(MEASURES, repeat=2))
    return correlations(df.dropna(subset=_SPAN_KEYS), pairs, _SPAN_KEYS, MIN_ROWS)


def compute_subject_impact(corr_df: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_subject_correlations` to a mean absolute correlation per crime."""
    return mean_absolute_correlation(
        corr_df, ["area_type", "subject", "grade_span", "crime"]
    )


def compute_rate_and_impact(corr_df: DataFrame) -> DataFrame:
    """Aggregate grade span correlations to each crime's mean rate and mean absolute correlation."""
    return mean_absolute_correlation(
        corr_df, [*_SPAN_KEYS, "crime", "avg_crime_rate"]
    ).drop("defined_pairs")


def get_highest_crime_schools(df: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` school names by mean rate for each area type and crime."""
    rates_df = (
        compute_crime_levels(df)
        .where(col("n") >= MIN_ROWS)
        .unpivot([*SCHOOL_KEYS, "n"], list(CRIME_MEASURES), "crime", "avg_crime_rate")
    )
    top_df = top_n_per_group(
        rates_df, _RANKING_KEYS, [desc("avg_crime_rate"), "school_name"], places
    )
    return top_df.select(*_RANKING_KEYS, "place", "school_name", "avg_crime_rate", "n")


def build_impact_overlay(df: DataFrame, top_df: DataFrame) -> DataFrame:
    """Build a school-by-grade-span grid of mean absolute correlations per ranking in ``top_df``.

    Each grid covers the grade spans found for any of its schools; missing combinations are null.
    Measures only need to be parsed for the ranked schools.
    """
    matched_df = parse_measures(
        lookup_join(df, top_df.select(SCHOOL_KEYS), SCHOOL_KEYS, "left_semi")
    )
    keys = [*SCHOOL_KEYS, "grade_span"]
    impact_df = mean_absolute_correlation(
        compute_crime_correlations(matched_df.dropna(subset=keys), keys),
        [*keys, "crime"],
    )
    schools_df = top_df.select(*_RANKING_KEYS, "school_name")
    # Map size is bounded: at most one entry per school in the ranking.
    impact_by_school = map_from_entries(
        collect_list(struct("school_name", "avg_abs_correlation"))
    )
    spans_df = (
        impact_df.join(schools_df, schools_df.columns, "left_semi")
        .groupBy(*_RANKING_KEYS, "grade_span")
        .agg(impact_by_school.alias("by_name"))
    )
    return schools_df.join(spans_df, _RANKING_KEYS).selectExpr(
        *schools_df.columns,
        "grade_span",
        "try_element_at(by_name, school_name) AS avg_abs_correlation"
    )


@job
def area_type_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, places: int = 20
) -> DataFrame:
    """Write the six area type study tables from one scan and return the subject correlations."""
    with cached(parse_measures(_read_study_rows(spark, data_dir))) as df:
        subject_corr_df, span_corr_df, top_df = checkpoint_concurrently(
            compute_subject_correlations(df),
            compute_span_correlations(df),
            get_highest_crime_schools(df, places),
        )
        tables = {
            "area_type_correlations": as_named_pairs(
                subject_corr_df, _SUBJECT_KEYS, "edu_metric", "crime"
            ),
            "area_type_correlation_matrix": span_corr_df.drop("mean_x"),
            "area_type_crime_impact": compute_subject_impact(subject_corr_df),
            "crime_rate_vs_impact": compute_rate_and_impact(
                select_crime_correlations(span_corr_df)
            ),
            "top_crime_schools": top_df,
            "top_crime_schools_overlay": build_impact_overlay(df, top_df),
        }
        return write_report(spark, out_dir, tables, "area_type")[
            "area_type_correlations"
        ].read()


@job
def area_type_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the eight measures per area type and grade span."""
    return compute_span_correlations(
        parse_measures(_read_study_rows(spark, data_dir))
    ).drop("mean_x")


@job
def area_type_crime_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each crime's correlation with education per area type, subject and grade span."""
    return compute_subject_impact(
        compute_subject_correlations(parse_measures(_read_study_rows(spark, data_dir)))
    )


@job
def crime_rate_vs_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crime's mean rate and correlation with education per area type and grade span."""
    df = parse_measures(_read_study_rows(spark, data_dir)).dropna(subset=_SPAN_KEYS)
    return compute_rate_and_impact(compute_crime_correlations(df, _SPAN_KEYS))


@job
def top_crime_schools(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Return the school names with the highest mean rate per area type and crime measure."""
    return get_highest_crime_schools(
        parse_measures(_read_study_rows(spark, data_dir)), places
    )


@job
def top_crime_schools_overlay(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Summarize each crime's correlation with education per grade span for its top-ranked schools."""
    df = _read_study_rows(spark, data_dir)
    return build_impact_overlay(
        df, checkpoint(get_highest_crime_schools(parse_measures(df), places))
    )


def _read_study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_selection(spark, data_dir, ALL_TESTS).where("area_type IS NOT NULL")
