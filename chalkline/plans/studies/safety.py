"""Safety study: safest versus most dangerous schools, and counties versus cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
)

from chalkline.columns import CRIME_MEASURES, EDUCATION_MEASURES, MEASURES
from chalkline.functions.text import classify_by_keywords
from chalkline.jobs import job
from chalkline.operators.correlation import (
    as_named_pairs,
    correlation_matrix,
    mean_absolute_correlation,
)
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import top_n_per_group, with_group_row_number
from chalkline.operators.reshaping import compare_means, pivot_mean
from chalkline.plans.studies.common import (
    MIN_ROWS,
    SCHOOL_TOTALS,
    compute_crime_correlations,
    read_selection,
    parse_measures,
    write_report,
)
from chalkline.session import cached, checkpoint_concurrently
from chalkline.sources.storage import checkpoint

# Schools that share a name within an area type are aggregated together.
SCHOOL_KEYS = ["area_type", "school_name"]
SAFEST = "Safest"
MOST_DANGEROUS = "Most Dangerous"

# Keywords used to classify area types. An area type may match both classes or neither.
AREA_CLASSES = {
    "counties": ("County", "county"),
    "cities": ("Municipality", "municipality", "City", "city"),
}

_COHORT_SPAN_KEYS = ["area_type", "cohort", "grade_span"]


def compute_crime_levels(df: DataFrame) -> DataFrame:
    """Compute ``n``, each crime's mean and their sum ``total_crime`` per area type and school name."""
    return (
        df.dropna(subset=SCHOOL_KEYS)
        .groupBy(SCHOOL_KEYS)
        .agg(
            count("*").alias("n"),
            *(avg(crime).alias(crime) for crime in CRIME_MEASURES),
        )
        .withColumn("total_crime", expr(" + ".join(CRIME_MEASURES)))
    )


def select_safety_cohorts(df: DataFrame, cohort_size: int) -> DataFrame:
    """Return crime levels and ``cohort`` for each area type's safest and most dangerous schools.

    The cohorts overlap when an area type has few distinct school names.
    """
    levels_df = compute_crime_levels(df)
    sort_keys = ["total_crime", "school_name"]
    safest_df = top_n_per_group(levels_df, ["area_type"], sort_keys, cohort_size)
    most_dangerous_df = top_n_per_group(
        levels_df, ["area_type"], [desc(key) for key in sort_keys], cohort_size
    )
    return safest_df.withColumn("cohort", lit(SAFEST)).unionByName(
        most_dangerous_df.withColumn("cohort", lit(MOST_DANGEROUS))
    )


def join_cohorts(df: DataFrame, cohorts_df: DataFrame) -> DataFrame:
    """Join each row to every cohort its school is in, parsing measures only for matched rows."""
    return parse_measures(
        lookup_join(df, cohorts_df.select(*SCHOOL_KEYS, "cohort"), SCHOOL_KEYS, "inner")
    )


def unpivot_cohort_crime_levels(cohorts_df: DataFrame) -> DataFrame:
    """Unpivot crime levels to one row per cohort, school and crime measure."""
    id_columns = ["area_type", "cohort", "school_name"]
    levels_df = cohorts_df.unpivot(
        [*id_columns, "total_crime"], list(CRIME_MEASURES), "crime", "avg_rate"
    )
    return levels_df.select(*id_columns, "crime", "avg_rate", "total_crime")


def compute_cohort_means(members_df: DataFrame) -> DataFrame:
    """Average each education measure per area type, with one column per cohort."""
    pivot_columns = {SAFEST: "safest", MOST_DANGEROUS: "most_dangerous"}
    means_df = compare_means(
        members_df, EDUCATION_MEASURES, "cohort", pivot_columns, by=["area_type"]
    )
    return means_df.withColumnRenamed("measure", "edu_metric")


def compute_cohort_correlations(members_df: DataFrame) -> DataFrame:
    """Compute crime-education correlations per area type, cohort and grade span."""
    return compute_crime_correlations(
        members_df.dropna(subset="grade_span"), _COHORT_SPAN_KEYS
    )


def compute_cohort_impact(corr_df: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_cohort_correlations` to a mean absolute correlation per crime."""
    return mean_absolute_correlation(corr_df, [*_COHORT_SPAN_KEYS, "crime"]).drop(
        "defined_pairs"
    )


def format_cohort_pairs(corr_df: DataFrame) -> DataFrame:
    """Format the output of :func:`compute_cohort_correlations` as named pairs."""
    return as_named_pairs(corr_df, _COHORT_SPAN_KEYS, "edu_metric", "crime")


def compute_cohort_matrices(members_df: DataFrame) -> DataFrame:
    """Compute the correlation matrix for each area type and cohort."""
    return correlation_matrix(members_df, MEASURES, ["area_type", "cohort"], MIN_ROWS)


def compute_area_class_means(df: DataFrame) -> DataFrame:
    """Average each measure for counties and cities. The result is empty unless both have rows."""
    pivot_columns = {name: f"{name}_avg" for name in AREA_CLASSES}
    return compare_means(
        _explode_area_classes(df), MEASURES, "area_class", pivot_columns
    ).dropna()


def compute_area_class_correlations(df: DataFrame) -> DataFrame:
    """Compute crime-education correlations per area class and grade span.

    Small groups and null grade spans are kept because they still show that a class has rows.
    """
    return compute_crime_correlations(
        _explode_area_classes(df), ["area_class", "grade_span"], min_rows=1
    )


def compute_area_class_impact(corr_df: DataFrame) -> DataFrame:
    """Compute each crime's mean absolute correlation per grade span for counties and cities.

    Expects the checkpointed output of :func:`compute_area_class_correlations`. The result is empty
    unless both classes have rows.
    """
    class_count = corr_df.agg(count_distinct("area_class")).scalar()
    valid_df = corr_df.where(
        (class_count == len(AREA_CLASSES)) & (col("n") >= MIN_ROWS)
    )
    abs_corr_df = valid_df.dropna(subset=["grade_span", "r"]).withColumn(
        "strength", F.abs("r")
    )
    pivot_columns = {name: name for name in AREA_CLASSES}
    return pivot_mean(
        abs_corr_df, ["crime", "grade_span"], "area_class", "strength", pivot_columns
    )


@job
def safety_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cohort_size: int = 10,
) -> DataFrame:
    """Write the seven safety study tables from one scan and return the two cohorts."""
    with cached(parse_measures(_read_study_rows(spark, data_dir))) as df:
        cohorts_df, class_corr_df = checkpoint_concurrently(
            select_safety_cohorts(df, cohort_size), compute_area_class_correlations(df)
        )
        members_df = join_cohorts(df, cohorts_df)
        span_corr_df, matrices_df, means_df = checkpoint_concurrently(
            compute_cohort_correlations(members_df),
            compute_cohort_matrices(members_df),
            compute_cohort_means(members_df),
        )
        tables = {
            "safety_cohorts": unpivot_cohort_crime_levels(cohorts_df),
            "safety_education_means": means_df,
            "safety_crime_impact": compute_cohort_impact(span_corr_df),
            "safety_pair_contrast": format_cohort_pairs(span_corr_df),
            "safety_correlation_matrix": matrices_df,
            "county_city_means": compute_area_class_means(df),
            "county_city_crime_impact": compute_area_class_impact(class_corr_df),
        }
        return write_report(spark, out_dir, tables, "area_type")[
            "safety_cohorts"
        ].read()


@job
def safety_education_means(
    spark: SparkSession, data_dir: str, cohort_size: int = 10
) -> DataFrame:
    """Average the education measures of the safest and most dangerous schools per area type."""
    return compute_cohort_means(_read_cohort_members(spark, data_dir, cohort_size))


@job
def safety_crime_impact(
    spark: SparkSession, data_dir: str, cohort_size: int = 10
) -> DataFrame:
    """Summarize each crime's correlation with education per cohort and grade span."""
    return compute_cohort_impact(
        compute_cohort_correlations(_read_cohort_members(spark, data_dir, cohort_size))
    )


@job
def safety_pair_contrast(
    spark: SparkSession, data_dir: str, cohort_size: int = 10
) -> DataFrame:
    """Compare the two cohorts on each crime-education correlation per grade span."""
    return format_cohort_pairs(
        compute_cohort_correlations(_read_cohort_members(spark, data_dir, cohort_size))
    )


@job
def safety_correlation_matrix(
    spark: SparkSession, data_dir: str, cohort_size: int = 10
) -> DataFrame:
    """Compute the correlation matrix of the eight measures per area type and cohort."""
    return compute_cohort_matrices(_read_cohort_members(spark, data_dir, cohort_size))


@job
def county_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counties with cities on average crime and education measures."""
    return compute_area_class_means(parse_measures(_read_study_rows(spark, data_dir)))


@job
def county_city_crime_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counties with cities on each crime's correlation with education per grade span."""
    return compute_area_class_impact(
        checkpoint(
            compute_area_class_correlations(
                parse_measures(_read_study_rows(spark, data_dir))
            )
        )
    )


@job
def school_crime_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school name's crime score and rank it within its area type, safest first."""
    levels_df = compute_crime_levels(parse_measures(_read_study_rows(spark, data_dir)))
    return with_group_row_number(
        levels_df, ["area_type"], ["total_crime", "school_name"]
    )


def _read_study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_selection(spark, data_dir, SCHOOL_TOTALS).where("area_type IS NOT NULL")


def _read_cohort_members(
    spark: SparkSession, data_dir: str, cohort_size: int
) -> DataFrame:
    df = _read_study_rows(spark, data_dir)
    return join_cohorts(df, select_safety_cohorts(parse_measures(df), cohort_size))


def _explode_area_classes(df: DataFrame) -> DataFrame:
    area_classes = classify_by_keywords(col("area_type"), AREA_CLASSES)
    return df.withColumn("area_class", explode(area_classes))
