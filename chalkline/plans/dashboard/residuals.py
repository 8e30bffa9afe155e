"""Residual analysis of the published predictions. A residual is actual minus predicted."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, lit, percentile_approx

from chalkline.columns import CRIME_MEASURES
from chalkline.functions.aggregates import error_metrics
from chalkline.functions.numbers import digit_number
from chalkline.jobs import job
from chalkline.operators.cleaning import parse_numeric_columns
from chalkline.operators.correlation import correlations
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import top_n_per_group
from chalkline.plans.dashboard.common import read_usable_predictions, school_facts
from chalkline.plans.studies.common import MIN_ROWS
from chalkline.sources.tables import read_recent_years


def rank_by_residual(
    predictions: DataFrame,
    history: DataFrame,
    variables: Sequence[str],
    places: int,
    descending: bool,
) -> DataFrame:
    """Return the values (``label``) with the lowest or highest mean residual per ``variable``.

    Each variable is a string column from the predictions or, if absent there, from the latest
    school data. For the latter, predictions are pre-aggregated so the join has one row per school.
    """
    residuals = predictions.withColumns({"total": col("residual"), "n": lit(1)})
    sum_exprs = [F.sum("total").alias("total"), F.sum("n").alias("n")]
    unpivoted_dfs = []
    if prediction_cols := [name for name in variables if name in predictions.columns]:
        unpivoted_dfs.append(
            residuals.unpivot(["total", "n"], prediction_cols, "variable", "label")
        )
    if school_cols := [name for name in variables if name not in prediction_cols]:
        schools = residuals.groupBy("school_code").agg(*sum_exprs)
        schools = schools.join(school_facts(history, school_cols), "school_code")
        unpivoted_dfs.append(
            schools.unpivot(["total", "n"], school_cols, "variable", "label")
        )
    group_stats = (
        reduce(lambda left, right: left.unionByName(right), unpivoted_dfs)
        .where("label IS NOT NULL")
        .groupBy("variable", "label")
        .agg(*sum_exprs)
        .withColumn("mean_residual", expr("total / n"))
    )
    direction = desc if descending else asc
    ranked = top_n_per_group(
        group_stats, ["variable"], [direction("mean_residual"), "label"], places
    )
    return ranked.select("variable", "place", "label", "mean_residual", "n")


@job
def rank_groups_by_residual(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = ("grade", "subgroup", "county", "city"),
    places: int = 5,
    descending: bool = True,
) -> DataFrame:
    """Rank each variable's values by mean residual, most underpredicted first by default."""
    predictions = read_usable_predictions(spark, data_dir)
    history = read_recent_years(spark, data_dir)
    return rank_by_residual(predictions, history, variables, places, descending)


@job
def rank_schools_by_residual(
    spark: SparkSession,
    data_dir: str,
    column: str = "school_name",
    places: int = 5,
    descending: bool = False,
) -> DataFrame:
    """Rank school names by mean residual, most overpredicted first by default."""
    ranked = rank_groups_by_residual(spark, data_dir, [column], places, descending)
    return ranked.drop("variable").withColumnRenamed("label", column)


@job
def error_metrics_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by grade, subgroup, both and overall to find high-error cohorts."""
    breakdown = expr("array('cohort', 'grade', 'subgroup', 'overall')[grouping_id()]")
    return (
        read_usable_predictions(spark, data_dir)
        .cube("grade", "subgroup")
        .agg(breakdown.alias("breakdown"), *error_metrics())
        .where("n > 0")
        .select("breakdown", "grade", "subgroup", "n", "mean_residual", "mae", "rmse")
    )


@job
def residual_crime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate residuals with local crime per subgroup to detect effects the model missed."""
    crime = school_facts(read_recent_years(spark, data_dir), CRIME_MEASURES)
    predictions = read_usable_predictions(spark, data_dir).where("subgroup IS NOT NULL")
    joined = lookup_join(
        predictions.select("school_code", "subgroup", "residual"),
        parse_numeric_columns(crime, CRIME_MEASURES, digit_number).dropna(),
        on=["school_code"],
        how="inner",
    )
    column_pairs = [(name, "residual") for name in CRIME_MEASURES]
    return correlations(joined, column_pairs, ["subgroup"], MIN_ROWS).selectExpr(
        "subgroup", "measure_x AS crime", "n", "r"
    )


@job
def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5%, 50% and 95% residual quantiles per subgroup as robust slider bounds.

    Each estimate is an observed residual, with a rank error of at most 0.1% of the group size.
    """
    quantiles = percentile_approx("residual", [0.05, 0.5, 0.95], accuracy=1000)
    return (
        read_usable_predictions(spark, data_dir)
        .where("subgroup IS NOT NULL")
        .groupBy("subgroup")
        .agg(count("*").alias("n"), quantiles.alias("q"))
        .selectExpr("subgroup", "n", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )
