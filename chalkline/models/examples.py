"""Build model examples from history rows.

An example has ``steps``, an array with one feature vector per year, and usually a ``target``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, max_by

from chalkline.columns import FEATURES, TARGET
from chalkline.functions.numbers import unmarked_number
from chalkline.operators.cleaning import parse_numeric_columns
from chalkline.operators.duplicates import last_per_key


def with_target(history_df: DataFrame) -> DataFrame:
    """Parse readiness into ``target`` and drop rows without one; a censored ``<5`` parses as 5."""
    df = parse_numeric_columns(
        history_df.withColumn("target", col(TARGET)), ["target"], unmarked_number
    )
    return df.where("target IS NOT NULL")


def get_labelled_rows(history_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the id, school, raw features and target of the labelled rows in the given years."""
    labelled_df = with_target(history_df.where(col("school_year").isin(*years)))
    return labelled_df.select("row_id", "school_code", *FEATURES, "target")


def latest_per_key_and_year(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key and year, keeping the last ingested row and dropping null keys.

    Call this before feature encoding to avoid encoding rows that would be discarded.
    """
    return last_per_key(
        df.dropna(subset=list(keys)), [*keys, "school_year"], ["row_id"]
    )


def to_single_step_examples(encoded_df: DataFrame) -> DataFrame:
    """Convert each encoded row to an example with a single time step."""
    return encoded_df.withColumn("steps", array("features"))


def to_padded_sequences(
    encoded_df: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Build one sequence per key. Expects at most one encoded row per key and year.

    Missing years are zero-padded and flagged in the ``padded`` array. The target comes from
    the latest year that has a row.
    """
    steps_sql = ", ".join(
        f"first(if(school_year = {year}, features, NULL), true)" for year in years
    )
    return (
        encoded_df.groupBy(*keys)
        .agg(
            expr(f"array({steps_sql}) AS steps"),
            max_by("target", "school_year").alias("target"),
        )
        .selectExpr(
            *keys,
            f"transform(steps, step -> coalesce(step, array_repeat(0D, {len(FEATURES)}))) AS steps",
            "transform(steps, step -> step IS NULL) AS padded",
            "target",
        )
    )
