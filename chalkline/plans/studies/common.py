"""Input filters, transformations and I/O helpers shared by the studies."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from chalkline.columns import (
    CRIME_MEASURES,
    EDUCATION_MEASURES,
    MEASURES,
    MUNICIPALITY,
    TOTAL_LABEL,
)
from chalkline.functions.numbers import digit_number
from chalkline.jobs import job
from chalkline.operators.cleaning import parse_numeric_columns, where_equal, where_in
from chalkline.operators.correlation import correlations
from chalkline.session import run_concurrently
from chalkline.sources.storage import resolve_output_folder
from chalkline.sources.stored import StoredTable, save
from chalkline.sources.tables import read_history

# A correlation over fewer rows is always 1, -1 or undefined.
MIN_ROWS = 3

# Equality filters, mapping each column to its required value.
ALL_TESTS = {"test_type": TOTAL_LABEL}
SCHOOL_TOTALS = ALL_TESTS | {"subgroup": TOTAL_LABEL, "grade": TOTAL_LABEL}
IN_MUNICIPALITY = {"area_type": MUNICIPALITY}

GROUPING_COLUMNS = ("area_type", "school_name", "grade_span", "subject")


def read_selection(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, str],
    columns: Sequence[str] = GROUPING_COLUMNS,
) -> DataFrame:
    """Read ``columns`` and the unparsed measures from the history rows matching ``filters``."""
    required_columns = list(dict.fromkeys([*columns, *filters, *MEASURES]))
    history_df = read_history(spark, data_dir, required_columns)
    return where_equal(history_df, **filters).select(*columns, *MEASURES)


def parse_measures(df: DataFrame) -> DataFrame:
    """Parse the eight measures from their digits and drop rows where any is null.

    This is idempotent, so a step can filter either raw or parsed input before calling it.
    """
    return parse_numeric_columns(df, MEASURES, digit_number).dropna(
        subset=list(MEASURES)
    )


def compute_crime_correlations(
    df: DataFrame, group_keys: Sequence[str], min_rows: int = MIN_ROWS
) -> DataFrame:
    """Compute ``n``, ``r`` and ``avg_crime_rate`` per group, ``crime`` and ``edu_metric``."""
    pairs = list(product(CRIME_MEASURES, EDUCATION_MEASURES))
    return select_crime_correlations(correlations(df, pairs, group_keys, min_rows))


def select_crime_correlations(corr_df: DataFrame) -> DataFrame:
    """Select the crime-education pairs, using the schema of :func:`compute_crime_correlations`."""
    crime_corr_df = where_in(
        corr_df, measure_x=CRIME_MEASURES, measure_y=EDUCATION_MEASURES
    )
    return crime_corr_df.withColumnsRenamed(
        {"measure_x": "crime", "measure_y": "edu_metric", "mean_x": "avg_crime_rate"}
    )


def write_report(
    spark: SparkSession,
    out_dir: str | None,
    tables: Mapping[str, DataFrame],
    partition_column: str,
) -> dict[str, StoredTable]:
    """Write a study's tables concurrently, partitioned by ``partition_column`` where present."""
    out_dir = resolve_output_folder(spark, out_dir)

    def write_table(name: str, df: DataFrame) -> StoredTable:
        folder_column = partition_column if partition_column in df.columns else None
        return save(df, f"{out_dir}/{name}", folder_per=folder_column)

    stored_tables = run_concurrently(
        spark, *(partial(write_table, *entry) for entry in tables.items())
    )
    return dict(zip(tables, stored_tables, strict=True))


@job
def clean_analysis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studies' base dataset: school-level rows with all eight measures parsed."""
    columns = (
        "row_id",
        "school_year",
        "school_name",
        "grade_span",
        "subject",
        "area_type",
    )
    return parse_measures(read_selection(spark, data_dir, SCHOOL_TOTALS, columns))
