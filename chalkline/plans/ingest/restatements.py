"""Handle duplicate and restated school results and crime reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.columns import CRIME_COLUMNS, RESULT_COLUMNS
from chalkline.jobs import job
from chalkline.operators.cleaning import where_in
from chalkline.operators.duplicates import drop_non_unique_rows
from chalkline.operators.upsert import KeyedTable
from chalkline.plans.ingest.merging import normalize_name_key, with_school_year
from chalkline.sources.storage import resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import read_table

RESULT_KEY = ["school_year", "school_code", "subject", "grade", "test_type", "subgroup"]
REPORT_KEY = ["area_name", "area_type", "crime_year"]


def upsert_results(updates: DataFrame, path: str) -> KeyedTable:
    """Upsert results into the table at ``path``, keeping the highest ``row_id`` per key."""
    results = with_school_year(updates).select("school_year", "row_id", *RESULT_COLUMNS)
    return _upsert(results, path, RESULT_KEY, order="row_id", year="school_year")


def upsert_reports(updates: DataFrame, path: str) -> KeyedTable:
    """Upsert crime reports into the table at ``path``, keeping the highest ID per key."""
    reports = normalize_name_key(updates, "area_name").select(
        *REPORT_KEY, "report_id", *CRIME_COLUMNS
    )
    return _upsert(reports, path, REPORT_KEY, order="report_id", year="crime_year")


@job
def drop_repeated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all copies of duplicated results, ignoring ``row_id`` when comparing rows."""
    return drop_non_unique_rows(
        read_table(spark, data_dir, "school_results"), ignoring=["row_id"]
    )


@job
def upsert_restated_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: Sequence[str] = (),
) -> DataFrame:
    """Upsert results into a table partitioned by year, so restatements replace earlier rows.

    ``deliveries`` lists the file names to apply (default: all). Their order does not matter, so
    they are upserted into ``out_dir`` as one batch, rewriting each partition at most once.
    """
    results = where_in(
        read_table(spark, data_dir, "school_results"), file_name=deliveries
    )
    return upsert_results(
        results, f"{resolve_output_folder(spark, out_dir)}/current_results"
    ).read()


@job
def upsert_crime_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest crime report per area, type and year to prevent join fan-out from duplicates.

    The reports in ``data_dir`` are upserted into any table that previous runs wrote to ``out_dir``.
    """
    reports = read_table(spark, data_dir, "crime_reports")
    return upsert_reports(
        reports, f"{resolve_output_folder(spark, out_dir)}/current_reports"
    ).read()


def _upsert(
    df: DataFrame, path: str, key_cols: list[str], order: str, year: str
) -> KeyedTable:
    stored_table = StoredTable(df.sparkSession, path, df.schema, partition_by=[year])
    table = KeyedTable(stored_table, key_cols, [order])
    table.upsert(df.dropna(subset=key_cols))
    return table
