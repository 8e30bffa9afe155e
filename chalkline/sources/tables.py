"""Schemas and readers for the input tables in a data directory.

A table called ``name`` combines the Parquet file or directory ``name.parquet`` with the versions
that jobs have written to the directory ``name``: appends add to it, and a full overwrite replaces
it. If neither exists, the directory ``name`` is read as raw text files for a line table, or as
yearly CSV files for ``cohort_years``. Finally, ``cohort_years`` falls back to the ingestion output.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from chalkline.columns import (
    COHORT_KEY,
    CRIME_COLUMNS,
    CATEGORICAL_FEATURES,
    MEASURED_FEATURES,
    RATIO_COLUMNS,
    RESULT_COLUMNS,
)
from chalkline.sources import storage
from chalkline.sources.merged import convert_to_history, found_merged_table
from chalkline.sources.stored import StoredTable
from chalkline.sources.text_files import add_line_numbers, scan_text_files
from chalkline.sources.yearly_files import read_yearly_csv, read_yearly_parquet


def build_ddl(names: Iterable[str], data_type: str = "string") -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


LINE_TABLES = ("result_lines", "directory_lines", "crime_lines")

SCHEMAS = {
    **dict.fromkeys(LINE_TABLES, "file_name string, line_no bigint, raw_line string"),
    "school_results": f"row_id bigint, file_name string, {build_ddl(RESULT_COLUMNS)}",
    "school_directory": f"""
        entry_id bigint, school_name string, county_name string, city string,
        {build_ddl(RATIO_COLUMNS.values())}""",
    "crime_reports": f"""
        report_id bigint, area_name string, area_type string, crime_year int,
        {build_ddl(CRIME_COLUMNS)}""",
    "county_replies": "reply_id bigint, school_name string, reply string",
    "cohort_years": f"""
        row_id bigint, school_year int, {build_ddl(RESULT_COLUMNS)},
        county string, ratio string, city string,
        area_name string, area_type string, crime_year int, {build_ddl(CRIME_COLUMNS)}""",
    "published_predictions": f"""
        prediction_id bigint, scored_at timestamp_ntz, {build_ddl(COHORT_KEY)},
        actual_pct_ccr double, predicted_pct_ccr double""",
    "score_requests": f"""
        request_id bigint, requested_at timestamp_ntz, school_code string, school_year int,
        {build_ddl(CATEGORICAL_FEATURES)}, {build_ddl(MEASURED_FEATURES, "double")}""",
    "saved_models": f"""
        model_id bigint, {build_ddl((f"{name}_labels" for name in CATEGORICAL_FEATURES), "array<string>")},
        x_mean array<double>, x_std array<double>, y_mean double, y_std double,
        l1_input array<double>, l1_hidden array<double>, l1_bias array<double>,
        l2_input array<double>, l2_hidden array<double>, l2_bias array<double>,
        out_weights array<double>, out_bias double""",
}


def get_stored_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Return the versioned table in ``folder`` that jobs write as input for downstream jobs."""
    partition_by = ["school_year"] if name == "cohort_years" else []
    schema = StructType.fromDDL(SCHEMAS[name])
    return StoredTable(spark, f"{folder}/{name}", schema, partition_by=partition_by)


def typed_years(spark: SparkSession, folder: str) -> StoredTable:
    """Return the recent history table, with measured features as doubles and no ``crime_year``."""
    fields = [
        (
            StructField(field.name, DoubleType())
            if field.name in MEASURED_FEATURES
            else field
        )
        for field in StructType.fromDDL(SCHEMAS["cohort_years"])
        if field.name != "crime_year"
    ]
    path = f"{folder}/typed_years"
    return StoredTable(spark, path, StructType(fields), partition_by=["school_year"])


def find_input_file(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of ``name.parquet``, or None if it is missing or has been superseded."""
    path = f"{folder}/{name}.parquet"
    is_current = (
        storage.exists(spark, path)
        and not get_stored_table(spark, folder, name).generation()
    )
    return path if is_current else None


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Union a table's input Parquet file with its stored rows; empty if neither exists."""
    table = get_stored_table(spark, folder, name)
    if not (path := find_input_file(spark, folder, name)):
        return table.read()
    input_df = spark.read.schema(table.schema).parquet(storage.escape_glob(path))
    return input_df.unionByName(table.read()) if table.exists() else input_df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = f"{data_dir}/{name}"
    table = get_stored_table(spark, data_dir, name)
    if storage.exists(spark, f"{path}.parquet") or table.exists():
        return read_parquet_table(spark, data_dir, name)
    if name in LINE_TABLES and storage.is_folder(spark, path):
        return add_line_numbers(scan_text_files(spark.read, path))
    if name == "cohort_years" and storage.is_folder(spark, path):
        raw_df = read_yearly_csv(spark, path, ["row_id"], optional=table.schema.names)
        return raw_df.select(
            [raw_df[field.name].try_cast(field.dataType) for field in table.schema]
        )
    if (
        name == "cohort_years"
        and (merged_table := found_merged_table(spark, data_dir)).exists()
    ):
        return convert_to_history(merged_table.read())
    raise FileNotFoundError(f"There is no table {name} in {data_dir}.")


def has_history(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains ``cohort_years`` itself, not just the ingestion output."""
    return bool(storage.glob_paths(spark, folder, "cohort_years{,.parquet}"))


def read_recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history for models and forms: ``cohort_years`` if present, else ``typed_years``."""
    if (
        not has_history(spark, data_dir)
        and (table := typed_years(spark, data_dir)).exists()
    ):
        return table.read()
    return read_table(spark, data_dir, "cohort_years")


def read_history(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of ``cohort_years`` from the yearly sources that have them all.

    Other sources are logged and skipped, so that an old schema cannot silently bias a study.
    """
    table = get_stored_table(spark, data_dir, "cohort_years")
    if table.exists() or not has_history(spark, data_dir):
        history_df = read_table(spark, data_dir, "cohort_years")
    elif path := find_input_file(spark, data_dir, "cohort_years"):
        history_df = read_yearly_parquet(spark, path, table.schema, columns)
    else:
        history_df = read_yearly_csv(spark, table.path, columns)
    return history_df.select(*columns)
