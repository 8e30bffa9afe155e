"""Streaming jobs that parse school result files, enrich the results, and compute correlations."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from chalkline.columns import CRIME_MEASURES
from chalkline.jobs import job
from chalkline.operators.cleaning import where_equal
from chalkline.operators.duplicates import deduplicate_stream
from chalkline.plans.ingest import conversion, merging
from chalkline.plans.studies import yearly
from chalkline.sources import storage
from chalkline.sources.merged import LOADED_IDS, found_merged_table, build_merged_schema
from chalkline.sources.text_files import add_line_numbers, scan_text_files
from chalkline.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_by_year,
    read_history_stream,
    read_input_stream,
    overwrite_each_batch,
    get_yearly_batch_table,
)

_MERGE_SUMMARY_COLUMNS = (
    "row_id",
    "report_id",
    "school_year",
    "school_code",
    "school_name",
    "subject",
    "grade",
    "test_type",
    "subgroup",
    "pct_ccr",
    "county",
    "ratio",
    "city",
    "area_type",
    *CRIME_MEASURES,
)


def read_result_file_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream of raw result lines and the function that parses each micro-batch."""
    if storage.is_folder(spark, f"{data_dir}/result_lines"):
        lines_df = scan_text_files(pace.reader(spark), f"{data_dir}/result_lines")
        return lines_df, lambda batch_df: conversion.parse_results(
            add_line_numbers(batch_df)
        )
    return (
        read_input_stream(spark, data_dir, "result_lines", pace),
        conversion.parse_results,
    )


@job
def stream_result_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse result files as they arrive, appending their rows to the yearly table exactly once.

    The input is either text files in the ``result_lines`` directory or ``result_lines.parquet``.
    For Parquet input, all lines of a source file must arrive in the same micro-batch.
    """
    path = f"{storage.resolve_output_folder(spark, out_dir)}/streamed_results"
    table = get_yearly_batch_table(spark, path, conversion.CONVERTED_SCHEMA)
    return append_by_year(*read_result_file_stream(spark, data_dir, pace), table, pace)


@job
def stream_merge_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    city_aliases: Mapping[str, str] = merging.CITY_ALIASES,
) -> DataFrame:
    """Join incoming results with the school directory and crime reports, appending by year.

    Results are deduplicated by ``row_id``. The stored table has all merged columns; the job
    returns only the summary columns.
    """
    results_df = merging.with_school_year(
        read_input_stream(spark, data_dir, "school_results", pace)
    )
    enricher = merging.ResultEnricher.from_tables(spark, data_dir, city_aliases)
    path = f"{storage.resolve_output_folder(spark, out_dir)}/streamed_merged_results"
    table = get_yearly_batch_table(spark, path, build_merged_schema(LOADED_IDS))
    merged_df = append_by_year(
        deduplicate_stream(results_df, "row_id"), enricher.merge, table, pace
    )
    return merged_df.select(*_MERGE_SUMMARY_COLUMNS)


@job
def stream_key_correlations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each year's key correlations as merged rows arrive.

    The state holds only a few statistical moments per year, so late data is never dropped.
    """
    # Fall back to the merged table: the studies parse counts like "1,234", which typed_years loses.
    history_df, generation = read_history_stream(
        spark, data_dir, pace, stand_in=found_merged_table
    )
    filtered_df = where_equal(history_df, **yearly.SELECTION)
    path = f"{storage.resolve_output_folder(spark, out_dir)}/running_key_correlations"
    return overwrite_each_batch(
        yearly.compute_key_correlations(filtered_df), path, pace, generation
    )
