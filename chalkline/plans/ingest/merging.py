"""Enrich school results with directory attributes and crime counts.

Results are joined to the directory on school name, then to crime reports on city and year.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, lower, when

from chalkline.columns import LATEST_YEAR, RATIO_COLUMNS, RESULT_COLUMNS
from chalkline.functions.numbers import number
from chalkline.functions.text import academic_year, apply_aliases, year_in_name
from chalkline.jobs import job
from chalkline.operators.duplicates import drop_non_unique_ids, last_per_key
from chalkline.operators.joins import LookupTable, fill_unmatched
from chalkline.plans.ingest import conversion
from chalkline.session import checkpoint_concurrently, run_concurrently
from chalkline.sources.merged import LINE_IDS, LOADED_IDS, get_merged_table
from chalkline.sources.storage import checkpoint, resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import read_table

NOT_FOUND = "Not Found"

# Maps a city to its name in the crime reports where the two differ. Both are lowercase.
CITY_ALIASES = {"port averly": "averly-tressick"}


def with_school_year(results: DataFrame) -> DataFrame:
    """Filter to results from CSV files with a year in the name and add it as ``school_year``."""
    file_name = col("file_name")
    return results.where(
        file_name.endswith(".csv") & file_name.rlike("[0-9]{4}")
    ).withColumn("school_year", year_in_name(file_name))


def normalize_name_key(df: DataFrame, column: str = "school_name") -> DataFrame:
    """Drop rows where ``column`` is null and lowercase it for use as a case-insensitive key."""
    return df.where(col(column).isNotNull()).withColumn(column, lower(column))


def get_latest_directory_entries(
    directory: DataFrame, order: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Return the latest directory entry for each lowercased school name."""
    return last_per_key(normalize_name_key(directory), ["school_name"], order).drop(
        *order
    )


def directory_lookup(entries: DataFrame) -> LookupTable:
    """Build a lookup of each current entry's county, city and pupil ratios, keyed by school name."""
    attributes = entries.select(
        "school_name",
        col("county_name").alias("county"),
        "city",
        array(*RATIO_COLUMNS.values()).alias("ratio"),
        lit(True).alias("matched"),
    )
    return LookupTable.prepare(attributes, ["school_name"])


def enrich_with_directory(
    results: DataFrame, directory: LookupTable, ratio_year: Column
) -> DataFrame:
    """Add ``county``, ``city``, the pupil ``ratio`` for ``ratio_year`` and a ``matched`` flag.

    Unmatched schools get ``Not Found`` for county, city and ratio.
    """
    joined = directory.join(results.withColumn("school_name", lower("school_name")))
    filled = fill_unmatched(joined, {"county": NOT_FOUND, "city": NOT_FOUND}, "matched")
    ratio = get("ratio", ratio_year - min(RATIO_COLUMNS))
    return filled.withColumn("ratio", when(col("matched"), ratio).otherwise(NOT_FOUND))


@dataclass(frozen=True)
class ResultEnricher:
    """Directory and crime report lookups, built once and reused across batches of results."""

    directory: LookupTable
    reports: LookupTable
    city_aliases: Mapping[str, str]

    @classmethod
    def prepare(
        cls, entries: DataFrame, reports: DataFrame, aliases: Mapping[str, str]
    ) -> Self:
        """From the current directory entries and the reports."""
        keyed_reports = (
            normalize_name_key(reports, "area_name")
            .withColumn("area", col("area_name"))
            .withColumnRenamed("crime_year", "school_year")
        )
        lookups = run_concurrently(
            entries.sparkSession,
            partial(directory_lookup, entries),
            partial(LookupTable.prepare, keyed_reports, ["area", "school_year"]),
        )
        return cls(*lookups, aliases)

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, aliases: Mapping[str, str]
    ) -> Self:
        """Build an enricher from the directory and crime report tables in ``data_dir``."""
        entries = get_latest_directory_entries(
            read_table(spark, data_dir, "school_directory")
        )
        reports = read_table(spark, data_dir, "crime_reports")
        return cls.prepare(checkpoint(entries), reports, aliases)

    @classmethod
    def from_files(
        cls, spark: SparkSession, data_dir: str, aliases: Mapping[str, str]
    ) -> Self:
        """Build an enricher from the raw directory and crime files in ``data_dir``."""
        directory = conversion.load_school_directory(spark, data_dir)
        reports = conversion.convert_crime_files(spark, data_dir)
        parsed_dfs = checkpoint_concurrently(
            get_latest_directory_entries(directory, order=["file_name", "line_no"]),
            reports.withColumnsRenamed(
                {"file_name": "crime_file", "line_no": "crime_line"}
            ),
        )
        return cls.prepare(*parsed_dfs, aliases)

    def merge(self, results: DataFrame) -> DataFrame:
        """Add directory attributes, then left join all crime reports for the same city and year."""
        enriched = (
            enrich_with_directory(results, self.directory, col("school_year"))
            .withColumn("city", lower("city"))
            .withColumn("area", apply_aliases(col("city"), self.city_aliases))
        )
        return self.reports.join(enriched).drop("area", "matched")


def ensure_snapshot(
    results: DataFrame, directory: LookupTable, out_dir: str
) -> StoredTable:
    """Write a snapshot of the results with county, city and current ratio if none exists."""
    enriched = enrich_with_directory(results, directory, lit(LATEST_YEAR)).select(
        *results.columns, "county", "ratio", "city", "matched"
    )
    snapshot = StoredTable(
        enriched.sparkSession, f"{out_dir}/school_with_county", enriched.schema, "csv"
    )
    if not snapshot.exists():
        snapshot.write(enriched)
    return snapshot


@job
def school_county_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a one-time CSV snapshot of all results with county, city and current pupil ratio."""
    results = read_table(spark, data_dir, "school_results")
    entries = get_latest_directory_entries(
        read_table(spark, data_dir, "school_directory")
    )
    snapshot = ensure_snapshot(
        results, directory_lookup(entries), resolve_output_folder(spark, out_dir)
    )
    retained_cols = ("school_code", "school_name", "pct_ccr")
    return snapshot.read().drop(
        *(name for name in RESULT_COLUMNS if name not in retained_cols)
    )


@job
def merge_school_crime(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city_aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Join the results, directory and crime report tables and write CSV partitioned by year.

    All copies of a duplicated result are dropped. Since reports have unique IDs, dropping these
    results before the joins is equivalent to dropping duplicated rows after them.
    """
    results = read_table(spark, data_dir, "school_results")
    enricher = ResultEnricher.from_tables(spark, data_dir, city_aliases)
    merged = enricher.merge(with_school_year(drop_non_unique_ids(results, "row_id")))
    return _write_merged(
        merged, LOADED_IDS, results, enricher, resolve_output_folder(spark, out_dir)
    )


@job
def preprocess_source_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: Literal["convert", "merge", "both"] = "both",
    city_aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Build the merged yearly tables from the raw result, directory and crime files.

    ``steps="convert"`` stops after writing the converted results and returns them;
    ``steps="merge"`` resumes from the converted results that a previous run wrote to ``out_dir``.
    """
    if steps not in ("convert", "merge", "both"):
        raise ValueError(f"steps must be convert, merge or both, not {steps!r}.")
    out_dir = resolve_output_folder(spark, out_dir)
    if steps == "convert":
        return conversion.convert_result_files(spark, data_dir, out_dir)

    def get_converted_results() -> DataFrame:
        if steps == "both":
            return conversion.convert_result_files(spark, data_dir, out_dir)
        if not (
            converted_table := conversion.converted_results(spark, out_dir)
        ).exists():
            raise FileNotFoundError(
                f"There are no converted results in {out_dir} to merge."
            )
        return converted_table.read()

    build_enricher = partial(ResultEnricher.from_files, spark, data_dir, city_aliases)
    results, enricher = run_concurrently(spark, get_converted_results, build_enricher)
    return _write_merged(enricher.merge(results), LINE_IDS, results, enricher, out_dir)


@job
def pupil_ratio_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the directory's ratio columns into one row per school name and academic year."""
    entries = get_latest_directory_entries(
        read_table(spark, data_dir, "school_directory")
    )
    stack_args = ", ".join(
        f"{year}, {column}" for year, column in RATIO_COLUMNS.items()
    )
    return entries.selectExpr(
        "school_name",
        f"stack({len(RATIO_COLUMNS)}, {stack_args}) AS (school_year, ratio_text)",
    ).select(
        "school_name",
        "school_year",
        academic_year(col("school_year")).alias("academic_year"),
        "ratio_text",
        number("ratio_text").alias("ratio"),
    )


def _write_merged(
    merged: DataFrame,
    id_cols: Sequence[str],
    results: DataFrame,
    enricher: ResultEnricher,
    out_dir: str,
) -> DataFrame:
    table = get_merged_table(merged.sparkSession, out_dir, id_cols)
    run_concurrently(
        merged.sparkSession,
        lambda: table.replace(merged.select(table.schema.names)),
        lambda: ensure_snapshot(results, enricher.directory, out_dir),
    )
    return table.read()
