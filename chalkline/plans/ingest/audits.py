"""Match audits for the directory and crime joins used in the merge step."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from chalkline.columns import LATEST_YEAR
from chalkline.functions.text import apply_aliases
from chalkline.jobs import job
from chalkline.operators.cleaning import where_equal
from chalkline.operators.joins import audit_matches
from chalkline.plans.ingest.merging import CITY_ALIASES, normalize_name_key
from chalkline.sources.storage import checkpoint
from chalkline.sources.tables import read_table

log = logging.getLogger(__name__)


@job
def crime_join_audit(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    city_aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Classify each directory city's crime report as missing, found or duplicate.

    Duplicate reports fan out the city's result rows in the join. Totals per status are logged.
    """
    cities = (
        normalize_name_key(read_table(spark, data_dir, "school_directory"), "city")
        .groupBy("city")
        .agg(count("*").alias("entries"))
        .withColumn("area_name", apply_aliases(col("city"), city_aliases))
    )
    reports = where_equal(read_table(spark, data_dir, "crime_reports"), crime_year=year)
    audit = audit_matches(
        cities, normalize_name_key(reports, "area_name"), ["area_name"]
    )
    audit = checkpoint(audit.drop("area_name"))
    for status_totals in (
        audit.groupBy("status").agg(count("*"), F.sum("entries")).collect()
    ):
        log.info("Crime report %s: %d cities with %d directory entries", *status_totals)
    return audit


@job
def directory_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for each school name how many directory entries, and how many counties, it matches."""
    school_names = (
        normalize_name_key(read_table(spark, data_dir, "school_results"))
        .groupBy("school_name")
        .agg(
            count("*").alias("result_rows"),
            count_distinct("school_code").alias("school_codes"),
        )
    )
    directory = normalize_name_key(read_table(spark, data_dir, "school_directory"))
    return audit_matches(
        school_names, directory, ["school_name"], counties=count_distinct("county_name")
    )
