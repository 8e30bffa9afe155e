"""Access the merged yearly CSV tables from ingestion and convert them to the history schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from chalkline.columns import CRIME_COLUMNS, MERGED_COLUMNS, RESULT_COLUMNS
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import with_exclusive_cumsum
from chalkline.sources import storage
from chalkline.sources.stored import StoredTable

# Composite keys identifying a merged row's result and crime report, by file line or loaded row ID.
LINE_IDS = ("file_name", "line_no", "crime_file", "crime_line")
LOADED_IDS = ("row_id", "report_id")

# Number of consecutive results assigned row numbers together in one task.
_RESULTS_PER_BLOCK = 8192


def build_merged_schema(id_columns: Sequence[str]) -> str:
    """Build the DDL schema string for a merged table with the given ID columns."""
    key_fields = [
        f"{name} {'string' if 'file' in name else 'bigint'}" for name in id_columns
    ]
    value_fields = [f"{name} string" for name in RESULT_COLUMNS + MERGED_COLUMNS]
    return ", ".join([*key_fields, "school_year int", *value_fields])


def get_merged_table(
    spark: SparkSession, folder: str, id_columns: Sequence[str] = LINE_IDS
) -> StoredTable:
    """Return a handle to the merged table under ``folder``."""
    schema = StructType.fromDDL(build_merged_schema(id_columns))
    return StoredTable(
        spark, f"{folder}/merged_results", schema, "csv", ["school_year"]
    )


def found_merged_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the merged table under ``folder``, inferring its ID columns from the CSV header."""
    table = get_merged_table(spark, folder)
    for partition_dir in table.current_folders()[:1]:
        if (
            spark.read.csv(storage.escape_glob(partition_dir), header=True).columns[0]
            == LOADED_IDS[0]
        ):
            return get_merged_table(spark, folder, LOADED_IDS)
    return table


def convert_to_history(merged_df: DataFrame) -> DataFrame:
    """Convert merged rows to the ``cohort_years`` schema, assigning ``row_id`` in year and ID order.

    Only a narrow table of per-block counts is sorted globally. The wide rows are numbered within
    each block, then offset by the row count of all preceding blocks.
    """
    id_columns = LINE_IDS if LINE_IDS[0] in merged_df.columns else LOADED_IDS
    *file_columns, result_id_column = id_columns[: len(id_columns) // 2]
    block_keys = ["school_year", *file_columns, "_block"]
    blocks_df = merged_df.withColumn(
        "_block", expr(f"{result_id_column} div {_RESULTS_PER_BLOCK}")
    )
    offsets_df = with_exclusive_cumsum(
        blocks_df.groupBy(block_keys).count(), block_keys, "count", "_before"
    )
    row_number = F.row_number().over(
        Window.partitionBy(block_keys).orderBy(*id_columns)
    )
    return lookup_join(
        blocks_df.withColumn("_rank", row_number), offsets_df, block_keys, "inner"
    ).select(
        (col("_before") + col("_rank")).alias("row_id"),
        "school_year",
        *RESULT_COLUMNS,
        *(name for name in MERGED_COLUMNS if name not in CRIME_COLUMNS),
        when(col(id_columns[-1]).isNotNull(), col("school_year")).alias("crime_year"),
        *CRIME_COLUMNS,
    )
