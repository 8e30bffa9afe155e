"""Readers for merged tables stored as one source per year, with schema drift between years."""

import logging
import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chalkline.session import run_concurrently
from chalkline.sources import storage
from chalkline.sources.headers import CRIME_HEADERS, RESULT_HEADERS
from chalkline.sources.literals import create_small_dataframe

log = logging.getLogger(__name__)

SINGLE_LINE_SETTING = "spark.chalkline.csv.singleLine"

_YEAR_PATTERN = re.compile("20[0-9]{2}")
# An unnamed first column, which Spark calls _c0, is the row index that dataframe libraries export.
_HEADERS = RESULT_HEADERS | CRIME_HEADERS | {"_c0": "row_id"}


def read_yearly_csv(
    spark: SparkSession,
    folder: str,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the CSV sources of a folder, such as ``2021-data.csv``, as one table of text.

    A source is a file, or a folder of files with the same header. ``school_year`` is the first
    ``20xx`` in its name. Sources without a year or a ``required`` column are reported and skipped.
    Columns are aligned by name and are null in the years that lack them; the ``optional`` ones
    are there even if all years do.

    A quoted cell may hold line breaks, which forces one task to read a whole file. Set
    ``spark.chalkline.csv.singleLine`` to ``true`` if no cell does, and files are split.
    """
    year_by_path = {}
    for name in storage.glob_paths(spark, folder, "[!._]*"):
        if year_match := _YEAR_PATTERN.search(name):
            year_by_path[f"{folder}/{name}"] = int(year_match.group())
        else:
            log.warning("Skipping %s/%s: its name has no year", folder, name)
    dfs = run_concurrently(
        spark,
        *(partial(_read_csv_source, spark, *source) for source in year_by_path.items()),
    )
    df = union_valid_sources(spark, dict(zip(year_by_path, dfs, strict=True)), required)
    missing_columns = [name for name in optional if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, lit(None).cast("string")))


def read_yearly_parquet(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Read the Parquet sources that have the ``required`` columns, casting to the declared types.

    Each file or directory with a year in its name, such as ``2021-data.parquet`` or
    ``school_year=2021``, is a separate source, and that year is used as ``school_year`` if the
    column is missing. The remaining files are read as a single source.
    """
    names = (
        storage.glob_paths(spark, path, "[!._]*")
        if storage.is_folder(spark, path)
        else []
    )
    yearly_names = [
        name
        for name in names
        if _YEAR_PATTERN.search(name) and not name.startswith("part-")
    ]
    sources = {
        f"{path}/{name}": ([name], int(_YEAR_PATTERN.search(name)[0]))
        for name in yearly_names
    }
    if len(yearly_names) < len(names) or not names:
        sources[path] = (
            sorted(set(names).difference(yearly_names)) if yearly_names else [""],
            None,
        )

    def read_source(relative_paths: list[str], year: int | None) -> DataFrame:
        reader = (
            spark.read.option("basePath", path)
            if "=" in relative_paths[0]
            else spark.read
        )
        df = reader.parquet(
            *(storage.escape_glob(f"{path}/{name}") for name in relative_paths)
        )
        if year and "school_year" not in df.columns:
            df = df.withColumn("school_year", lit(year))
        fields = (field for field in schema if field.name in df.columns)
        return df.selectExpr(
            *(
                f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in fields
            )
        )

    dfs = run_concurrently(
        spark, *(partial(read_source, *source) for source in sources.values())
    )
    return union_valid_sources(spark, dict(zip(sources, dfs, strict=True)), required)


def union_valid_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame], required: Sequence[str]
) -> DataFrame:
    """Union by column name the sources that have all required columns; log and skip the rest."""
    valid_dfs = []
    for name, df in sources.items():
        if missing_columns := sorted(set(required).difference(df.columns)):
            log.warning("Skipping %s: it lacks %s", name, ", ".join(missing_columns))
        else:
            valid_dfs.append(df)
    if not valid_dfs:
        string_fields = [f"{name} string" for name in required if name != "school_year"]
        return create_small_dataframe(
            spark, [], ", ".join(["school_year int", *string_fields])
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), valid_dfs
    )


def _read_csv_source(spark: SparkSession, path: str, year: int) -> DataFrame:
    multi_line = spark.conf.get(SINGLE_LINE_SETTING, "false").lower() != "true"
    df = spark.read.csv(
        storage.escape_glob(path), header=True, multiLine=multi_line, escape='"'
    )
    column_names = [name.strip() for name in df.columns]
    renamed_df = df.toDF(*(_HEADERS.get(name, name) for name in column_names))
    return renamed_df.withColumn("school_year", lit(year))
