"""Test helpers for writing small tables, querying them with DuckDB and comparing results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline.sources.tables import SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark config for each test dataset. One disables broadcast joins to simulate large tables.
TABLE_SETS = {"sample": {}, "awkward": NO_BROADCAST, "empty": {}}


def write_tables(directory: Path, **tables: Sequence[dict]) -> str:
    """Write Parquet input tables from dictionaries, filling missing columns with null."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def write_text_files(directory: Path, lines: Sequence[dict]) -> None:
    """Write text files from line records, skipping files that do not start at line 1."""
    directory.mkdir(parents=True, exist_ok=True)
    sorted_lines = sorted(lines, key=itemgetter("file_name", "line_no"))
    for name, group in groupby(sorted_lines, itemgetter("file_name")):
        if (file_lines := list(group))[0]["line_no"] == 1:
            (directory / name).write_text(
                "".join(f"{line['raw_line']}\n" for line in file_lines), newline=""
            )


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = query(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance=1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within the tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def recorded_checkpoints():
    """Yield a list that records the column names of each DataFrame checkpointed in the block."""
    recorded_columns = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        recorded_columns.append(df.columns)
        return original_checkpoint(df)

    with patch.object(ClassicDataFrame, "checkpoint", record_checkpoint):
        yield recorded_columns


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return actual == expected
