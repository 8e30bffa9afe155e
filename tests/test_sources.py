"""Test source file readers and atomic table writes."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from chalkline.columns import MEASURES
from chalkline.operators.upsert import KeyedTable
from chalkline.plans.studies import yearly
from chalkline.sources import storage
from chalkline.sources.literals import create_small_dataframe
from chalkline.sources.stored import StoredTable, save
from chalkline.sources.tables import read_history, read_table
from chalkline.sources.yearly_files import SINGLE_LINE_SETTING, read_yearly_csv
from tests.awkward import EDGE_CASE_CELLS, EDGE_CASE_NAMES
from tests.support import assert_same_rows, settings


@pytest.fixture
def rows_of(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "year int, key string, id int"
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        *EDGE_CASE_CELLS,
        *EDGE_CASE_NAMES,
        '"',
        '""',
        "\\N",
        "null",
        "\r",
        "\n",
        "a\r",
        ",",
        "\x00",
        "\\",
    ]
    rows = [(text, index, text, index / 7) for index, text in enumerate(texts)]
    df = create_small_dataframe(
        spark, rows, "first string, id bigint, last string, value double"
    )
    assert_same_rows(save(df, str(tmp_path), "csv").read(), rows, tolerance=0)


def test_write_overwrites_only_matching_partitions(rows_of, tmp_path):
    table = save(
        rows_of((2021, "a", 1), (2022, "b", 2)), str(tmp_path), partition_by=["year"]
    )
    snapshot_df = table.read()
    table.write(rows_of((2022, "c", 3)))
    table.append(rows_of((2022, "d", 4), (None, "e", 5)))
    assert_same_rows(
        table.read(), [(2021, "a", 1), (2022, "c", 3), (2022, "d", 4), (None, "e", 5)]
    )
    assert_same_rows(snapshot_df, [(2021, "a", 1), (2022, "b", 2)])
    assert table.superseded_folders() == [
        f"{tmp_path}/table_version=000000001-whole/year=2022"
    ]


def test_uncommitted_write_is_not_visible(rows_of, tmp_path, monkeypatch):
    table = save(rows_of((2021, "a", 1)), str(tmp_path), partition_by=["year"])
    with pytest.raises(SparkRuntimeException):
        table.write(table.read().withColumn("id", raise_error("lost").cast("int")))
    with monkeypatch.context() as commit_marker_patch:
        commit_marker_patch.setattr(storage, "write_json", lambda *_: None)
        table.write(rows_of((2021, "b", 2)))
    assert_same_rows(table.read(), [(2021, "a", 1)])
    table.write(rows_of((2021, "c", 3)))
    assert_same_rows(table.read(), [(2021, "c", 3)])


@pytest.mark.parametrize("method", ["upsert", "upsert_small"])
@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_upserts_are_idempotent_and_order_independent(
    spark, rows_of, tmp_path, method, partition_by
):
    store = StoredTable(
        spark, str(tmp_path), rows_of().schema, partition_by=partition_by
    )
    table = KeyedTable(store, key=["year", "key"], order=["id"])
    newer_df = rows_of((2021, "a", 5), (2022, "a", 1))
    older_df = rows_of((2021, "a", 2), (2021, "b", 3))
    getattr(table, method)(newer_df)
    for batch_df in (older_df, rows_of(), older_df):
        getattr(table, method)(batch_df)
        assert_same_rows(table.read(), [(2021, "a", 5), (2021, "b", 3), (2022, "a", 1)])


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    large_df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "0 AS version")
    table = KeyedTable(
        StoredTable(spark, str(tmp_path), large_df.schema), ["key"], ["version"]
    )
    table.upsert_small(large_df)
    table.upsert_small(large_df.limit(3).withColumn("version", lit(1)))
    assert table.store.superseded_folders() == []
    assert dict(table.read().groupBy("version").count().collect()) == {0: 19_997, 1: 3}
    for _ in range(2):
        table.upsert_small(large_df)
    assert len(table.store.current_folders()) == 1


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "big 2021+%.txt": [f"line {number}\r" * (number % 3) for number in range(2000)],
        "small.txt": ["é", "", "last"],
    }
    (tmp_path / "crime_lines").mkdir()
    for name, lines in files.items():
        (tmp_path / "crime_lines" / name).write_text(
            "\n".join(lines) + "\n", newline=""
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        lines_df = read_table(spark, str(tmp_path), "crime_lines")
    assert lines_df.rdd.getNumPartitions() > 5
    expected = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    assert_same_rows(lines_df, expected)


def test_yearly_csv_files_are_unioned_by_column_name(spark, tmp_path, caplog):
    (tmp_path / "2018-data.csv").write_text(
        ',name,pct_l1,pct_ccr,"Arson\n"\n0,007,1," 2\n",3\n'
    )
    (tmp_path / "v1-2021-2022.csv").write_text(
        'school_name, pct_ccr ,arson\n"a,""b""",4,""\n'
    )
    (tmp_path / "2022-data.csv").write_text("name,arson\nx,5\n")
    (tmp_path / "draft-1999.csv").write_text("name,pct_ccr\ny,6\n")
    with caplog.at_level(logging.WARNING):
        df = read_yearly_csv(
            spark, str(tmp_path), required=["pct_ccr"], optional=["pct_glp"]
        )
    columns = [
        "school_year",
        "row_id",
        "school_name",
        "pct_l1",
        "pct_ccr",
        "arson",
        "pct_glp",
    ]
    assert_same_rows(
        df.select(columns),
        [
            (2018, "0", "007", "1", " 2\n", "3", None),
            (2021, None, 'a,"b"', None, "4", None, None),
        ],
    )
    assert "draft-1999.csv: its name has no year" in caplog.text
    assert "2022-data.csv: it lacks pct_ccr" in caplog.text


def test_study_skips_yearly_files_with_missing_columns(spark, tmp_path, caplog):
    (folder := tmp_path / "cohort_years").mkdir()
    for year, measures in {2021: MEASURES, 2022: MEASURES[:-1]}.items():
        lines = [["subgroup", "grade", "type", "Area Type", *measures]]
        lines += [
            ["ALL", "ALL", "ALL", "Municipality", *value * len(measures)]
            for value in "12"
        ]
        (folder / f"{year}-data.csv").write_text("\n".join(map(",".join, lines)))
    assert_same_rows(
        yearly.correlation_trend(spark, str(tmp_path)), [(2021, *[1.0] * 5)]
    )
    assert "2022-data.csv: it lacks ratio" in caplog.text


def test_skips_parquet_partitions_with_missing_columns(spark, tmp_path, caplog):
    for year, column in {2021: "ratio", 2022: "other"}.items():
        df = create_small_dataframe(spark, [["15"]], f"{column} string")
        df.write.parquet(f"{tmp_path}/cohort_years.parquet/school_year={year}")
    assert_same_rows(
        read_history(spark, str(tmp_path), ["school_year", "ratio"]), [(2021, "15")]
    )
    assert "school_year=2022: it lacks ratio" in caplog.text
    assert read_history(spark, str(tmp_path), ["arson"]).collect() == []


@pytest.mark.parametrize("broken", [2017, 2022])
def test_yearly_parquet_schema_is_validated_per_file(
    spark, sample_dir, tmp_path, caplog, broken
):
    history = pq.read_table(f"{sample_dir}/cohort_years.parquet")
    (folder := tmp_path / "cohort_years.parquet").mkdir()
    for year in history["school_year"].unique().to_pylist():
        year_table = history.filter(pc.field("school_year") == year)
        year_table = year_table.drop_columns(["pct_l5"] if year == broken else [])
        pq.write_table(year_table, folder / f"{year}-data.parquet")
    baseline_rows = yearly.correlation_trend(spark, sample_dir).collect()
    expected = [row for row in baseline_rows if row.school_year != broken]
    assert_same_rows(yearly.correlation_trend(spark, str(tmp_path)), expected)
    assert caplog.messages == [
        f"Skipping {folder}/{broken}-data.parquet: it lacks pct_l5"
    ]


def test_csv_is_splittable_in_single_line_mode(spark, tmp_path):
    (tmp_path / "2021-data.csv").write_text("name,pct_ccr\n" + '"a,b",5\n' * 5000)
    single_line_conf = {
        SINGLE_LINE_SETTING: "true",
        "spark.sql.files.maxPartitionBytes": "8k",
    }
    with settings(spark, single_line_conf):
        df = read_yearly_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 3
        assert_same_rows(df, [("a,b", "5", 2021)] * 5000)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="crime_reports"):
        read_table(spark, str(tmp_path), "crime_reports")


def test_outputs_default_to_shared_folder(spark):
    assert Path(storage.resolve_output_folder(spark, None)).parent == Path(
        storage.get_shared_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert (
        [storage.get_shared_folder(configured_spark)]
        == checkpoint_dirs
        == ["hdfs:///work"]
    )
