"""Test job outputs, rerun behaviour and parameters."""

import csv
import json
import logging
import os
from itertools import pairwise

import pytest

from chalkline.plans.dashboard import forms, residuals
from chalkline.plans.dashboard.sql import USABLE_PREDICTIONS
from chalkline.plans.ingest import audits, counties, merging, restatements
from chalkline.plans.ingest import sql as ingest_sql
from chalkline.plans.modelling import features
from chalkline.plans.studies import area_types, grade_spans, safety, yearly
from chalkline.plans.studies import sql as studies_sql
from chalkline.sources.tables import SCHEMAS, read_table, get_stored_table
from chalkline.sources.versions import get_latest_version_path
from chalkline.streaming.predictions import stream_score_requests
from tests.brute_force import table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    settings,
    write_tables,
)


def list_folders(path, pattern="*/*=*"):
    return sorted(str(folder.relative_to(path)) for folder in path.glob(pattern))


def test_two_step_preprocessing_matches_single_run(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        merging.preprocess_source_files(spark, awkward_dir, output_dir, steps="merge")
    merging.preprocess_source_files(spark, awkward_dir, output_dir, steps="convert")
    assert list_folders(tmp_path / "out", "*") == ["converted_results"]

    lookups = {
        name: table(awkward_dir, name) for name in ("directory_lines", "crime_lines")
    }
    lookups_dir = write_tables(tmp_path / "data", **lookups)
    merged_df = merging.preprocess_source_files(
        spark, lookups_dir, output_dir, steps="merge"
    )
    assert_matches_sql(merged_df, awkward_dir, ingest_sql.MERGED_SOURCE_FILES)


def test_merge_is_idempotent_and_reuses_snapshot(
    spark, awkward_dir, sample_dir, tmp_path
):
    for _ in range(2):
        merged_df = merging.merge_school_crime(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, awkward_dir, ingest_sql.MERGED_RESULTS)
    snapshot_df = merging.school_county_snapshot(spark, sample_dir, str(tmp_path))
    assert_matches_sql(snapshot_df, awkward_dir, ingest_sql.COUNTY_SNAPSHOT)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (merging.preprocess_source_files, "result_lines"),
        (merging.merge_school_crime, "school_results"),
        (yearly.yearly_correlation_matrix, "cohort_years"),
        (yearly.yearly_key_correlations, "cohort_years"),
    ],
)
def test_rerun_after_removing_year_matches_fresh_run(
    spark, awkward_dir, tmp_path, job, name
):
    tables = {table_name: table(awkward_dir, table_name) for table_name in SCHEMAS}
    tables[name] = [
        row
        for row in tables[name]
        if "2021" not in str(row.get("file_name", row.get("school_year")))
    ]
    filtered_dir = write_tables(tmp_path / "data", **tables)
    output_dir = str(tmp_path / "out")
    assert not job(spark, awkward_dir, output_dir).where("school_year = 2021").isEmpty()
    assert_same_rows(
        job(spark, filtered_dir, output_dir), job(spark, filtered_dir).collect()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (yearly.yearly_correlation_matrix, studies_sql.YEARLY_MATRICES),
        (yearly.yearly_key_correlations, studies_sql.YEARLY_KEY_PAIRS),
        (counties.fill_counties_from_replies, ingest_sql.SCHOOL_COUNTIES),
    ],
    ids=["matrices", "key_pairs", "counties"],
)
def test_output_files_contain_job_result(spark, awkward_dir, tmp_path, job, sql):
    columns = job(spark, awkward_dir, str(tmp_path)).columns
    (output_dir,) = tmp_path.iterdir()
    written_df = spark.read.parquet(get_latest_version_path(spark, str(output_dir)))
    assert_matches_sql(written_df.select(columns), awkward_dir, sql)


def test_upsert_rewrites_only_changed_year_partitions(spark, awkward_dir, tmp_path):
    def upsert(*files):
        existing_partitions = list_folders(tmp_path / "current_results")
        current_df = restatements.upsert_restated_results(
            spark, awkward_dir, str(tmp_path), files
        )
        return current_df, [
            name[-4:]
            for name in list_folders(tmp_path / "current_results")[
                len(existing_partitions) :
            ]
        ]

    assert upsert("late-2021-v2.csv", "r-2018.csv")[1] == ["2018", "2021"]
    assert upsert("r-2021.csv")[1] == ["2021"]
    assert upsert("late-2021-v2.csv")[1] == []
    current_df, rewritten_years = upsert()
    assert rewritten_years == ["2016", "2024", "2025"]
    assert_matches_sql(current_df, awkward_dir, ingest_sql.CURRENT_RESULTS)


def test_crime_upsert_handles_out_of_order_batches(spark, awkward_dir, tmp_path):
    reports = table(awkward_dir, "crime_reports")
    for batch_id, batch in enumerate([reports[25:50], reports[45:], reports[:30]]):
        data_dir = write_tables(tmp_path / str(batch_id), crime_reports=batch)
        current_df = restatements.upsert_crime_reports(spark, data_dir, str(tmp_path))
    assert_matches_sql(current_df, awkward_dir, ingest_sql.CURRENT_REPORTS)


def test_annotations_are_computed_once_and_written_with_backup(
    spark, awkward_dir, tmp_path
):
    prompt_count = spark.sparkContext.accumulator(0)

    def annotator(prompts, instruction):
        prompt_count.add(len(prompts))
        return [f"{instruction}\n"] * len(prompts)

    answers = counties.annotate_school_counties(
        spark, awkward_dir, str(tmp_path), annotator
    )
    answers = answers.collect()
    assert prompt_count.value == len(answers)
    assert all("Schoolname:County" in answer.reply for answer in answers)
    for output in ("county_answers_backup", "county_answers"):
        text = "".join(path.read_text() for path in tmp_path.glob(f"{output}/*/*.txt"))
        assert_same_rows(
            [json.loads(line).values() for line in text.splitlines()], answers
        )


def test_crime_audit_logs_unmatched_totals(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "chalkline"):
        unmatched = (
            audits.crime_join_audit(spark, awkward_dir).where("matches = 0").collect()
        )
    entry_count = sum(row.entries for row in unmatched)
    assert (
        f"missing: {len(unmatched)} cities with {entry_count} directory entries"
        in caplog.text
    )


REPORTS = {
    grade_spans.gradespan_report: {
        "gradespan_correlations": studies_sql.SPAN_CORRELATIONS,
        "gradespan_correlation_matrix": studies_sql.SPAN_MATRICES,
        "gradespan_crime_impact": studies_sql.SPAN_IMPACT,
    },
    area_types.area_type_report: {
        "area_type_correlations": studies_sql.AREA_TYPE_PAIRS,
        "area_type_correlation_matrix": studies_sql.AREA_TYPE_MATRICES,
        "area_type_crime_impact": studies_sql.AREA_TYPE_IMPACT,
        "crime_rate_vs_impact": studies_sql.RATE_AND_IMPACT,
        "top_crime_schools": studies_sql.HIGHEST_CRIME_SCHOOLS,
        "top_crime_schools_overlay": studies_sql.HIGHEST_CRIME_OVERLAY,
    },
    safety.safety_report: {
        "safety_cohorts": studies_sql.COHORT_CRIME_LEVELS,
        "safety_education_means": studies_sql.COHORT_EDUCATION_MEANS,
        "safety_crime_impact": studies_sql.COHORT_IMPACT,
        "safety_pair_contrast": studies_sql.COHORT_PAIRS,
        "safety_correlation_matrix": studies_sql.COHORT_MATRICES,
        "county_city_means": studies_sql.COUNTY_CITY_MEANS,
        "county_city_crime_impact": studies_sql.COUNTY_CITY_IMPACT,
    },
}


@pytest.mark.parametrize("report", REPORTS)
def test_report_writes_all_tables(spark, awkward_dir, tmp_path, report):
    report(spark, awkward_dir, str(tmp_path))
    assert list_folders(tmp_path, "*") == sorted(REPORTS[report])
    for name, sql in REPORTS[report].items():
        written_df = spark.read.parquet(
            get_latest_version_path(spark, f"{tmp_path}/{name}")
        )
        if "area_type" in written_df.columns:
            area_type_count = written_df.select("area_type").distinct().count()
            assert len(list_folders(tmp_path / name)) == area_type_count
        assert_matches_sql(
            written_df.drop("area_type_folder", "subject_folder"), awkward_dir, sql
        )


def test_correlation_trend_is_sorted_by_year(spark, awkward_dir):
    years = [
        row.school_year
        for row in yearly.correlation_trend(spark, awkward_dir).collect()
    ]
    assert years == sorted(years)


@pytest.mark.parametrize(
    "job", [safety.county_city_means, safety.county_city_crime_impact]
)
def test_county_city_comparison_is_empty_without_counties(
    spark, awkward_dir, tmp_path, job
):
    rows = [
        row
        for row in table(awkward_dir, "cohort_years")
        if row["area_type"] == "Municipality"
    ]
    assert job(spark, write_tables(tmp_path, cohort_years=rows)).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        yearly.yearly_key_correlations,
        features.build_label_encoders,
        stream_score_requests,
    ],
)
def test_paths_are_not_treated_as_glob_patterns(spark, awkward_dir, tmp_path, job):
    (data_dir := tmp_path / "data {a} [1]").symlink_to(awkward_dir)
    expected = job(spark, awkward_dir).collect()
    assert_same_rows(job(spark, str(data_dir), f"{tmp_path}/out [1]"), expected)


def test_residual_ranking_accepts_column_limit_and_sort_order(spark, awkward_dir):
    ranked_df = residuals.rank_schools_by_residual(
        spark, awkward_dir, "grade", 2, descending=True
    )
    expected_sql = f"""
        SELECT row_number() OVER (ORDER BY avg(residual) DESC) AS place, grade,
               avg(residual) AS mean_residual, count(*) AS n
        FROM ({USABLE_PREDICTIONS}) WHERE grade IS NOT NULL GROUP BY grade QUALIFY place <= 2"""
    assert_matches_sql(ranked_df, awkward_dir, expected_sql)


def test_school_picker_falls_back_only_when_latest_year_is_missing(spark, tmp_path):
    predictions = [{"school_code": code} for code in ("b", "B", "b", None)]

    def build_picker_index(year):
        tables = {
            "cohort_years": [{"school_year": year}],
            "published_predictions": predictions,
        }
        return forms.school_picker_index(
            spark, write_tables(tmp_path / str(year), **tables)
        )

    assert_same_rows(build_picker_index(2023), [("B", "", "B", 1), ("b", "", "b", 2)])
    assert_same_rows(build_picker_index(2024), [])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_study_scans_once_with_pushdown_and_shuffles_only_aggregates(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(grade_spans.gradespan_crime_impact(spark, data_dir))
    (scan,) = (line for line in plan.splitlines() if "FileScan" in line)
    assert (
        "EqualTo(test_type,ALL)" in scan and "EqualTo(area_type,Municipality)" in scan
    )
    assert "school_name" not in scan
    shuffle_inputs = [
        child for line, child in pairwise(plan.splitlines()) if "Exchange" in line
    ]
    assert len(shuffle_inputs) == 2 and all(
        "functions=[partial_" in line for line in shuffle_inputs
    )
    assert "Python" not in plan


def test_reading_labelled_history_prunes_year_partitions(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "cohort_years")
    get_stored_table(spark, str(tmp_path), "cohort_years").write(history_df)
    plan = get_executed_plan(
        features.read_labelled_history(spark, str(tmp_path), [2021, 2022])
    )
    assert "IN (2021,2022)" in plan.partition("PartitionFilters: ")[2].partition("]")[0]
