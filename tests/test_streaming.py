"""Test that streaming results match batch results regardless of micro-batching or restarts."""

import logging
import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from chalkline.operators.duplicates import deduplicate_stream
from chalkline.plans.ingest import sql as ingest_sql
from chalkline.plans.studies import sql as studies_sql
from chalkline.streaming import predictions, results, sql
from chalkline.streaming.arrivals import STATE_STORE_SETTING, TriggerConfig
from tests.brute_force import load_latest_model, table
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_same_rows,
    query,
    recorded_checkpoints,
    settings,
    write_tables,
    write_text_files,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def delete_last_commit(out_dir, table_name="*"):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = out_dir.glob(f"{table_name}_progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path):
    """Stream a table split randomly into three files: two before a simulated crash, one after."""

    def run(job, table_name):
        data_dir = tmp_path / "data"
        out_dir = tmp_path / "out"
        (source_dir := data_dir / f"{table_name}.parquet").mkdir(parents=True)
        for static_table in ("school_directory", "crime_reports", "saved_models"):
            (data_dir / f"{static_table}.parquet").symlink_to(
                f"{awkward_dir}/{static_table}.parquet"
            )
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
        for part in range(2):
            pq.write_table(
                rows.take(shuffled_indices[part::3]), source_dir / f"{part}.parquet"
            )
        job(spark, str(data_dir), str(out_dir), ONE_FILE_PER_BATCH)
        delete_last_commit(out_dir)
        pq.write_table(rows.take(shuffled_indices[2::3]), source_dir / "2.parquet")
        return job(spark, str(data_dir), str(out_dir), ONE_FILE_PER_BATCH)

    return run


EXPECTED = {
    results.stream_merge_results: ("school_results", sql.MERGED_STREAM_RESULTS),
    results.stream_key_correlations: ("cohort_years", studies_sql.YEARLY_KEY_PAIRS),
    predictions.stream_error_metrics: ("published_predictions", sql.SUBGROUP_ERRORS),
    predictions.stream_upsert_predictions: (
        "published_predictions",
        sql.LATEST_PREDICTIONS,
    ),
}


@pytest.mark.parametrize("job", EXPECTED)
def test_restarted_stream_matches_batch_result(run_with_a_stop, awkward_dir, job):
    table_name, expected_sql = EXPECTED[job]
    assert_matches_sql(run_with_a_stop(job, table_name), awkward_dir, expected_sql)


def test_cohort_scores_match_reference_after_restart(run_with_a_stop, awkward_dir):
    expected = load_latest_model(awkward_dir).cohort_scores(
        table(awkward_dir, "cohort_years")
    )
    assert_same_rows(
        run_with_a_stop(predictions.stream_score_cohorts, "cohort_years"), expected
    )


def test_requests_are_scored_exactly_once(run_with_a_stop, awkward_dir):
    expected = load_latest_model(awkward_dir).request_answers(
        table(awkward_dir, "score_requests")
    )
    assert_same_rows(
        run_with_a_stop(predictions.stream_score_requests, "score_requests"), expected
    )


def test_text_files_are_converted_exactly_once(spark, awkward_dir, tmp_path):
    lines = table(awkward_dir, "result_lines")
    out_dir = tmp_path / "out"
    trigger = TriggerConfig(files_per_batch=4)
    write_text_files(
        tmp_path / "result_lines", [x for x in lines if "2018" not in x["file_name"]]
    )
    results.stream_result_files(spark, str(tmp_path), str(out_dir), trigger)
    delete_last_commit(out_dir)
    write_text_files(
        tmp_path / "result_lines", [x for x in lines if "2018" in x["file_name"]]
    )
    converted_df = results.stream_result_files(
        spark, str(tmp_path), str(out_dir), trigger
    )
    assert_matches_sql(converted_df, awkward_dir, ingest_sql.CONVERTED_RESULTS)


def test_files_to_predictions_recovers_after_both_stages_crash(
    spark, sample_dir, tmp_path, caplog
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    batch_dir = tmp_path / "batch"
    static_tables = ("directory_lines", "crime_lines", "saved_models")
    write_tables(data_dir, **{name: table(sample_dir, name) for name in static_tables})
    lines = table(sample_dir, "result_lines")
    late_file = min(line["file_name"] for line in lines if "2024" in line["file_name"])
    run = partial(
        predictions.stream_files_to_predictions, spark, str(data_dir), str(out_dir)
    )

    write_text_files(
        data_dir / "result_lines", [x for x in lines if x["file_name"] != late_file]
    )
    run()
    for stage in ("streamed_history", "scores_from_files"):
        delete_last_commit(out_dir, stage)
    write_text_files(
        data_dir / "result_lines", [x for x in lines if x["file_name"] == late_file]
    )
    with caplog.at_level(logging.INFO, "chalkline"):
        scores = run().collect()

    write_tables(
        batch_dir, cohort_years=query(sample_dir, ingest_sql.COHORT_HISTORY).to_pylist()
    )
    expected = load_latest_model(sample_dir).cohort_scores(
        table(str(batch_dir), "cohort_years")
    )
    assert_same_rows([row[:6] for row in scores], expected)
    assert f"{len(expected)} rows" in caplog.messages[-1]


def test_empty_input_produces_no_predictions(spark, empty_dir):
    assert predictions.stream_files_to_predictions(spark, empty_dir).collect() == []


def test_lookups_are_checkpointed_once_per_run_and_state_uses_rocksdb(
    spark, run_with_a_stop, tmp_path
):
    with settings(spark, NO_BROADCAST), recorded_checkpoints() as checkpoints:
        run_with_a_stop(results.stream_merge_results, "school_results")
    # Two runs, four batches in total. Each run checkpoints the school directory and its two lookups.
    assert len(checkpoints) == 2 * 3
    assert list(tmp_path.glob("out/*_progress/state/0/*/*.changelog"))
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_hot_key_is_partially_deduplicated_before_state_store(spark, tmp_path):
    skewed_df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    skewed_df.write.parquet(f"{tmp_path}/arrivals")
    deduped_df = deduplicate_stream(
        spark.readStream.schema(skewed_df.schema).parquet(f"{tmp_path}/arrivals"), "id"
    )
    writer = deduped_df.writeStream.format("noop").trigger(availableNow=True)
    stream = writer.start(checkpointLocation=f"{tmp_path}/progress")
    stream.awaitTermination()
    (state,) = stream.lastProgress.stateOperators
    assert state.numRowsTotal == 20_001
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
