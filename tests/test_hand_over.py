"""Test chained jobs that read upstream output from a shared data directory."""

import logging

import numpy as np
import pytest
from chalkline.plans.ingest import merging
from chalkline.plans.ingest.sql import COHORT_HISTORY, MERGED_RESULTS
from chalkline.sources.tables import SCHEMAS, read_table, get_stored_table
from chalkline.streaming.arrivals import TriggerConfig, read_input_stream
from tests.brute_force import ReferenceModel, table
from tests.support import assert_matches_sql, write_tables


@pytest.fixture
def given_dir(awkward_dir, tmp_path):
    """Return a writable directory containing all input tables."""
    return write_tables(
        tmp_path, **{name: table(awkward_dir, name) for name in SCHEMAS}
    )


def test_merged_tables_are_readable_as_cohort_history(spark, awkward_dir, tmp_path):
    merging.merge_school_crime(spark, awkward_dir, str(tmp_path))
    expected_sql = f"""
        SELECT row_number() OVER (ORDER BY school_year, row_id, report_id) AS row_id, pct_ccr, arson
        FROM ({MERGED_RESULTS})"""
    history_df = read_table(spark, str(tmp_path), "cohort_years").select(
        "row_id", "pct_ccr", "arson"
    )
    assert_matches_sql(history_df, awkward_dir, expected_sql)


def test_running_stream_reads_appended_rows(spark, given_dir):
    table_name = "published_predictions"
    batch_sizes = []
    stream_df = read_input_stream(
        spark, given_dir, table_name, TriggerConfig(poll_every="1 second")
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query = writer.start(checkpointLocation=f"{given_dir}/progress")
    try:
        query.processAllAvailable()
        get_stored_table(spark, given_dir, table_name).append(
            read_table(spark, given_dir, table_name).limit(3)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [len(table(given_dir, table_name)), 3]
