"""Test scoring with saved models against a reference model that evaluates one sequence at a time."""

import logging
import re

import numpy as np
import pytest

from chalkline.columns import COHORT_KEY
from chalkline.plans.dashboard import forms
from chalkline.plans.dashboard.sql import COMPLETED_REQUESTS
from chalkline.sources.tables import read_table
from chalkline.streaming import predictions
from tests.brute_force import ReferenceModel, load_latest_model, number, table
from tests.support import assert_same_rows, query


@pytest.mark.parametrize("job", [predictions.stream_score_cohorts])
def test_latest_year_scores_match_reference(spark, data_dir, job):
    expected = load_latest_model(data_dir).cohort_scores(
        table(data_dir, "cohort_years")
    )
    assert_same_rows(job(spark, data_dir), expected)


def test_scores_completed_requests(spark, data_dir):
    model = load_latest_model(data_dir)
    requests_by_id = {
        row["request_id"]: row for row in table(data_dir, "score_requests")
    }
    actuals = {
        tuple(row[name] for name in COHORT_KEY): number(row["actual_pct_ccr"])
        for row in reversed(table(data_dir, "published_predictions"))
    }
    expected = []
    for completed in query(data_dir, COMPLETED_REQUESTS).to_pylist():
        request = requests_by_id[completed["request_id"]] | completed
        if 2000 <= request["school_year"] <= 2100:
            key = tuple(request[name] for name in COHORT_KEY)
            predicted = model.predict(request)
            actual = None if None in key else actuals.get(key)
            residual = None if actual is None else actual - predicted
            expected.append((request["request_id"], predicted, actual, residual))
    assert_same_rows(forms.predict_requests(spark, data_dir), expected)


def test_stream_scores_requests_as_submitted(spark, data_dir):
    expected = load_latest_model(data_dir).request_answers(
        table(data_dir, "score_requests")
    )
    assert_same_rows(predictions.stream_score_requests(spark, data_dir), expected)
