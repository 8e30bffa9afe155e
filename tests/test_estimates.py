"""Test approximation, sampling and model-fitting jobs against exact computations."""

import numpy as np
import pytest

from chalkline.columns import CRIME_MEASURES
from chalkline.plans.dashboard import residuals
from chalkline.plans.dashboard.sql import USABLE_PREDICTIONS
from chalkline.plans.modelling import features
from chalkline.plans.studies import yearly
from chalkline.plans.studies.sql import ANALYSIS_ROWS
from tests.brute_force import table
from tests.support import assert_same_rows, query


def test_explained_variance_matches_least_squares(spark, data_dir):
    def compute_r_squared(pdf, predictors):
        if pdf.pct_ccr.nunique() == 1:
            return None
        x = np.c_[pdf[predictors], np.ones(len(pdf))]
        y = pdf.pct_ccr.to_numpy()
        return 1 - np.mean((y - x @ np.linalg.lstsq(x, y)[0]) ** 2) / y.var()

    municipality_pdf = query(
        data_dir, f"{ANALYSIS_ROWS} AND area_type = 'Municipality'"
    ).to_pandas()
    expected = [
        (
            year,
            len(pdf),
            compute_r_squared(pdf, ["ratio"]),
            compute_r_squared(pdf, ["ratio", *CRIME_MEASURES]),
        )
        for year, pdf in municipality_pdf.groupby("school_year")
        if len(pdf) >= 3
    ]
    assert_same_rows(yearly.crime_explained_variance(spark, data_dir), expected)


def test_approx_label_cardinalities_are_within_tolerance(spark, data_dir):
    history = query(data_dir, "FROM cohort_years").to_pandas()
    estimates = features.approx_label_cardinality(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == 4 * history.school_year.nunique()
    for year, column, non_null_count, estimate in estimates:
        values = history[history.school_year == year][column]
        assert non_null_count == values.count()
        assert estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)
        assert non_null_count > 0 or estimate == 0


def test_approx_residual_quantiles_are_within_tolerance(spark, data_dir):
    groups = (
        query(data_dir, USABLE_PREDICTIONS).to_pandas().groupby("subgroup").residual
    )
    estimates = residuals.approx_residual_quantiles(spark, data_dir).collect()
    assert {row.subgroup: row.n for row in estimates} == groups.size().to_dict()
    for subgroup, n, *quantiles in estimates:
        sorted_residuals = np.sort(groups.get_group(subgroup))
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            ranks = np.flatnonzero(sorted_residuals == estimate) + 1
            assert np.abs(ranks - probability * n).min() <= 0.01 * n + 1
