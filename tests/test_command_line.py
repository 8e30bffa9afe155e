"""Test the CLI and the end-to-end pipeline from source text files to the dashboard."""

import pytest

from chalkline.__main__ import main
from chalkline.plans.ingest.sql import COHORT_HISTORY
from chalkline.sources.tables import read_table
from tests.brute_force import table


def test_lists_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"safety_report", "stream_error_metrics"} <= set(descriptions)


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_crime_schools", "anywhere", "--set", "top=3"])
    assert "has no top; it takes: places" in capsys.readouterr().err
