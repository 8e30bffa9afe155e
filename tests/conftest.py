"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir

import pytest

from chalkline.session import build_session
from chalkline.sources.tables import SCHEMAS
from tests.awkward import RowGenerator
from tests.support import TABLE_SETS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark in an empty directory so workers lack a local package copy, as on a cluster."""
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session(local_cores=4, settings={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    tables = {name: getattr(RowGenerator(name), name)() for name in SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables = dict.fromkeys(SCHEMAS, []) | {
        "saved_models": RowGenerator(0).saved_models()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=TABLE_SETS)
def data_dir(request, spark):
    """Yield each test data directory with its Spark settings applied."""
    with settings(spark, TABLE_SETS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")
