"""Shared fixtures: a session-scoped SparkSession and the sample tables under ``TEST_DATA_DIR``."""

import os

import pytest

from modelyard.session import local_session
from tests.helpers import make_sql_runner


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks once to mimic cluster behavior.
    session = local_session(cores=4, settings={"spark.master": "local[4,2]"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def larger_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def sql(data_dir):
    return make_sql_runner(data_dir)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Simulate large tables: disable auto-broadcast joins and partition coalescing, and lower the salting threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr("modelyard.operators.joins.ROWS_PER_SALT", 5)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
