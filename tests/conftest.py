"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tillwise.session import configured, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(4)
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone with daylight saving to expose calculations that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcasts so small inputs stay distributed."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Reduce the target task size so a few thousand rows are partitioned like a large dataset."""
    monkeypatch.setattr("tillwise.plans.sizing.BYTES_PER_TASK", 16 * 1024)
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        yield
