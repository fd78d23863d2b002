"""Shared pytest fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from cardloom.session import build_session
from cardloom.sources.store import Store
from cardloom.sources.tables import InputFolder
from tests.awkward_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cardloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    """Return a directory containing the smallest dataset plus edge-case rows for every rule."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def inputs(spark, awkward_dir):
    return InputFolder(spark, awkward_dir)


@pytest.fixture(scope="session")
def medium_dir(data_root):
    """Return the path to a dataset with over 1,000 labelled cards, enough to train a model."""
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table plans by disabling auto broadcast joins and partition coalescing."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield
