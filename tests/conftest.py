"""Shared pytest fixtures for the Spark session and input directories."""

import pytest

from landfall.runtime.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import data_dir, write_inputs


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the input directories for the sample, edge-case and empty datasets."""
    return {
        "delivered": data_dir("sf0.01"),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
