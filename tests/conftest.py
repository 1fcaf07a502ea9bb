"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from stocklens.session import build_session
from stocklens.sources.inputs import InputTables
from tests import edge_cases
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Reduce SQL UI tracking overhead, which adds up over hundreds of small queries.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset with enough products to evaluate model accuracy."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("edge"),
        consumption_monthly=edge_cases.RECORDS,
        products=edge_cases.PRODUCTS,
        districts=edge_cases.DISTRICTS,
    )


@pytest.fixture(scope="session")
def edge(spark, edge_dir) -> InputTables:
    return InputTables(spark, edge_dir)
