"""Fixtures shared by all tests."""

import os

import pytest
from scoremill.operators import lookup
from scoremill.session import start_session
from scoremill.sources.tables import read_table
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the directory of the 1,000-record sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the 10,000-record sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def no_broadcast(monkeypatch):
    """Disable broadcasting of lookup tables, except for the single most frequent key."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
