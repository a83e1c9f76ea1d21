"""Shared pytest fixtures for the Spark session and test data."""

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import TableBuilder, build_session, get_query_plan


@pytest.fixture(scope="session")
def scratch() -> Path:
    """Create a temporary root folder for everything this test run writes."""
    return Path(tempfile.mkdtemp(prefix="run-"))


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    return build_session(scratch)


@pytest.fixture
def folder(scratch) -> Path:
    """Create an empty folder for a single test."""
    return Path(tempfile.mkdtemp(dir=scratch))


@pytest.fixture
def tables(folder) -> TableBuilder:
    """Return a builder for a data folder of empty tables that the test can populate."""
    return TableBuilder(folder / "data")


@pytest.fixture
def output(folder) -> str:
    return str(folder / "output")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(scratch) -> str:
    return write_edge_case_tables(scratch / "awkward")


@pytest.fixture(scope="session", params=["sample_data", "awkward_data"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
