"""Fixtures shared by all tests."""

import pytest

from shoplake.lake import Lake
from shoplake.session import build_session
from tests.awkward import EdgeCaseGenerator, write_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with DST to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def tables(request, tmp_path_factory):
    """Return a directory of all input tables, parametrized over realistic, edge-case and empty data."""
    if request.param.startswith("sf"):
        return data_dir(request.param)
    rows_by_table = (
        EdgeCaseGenerator(seed=1).tables() if request.param == "awkward" else {}
    )
    return write_tables(tmp_path_factory.mktemp(request.param), rows_by_table)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
