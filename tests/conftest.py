import os
from pathlib import Path

import pytest

from chartspark import start_session
from tests.support.odd_hospital import generate_edge_case_tables
from tests.support.tables import write_hospital_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Retain metrics for a long job's early stages until the job finishes.
            "spark.ui.retainedStages": "3000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample hospital dataset at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_hospital_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def hospital_of(tmp_path):
    """Return a factory that writes rows as hospital source tables and returns their directory."""
    return lambda **tables: write_hospital_tables(tmp_path / "source", **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
