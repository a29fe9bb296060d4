import os
from collections.abc import Iterable
from pathlib import Path

import pytest

from quotemill.session import build_session
from tests.snapshots import make_arrow_table, generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "quotemill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a flat schema and row tuples."""

    def build(schema: str, rows: Iterable[tuple]):
        return spark.createDataFrame(make_arrow_table(schema, rows))

    return build


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample snapshot."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a snapshot with ties, boundary cases and invalid values, and return its path."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
