import os
from pathlib import Path

import pytest

from tenorline.session import build_session
from tenorline.sinks.store import Store
from tests.odd_tables import EdgeCaseTables
from tests.support import CLUSTER_LIKE_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTables(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Configure Spark so that small inputs get the same query plans as large ones."""
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide the smallest sample tables with default settings, then the edge-case tables with cluster-like ones."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_root") / "sf0.001")
    request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue("odd_dir")
