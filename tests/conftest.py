import os
from contextlib import chdir
from pathlib import Path

import pytest

from pricewarden import Store, build_session
from pricewarden.operators.sizing import TASK_ROWS_SETTING
from tests.awkward_tables import make_edge_case_tables
from tests.support import settings, write_tables

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # Use a time zone with DST to expose expressions that depend on the session time zone.
    "spark.sql.session.timeZone": "Europe/Berlin",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start in a temp directory so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, awkward, tmp_path) -> Store:
    """Return an empty store backed by the edge-case input tables."""
    return Store(spark, str(tmp_path / "store"), awkward)


@pytest.fixture
def hot_groups(spark):
    """Treat groups over 60 rows as skewed, and disable coalescing so they span several partitions."""
    small_task_conf = {
        TASK_ROWS_SETTING: "60",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_task_conf):
        yield


@pytest.fixture(params=["small groups", "hot groups"])
def any_groups(request):
    """Run a test with both the default and the skew-handling query plans."""
    if request.param == "hot groups":
        request.getfixturevalue("hot_groups")
