import os

import pytest

from moodmill.session import start_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # On tiny tables the JVM's optimising compiler costs more time than it saves.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = start_session(4, "4g", {"spark.driver.extraJavaOptions": jvm_options})
    yield session
    session.stop()


def _supplied_tables(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _supplied_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset large enough to evaluate model quality."""
    return _supplied_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
