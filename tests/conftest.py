import os

import pytest

from shopmill.session import build_session
from shopmill.sources.warehouse import Warehouse
from tests.awkward_shop import generate_edge_case_datasets
from tests.support import write_datasets

TEST_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "4",
    # Results must not depend on the session time zone, so test with an unusual UTC offset.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # Test jobs are too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_config = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", TEST_SPARK_CONFIG | catalog_config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
