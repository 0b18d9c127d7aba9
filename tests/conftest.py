import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_data import write_edge_case_dataset
from tests.support.tables import write_dataset
from tickertalk.operators.joins import MAX_BROADCAST_BYTES_KEY
from tickertalk.session import build_session, configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folders",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_data() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_fits(spark) -> Iterator[None]:
    """Simulate every table being too large to broadcast."""
    with configured(
        spark,
        {MAX_BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
