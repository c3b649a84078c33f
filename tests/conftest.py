import os

import pytest

from reelrank.session import build_session
from tests.datasets import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Return a SparkSession in a time zone far from UTC, to catch time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a dataset with enough users to measure a model's recall."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    """Return the edge-case tables as lists of tuples."""
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory):
    return write_tables(awkward, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, awkward, tmp_path_factory):
    return write_tables(dict.fromkeys(awkward, []), tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
