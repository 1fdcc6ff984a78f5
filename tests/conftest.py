"""Shared test fixtures: a Spark session and the sample, edge-case and empty datasets."""

import os

import pytest
from hypothesis import settings
from pyspark import cloudpickle

from citeloom.models.tokenizers import SubwordTokenizer
from citeloom.session import build_session
from tests.support import fakes
from tests.support.datasets import make_edge_case_tables, write_dataset

cloudpickle.register_pickle_by_value(fakes)
settings.register_profile("repeatable", derandomize=True, database=None, deadline=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shared") / "with a space"


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shared_folder):
    """Yield a session that allows two attempts per task, so tests can exercise task retries."""
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": f"file://{shared_folder}",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def subwords():
    return SubwordTokenizer()


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)
