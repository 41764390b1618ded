import os
from pathlib import Path

import pytest

from panelspark.operators.skew import MAX_BROADCAST_BYTES_CONF, SKEW_THRESHOLD_CONF
from panelspark.session import session_builder
from panelspark.sources.folders import Folder
from tests.support import awkward
from tests.support.checks import settings

# Force the large-scale code paths on a few hundred rows: skewed keys are split and broadcast joins are disabled.
LARGE_SCALE_CONF = {
    SKEW_THRESHOLD_CONF: "8",
    MAX_BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--full", action="store_true", help="check every job on the sample tables too"
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        use_sample = metafunc.config.getoption(
            "full"
        ) or metafunc.definition.get_closest_marker("on_sample")
        metafunc.parametrize(
            "data_dir",
            ["awkward", "sample"] if use_sample else ["awkward"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the generated sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def data_dir(request) -> str:
    """Return the input directory: edge-case tables with the large-scale config, or sample tables with the defaults."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))
