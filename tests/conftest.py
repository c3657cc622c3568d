import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from formbook.runtime import BROADCAST_BYTES, MIN_SLICE_ROWS, overriding
from tests import made_up

pytest.register_assert_rewrite("tests.compare")

# Force small test inputs through the code paths used for tables too large to broadcast.
_LARGE_SCALE_CONFIG = {
    BROADCAST_BYTES: "0",
    MIN_SLICE_ROWS: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a session config value until the end of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overriding(spark, {key: value}))


@pytest.fixture
def as_if_huge(set_conf):
    for key, value in _LARGE_SCALE_CONFIG.items():
        set_conf(key, value)


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample tables, then small skewed, dirty tables under the large-scale config."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
