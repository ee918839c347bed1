from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

# The tests run thousands of tiny jobs, so run time is dominated by allocation, codegen and bookkeeping overhead.
SMALL_JOB_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that query tests read",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*,2]")
        .appName("foldcraft-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SMALL_JOB_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )
