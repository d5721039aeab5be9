import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logspark-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A new folder for each test; nothing is deleted afterwards."""
    return tempfile.mkdtemp(prefix="logspark-test-")


def lines_df(spark, values, file="access.log"):
    """``file, line_no, value`` rows from a list of text lines."""
    rows = [(file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")
