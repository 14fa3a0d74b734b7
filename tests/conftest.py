import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 inputs (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="helioframe-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="helioframe-test-")
