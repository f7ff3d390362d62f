import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
# Python workers import the package from the repository as the driver does.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(REPO), os.environ.get("PYTHONPATH", "")) if p)
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")
