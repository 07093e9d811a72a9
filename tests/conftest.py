"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barlytics-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("barlytics-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="barlytics-case-")


def rows(df, order=None):
    """A DataFrame's rows as plain tuples, sorted for comparison."""
    cols = df.columns
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same_rows(got, want, places: int = 9):
    """Equal as multisets of rows, doubles compared to ``places`` decimals."""

    def norm(t):
        return tuple(round(v, places) if isinstance(v, float) else v for v in t)

    g = sorted(map(norm, rows(got)), key=repr)
    w = sorted(map(norm, rows(want)), key=repr)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    assert g == w
