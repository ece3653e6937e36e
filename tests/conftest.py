"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1; it has no
default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(scale: str = "sf0.001") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("pagesift-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagesift-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pagesift-test-")
