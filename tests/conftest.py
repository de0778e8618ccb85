"""Shared fixtures: a local Spark session and the folders of input tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table sets (and ``odd``, a small set with NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fleet-exposure-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
