"""Shared fixtures: one local Spark session with a scratch checkpoint folder, and the test data folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from wardline.session import configure


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("spark.wardline.output.dir", str(scratch / "output"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    configure(session)
    yield session
    session.stop()
