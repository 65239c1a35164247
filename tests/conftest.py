"""Shared fixtures: one local Spark session and the folders of the landed test feeds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

FEEDS = ("lane_counts", "count_stations", "weather_days", "weather_payloads", "collisions")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("roadlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="roadlake-tests-")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.roadlake.lake.root", os.path.join(scratch, "lake"))
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="roadlake-run-")
