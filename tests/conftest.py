"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample datasets."""

import os
from pathlib import Path

import pytest

from quarterbook.session import build_session
from quarterbook.sources.warehouse import Warehouse

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "quarterbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
