"""Shared fixtures for the Spark session and source tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from martwright.operators.slicing import MIN_SLICE_ROWS_SETTING
from martwright.session import build_session
from martwright.sources.warehouse import Warehouse
from tests.messy_data import MessyTableGenerator, write_empty_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return MessyTableGenerator(seed=0).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small tables exercise the slicing code path."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 6}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
