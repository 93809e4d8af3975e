"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from streamtally.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.rows import ALL_TABLES, write_table

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Create a session with an unusual UTC offset and DST, which must not affect any result."""
    session = build_session(
        "streamtally-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _standard_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _standard_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _standard_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-tables")
    for table in ALL_TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)
