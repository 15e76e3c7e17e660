"""Fixtures for the shared Spark session and the jobs' input data folders."""

from __future__ import annotations

import uuid

import pytest

from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import data_dir, start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "awkward", "empty"])
def folder(request) -> str:
    """Parametrize a test over the four data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def name() -> str:
    """Return a unique table name for the test."""
    return f"table_{uuid.uuid4().hex}"
