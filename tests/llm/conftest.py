"""Fixtures for the corpus operators."""

import pytest

from tests.support import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def corpus(request) -> str:
    """Parametrize a test over the sample dataset and its variant with nulls."""
    return data_dir(request.param)
