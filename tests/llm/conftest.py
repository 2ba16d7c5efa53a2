"""Fixtures for the training-data tests."""

import os
from pathlib import Path

import pytest

from tests.helpers import Dataset


@pytest.fixture(scope="session")
def large_sample():
    """Return the largest sample dataset (scale factor 0.1)."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
