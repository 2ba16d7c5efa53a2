"""Fixtures: a Spark session, the sample tables and DuckDB over the same tables."""

import os
from pathlib import Path

import pytest

from starsieve.operators import joins
from starsieve.session import build_session
from starsieve.sources.files import Location
from starsieve.sources.outputs import OutputFolder
from tests.helpers import Dataset
from tests.odd_tables import spoil, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a non-UTC time zone, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Bogota",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
    }
    session = build_session("starsieve-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """The mid-sized sample tables."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny():
    """The smallest sample tables."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd(tiny, tmp_path_factory):
    """The smallest tables with injected nulls, edge-case values and skew from duplicate rows."""
    return write_tables(Path(tiny.dir), tmp_path_factory.mktemp("odd"), spoil)


@pytest.fixture(scope="session", params=["sample", "odd"])
def data(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def altered(tiny, tmp_path_factory):
    """A factory that copies the smallest tables, setting given columns per table to constants."""

    def build_dataset(**overrides):
        def apply_overrides(table_name, rows):
            return [row | overrides.get(table_name, {}) for row in rows]

        return write_tables(
            Path(tiny.dir), tmp_path_factory.mktemp("altered"), apply_overrides
        )

    return build_dataset


@pytest.fixture
def folder(spark, tmp_path):
    """An empty folder."""
    return Location(spark, str(tmp_path / "folder"))


@pytest.fixture
def out(spark, tmp_path):
    """An empty output folder."""
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def settings(spark):
    """A function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Simulate large-data plans by disabling automatic broadcast joins and partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def salted(as_if_large, monkeypatch):
    """Like ``as_if_large``, but also treat keys with 20 or more rows as hot keys to be salted."""
    monkeypatch.setattr(joins, "SLICE_ROWS", 10)
