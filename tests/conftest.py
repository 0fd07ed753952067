"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from dealdesk.operators import encoding, ordering, quantiles, sizing
from dealdesk.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a sample data directory with enough deals for model training and distribution tests."""
    return sample_data_dir("sf0.01")


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the synthetic edge-case tables and the sample tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(encoding, "MOST_LITERAL_CATEGORIES", 1)
    monkeypatch.setattr(sizing, "SMALL_BYTES", 1)
    monkeypatch.setattr(sizing, "MOST_SALTS", 3)
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 9)
    monkeypatch.setattr(quantiles, "CELLS_PER_OCTAVE", 1)
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 30)
    monkeypatch.setattr(quantiles, "SLICES", 16)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
