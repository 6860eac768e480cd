"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_tables
from tillroll.session import create_local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with historical DST gaps, which must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.icu.caseMappings.enabled": "true",
    }
    session = create_local_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_value(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_value
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def get_generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
