"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from subsight.session import get_session
from subsight.sources.shop import Shop
from tests.awkward_shop import write_edge_case_shop
from tests.helpers import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # In a single JVM, these settings let sessions, planning and tasks share compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def writes(monkeypatch, configure):
    """Record the location and physical plan of every Parquet write during a test."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, location):
        recorded_writes.append((location, get_physical_plan(writer._df)))
        original_write(writer, location)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_shop(folder, seed=1)
    return str(folder)


@pytest.fixture
def shop(spark, awkward_dir):
    return Shop.from_folder(spark, awkward_dir)
