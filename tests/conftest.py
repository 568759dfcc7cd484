"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from cratemart.catalog import JOBS
from cratemart.session import build_session
from cratemart.sources.schemas import EVENT_FEEDS
from tests.messy import generate_messy_tables
from tests.support import write_shuffled_copy, collect_sorted_rows, write_tables

FEEDS = ("invoice_headers", *EVENT_FEEDS)
REGISTERS = ("outlets", "employees", "vehicles")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Some tests trigger repeated stage failures.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory):
    """Map dataset names to directories: synthetic edge cases, plus external data on demand."""
    messy = generate_messy_tables(seed=7)
    synthetic = {
        "messy": messy,
        "no_masters": {name: messy[name] for name in FEEDS + REGISTERS},
        "no_feeds": {name: rows for name, rows in messy.items() if name not in FEEDS},
        "empty": {},
    }
    paths = {
        name: write_tables(tmp_path_factory.mktemp(name), **t)
        for name, t in synthetic.items()
    }

    class LazyDatasetPaths(dict):
        def __missing__(self, name):
            if name == "reshuffled":
                self[name] = write_shuffled_copy(
                    self["sf0.01"], tmp_path_factory.mktemp(name)
                )
            else:
                self[name] = str(Path(os.environ["TEST_DATA_DIR"], name))
            return self[name]

    return LazyDatasetPaths(paths)


@pytest.fixture
def data_dir(spark, tmp_path):
    """Return a function that writes raw tables (empty unless given) and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "raw", **tables)


@pytest.fixture
def report(spark, data_dir):
    """Return a function that runs a named job on the given rows and collects sorted tuples."""
    return lambda name, **tables: collect_sorted_rows(
        JOBS[name](spark, data_dir(**tables))
    )


@pytest.fixture
def output_dir(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "new" / "mart")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table execution, with many tasks and no automatic broadcast joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
