"""Shared fixtures, including the Spark session and sample snapshots."""

import os
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from linkreel.graph import edges
from linkreel.operators import skew
from linkreel.sources.store import SnippetStore, batch_name
from tests import services


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone. Results must not depend on the zone."""
    cloudpickle.register_pickle_by_value(services)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to the sample snapshot with about 12,000 links."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> SnippetStore:
    """Return a store whose folder and table do not exist yet."""
    return SnippetStore(spark, str(tmp_path / "store"), f"store_{batch_name()}")


@pytest.fixture
def service(tmp_path) -> services.EchoService:
    return services.EchoService(tmp_path / "requests.jsonl")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table plans: no auto-broadcast or AQE coalescing, and a 10-row skew threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", 3)
    monkeypatch.setattr(edges, "MIN_EDGES_TO_CACHE", 10)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
