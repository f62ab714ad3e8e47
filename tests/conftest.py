import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from salesops.session import get_session
from salesops.sources.readers import FolderSource
from salesops.sources.store import Store
from tests.support import Rows, force_large_table_paths, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store_of(spark: SparkSession, tmp_path: Path) -> Callable[..., Store]:
    """Return a factory that creates a store backed by source tables with the given rows."""

    def create_store(**rows_by_table: Rows) -> Store:
        source = FolderSource(spark, write_tables(tmp_path / "source", **rows_by_table))
        return Store(source, str(tmp_path / "state"))

    return create_store


@pytest.fixture
def small_keys_are_hot(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force keys with only a few rows through the skew-handling code path."""
    force_large_table_paths(monkeypatch)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)
