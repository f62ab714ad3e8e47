import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesops.llm import entries, tiles
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return `EDGE_CASE_ROWS` plus columns whose names collide with those operators use or return."""
    return documents(spark, EDGE_CASE_ROWS).select(
        "*", *(lit("own").alias(n) for n in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Override thresholds so small inputs exercise the large-group and skew-handling code paths."""
    monkeypatch.setattr(tiles, "BLOCK_ITEMS", 5)
    monkeypatch.setattr(entries, "BUCKET_ENTRIES", 200)
    monkeypatch.setattr(entries, "PROBE_SHARE", 0.5)
    monkeypatch.setattr(entries, "HOT_IN_PROBE", 6)
