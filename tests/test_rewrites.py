"""Tests that updating a few rows of a large table does not shuffle the unchanged rows."""

import pyarrow.parquet as pq
import pytest
from salesops.operators import sieve
from salesops.sources.tables import CHANGES, LINES, ORDER_UPDATES, ORDERS
from tests.support import merge, values


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize(
    ("words", "most_candidates"), [(1 << 20, 210), (64, 400), (1, 10_000)]
)
def test_prefilter_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, words, most_candidates
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    df = spark.range(10_000).selectExpr(
        "id", "IF(id % 7 = 0, NULL, string(id)) AS name"
    )
    ids_df = spark.range(200).selectExpr("int(id % 100) AS id")
    names_df = spark.range(500, 600).selectExpr(
        "IF(id = 500, NULL, string(id)) AS name", "id"
    )
    candidate_ids, excluded_ids = (
        values(split_df, "id")
        for split_df in sieve.prefilter_by_keys(df, ids_df, names_df)
    )
    assert sorted(candidate_ids + excluded_ids) == list(range(10_000))
    assert {*range(100), *(n for n in range(501, 600) if n % 7)} <= set(candidate_ids)
    assert len(candidate_ids) <= most_candidates
