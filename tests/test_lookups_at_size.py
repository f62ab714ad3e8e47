"""Tests that looking up a few keys in a large table shuffles little more than the matching rows."""

import re

import pytest

from salesops.operators.records import upsert
from salesops.queries.defaults import NOW
from salesops.sources.tables import CRM_SALES, ORDERS
from tests.support import crm, get_formatted_plan


@pytest.fixture(autouse=True)
def only_code_tables_are_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def get_max_shuffle_size(executed_df):
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_formatted_plan(executed_df)
    )
    return max(map(float, row_counts))


def test_upsert_shuffles_only_matching_records(spark, store_of):
    store = store_of(
        crm=[crm("SALE", f"S{n}", external_id=str(n)) for n in range(5000)]
    )
    changes_df = spark.range(4990, 5002).selectExpr(
        "'SALE' object_type", "string(id) external_id"
    )
    upserted_df = upsert(store.read(CRM_SALES), changes_df, "external_id", NOW)
    assert (
        sorted(row.action for row in upserted_df.collect())
        == ["inserted"] * 2 + ["updated"] * 10
    )
    assert get_max_shuffle_size(upserted_df) < 50
