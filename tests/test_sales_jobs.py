"""Tests for sale and discount job output, including interrupted runs and reruns."""

from datetime import timedelta

import pytest
from salesops.queries import sales as queries
from salesops.queries.defaults import NOW
from salesops.queries.discounts import discounts_by_date
from salesops.sources.tables import SYNC_ERRORS, LINES, ORDERS
from tests.support import (
    crm,
    get_formatted_plan,
    values,
)

CRM_CAFE = crm("CAFE", "C1", external_id="600001")
TOMORROW = NOW + timedelta(days=1)


def test_orders_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    plan = get_formatted_plan(
        queries.placeholder_backlog(spark, str(sample_data / "sf0.001"))
    )
    (scan,) = (node for node in plan.split("\n\n") if "f_cafe_ord.parquet" in node)
    assert (
        "EqualTo(bus_segment_dw_id,3)" in scan
        and "EqualTo(catering_member_dw_id" in scan
    )
    assert "pos_ord_comments" not in scan


@pytest.mark.parametrize(
    "query",
    [
        queries.catering_sales_by_date,
        queries.placeholder_sales_resolved,
        queries.count_catering_sales,
        discounts_by_date,
    ],
)
def test_date_range_is_pushed_down_to_fact_table_scan(spark, sample_data, query):
    plan = get_formatted_plan(query(spark, str(sample_data / "sf0.001")))
    (scan,) = (node for node in plan.split("\n\n") if "/f_cafe_ord" in node)
    assert "In(day_dw_id, [" in scan
