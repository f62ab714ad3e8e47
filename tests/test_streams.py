"""Tests that streaming results do not depend on batch boundaries, arrival order or restarts."""

import random
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from salesops import cli
from salesops.queries.catalog import discover_queries
from salesops.queries.defaults import NOW
from salesops.sources.store import Store
from salesops.sources.tables import CRM_MERGES, CRM_SALES, SYNC_ERRORS, LINES, ORDERS
from salesops.streaming import changes, sales, updates
from salesops.streaming.batches import TriggerConfig
from tests.support import (
    add_rows,
    cafe,
    crm,
    line,
    member,
    merge,
    order,
    values,
)

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}
STREAMED_TABLES = ("orders", "lines", "queue", "crm", "changes", "replies")
STREAMED_TABLES += ("order_updates", "request_updates")


class FlakyStore(Store):
    """Store that fails twice in the second micro-batch: before the commit, then just after it."""

    faults = ("before", "after")

    @contextmanager
    def run(self, job, now=None, batch_id=-1):
        fault = None
        if batch_id == 1 and self.faults:
            fault, *self.faults = self.faults
        with super().run(job, now, batch_id) as run:
            yield run
            if fault == "before":
                raise InterruptedError("stopped by the test")
        if fault == "after":
            raise InterruptedError("stopped by the test")


def test_stale_merge_request_version_does_not_overwrite_status(store_of):
    store = store_of(queue=[merge("M", 1, 2, status="FAIL1", version=2)])
    for status, version, expected_status in (
        ("NEW", 0, "FAIL1-2"),
        ("INWORK", 1, "FAIL1-2"),
        ("LOADED", 3, "Success"),
    ):
        add_rows(
            store.source.folder,
            queue=[merge("M", 1, 2, status=status, version=version)],
        )
        changes.publish_merge_statuses(store).awaitTermination()
        assert values(store.read(CRM_MERGES), "status") == [expected_status]


def test_streamed_sales_are_written_to_crm_or_sync_errors(store_of):
    store = store_of(
        cafes=[cafe(1), cafe(2)],
        members=[member(1)],
        orders=[order(1), order(2), order(3, cafe_dw_id=2)],
        crm=[
            crm("CAFE", "C1", external_id="600001"),
            crm("SALE", "S1", external_id="1", status="Won"),
        ],
    )
    sales.sync_sales(store).awaitTermination()
    crm_sales = values(store.read(CRM_SALES), "external_id", "status", "amount")
    assert crm_sales == [("1", "Won", 10), ("2", None, 10)]
    assert values(store.read(SYNC_ERRORS), "record_key") == ["3"]


def test_resolved_placeholder_creates_correction_request_and_updates_order_lines(
    store_of,
):
    store = store_of(
        cafes=[cafe(1)],
        members=[member(1, catering_cust_nbr=-1), member(2)],
        orders=[order(1, pos_cust_acct_id="H2"), order(2)],
        lines=[line(1, 1), line(2, 2)],
    )
    sales.resolve_placeholders(store).awaitTermination()
    assert values(store.read(sales.PLACEHOLDERS_TO_REVIEW), "cafe_ord_dw_id") == [2]
    add_rows(
        store.source.folder,
        orders=[order(3, pos_cust_acct_id="H2")],
        lines=[line(3, 3)],
    )
    sales.resolve_placeholders(store).awaitTermination()
    requests = values(
        store.read(sales.PLACEHOLDER_CORRECTIONS), "cafe_ord_dw_id", "result_code"
    )
    assert requests == [(1, 1), (3, 1)]
    for table in (ORDERS, LINES):
        stored_rows = values(
            store.read(table), "cafe_ord_dw_id", "catering_member_dw_id", "version"
        )
        assert stored_rows == [(1, 2, 1), (2, 1, 0), (3, 2, 1)]


def test_late_update_syncs_to_crm_without_overwriting_newer_order_or_sync_error(
    store_of,
):
    def make_update(seq, **overrides):
        return order(1, update_seq=seq, version=seq, tot_txn_usd_amt=seq, **overrides)

    store = store_of(
        cafes=[cafe(1), cafe(2)],
        members=[member(1)],
        orders=[order(1)],
        crm=[crm("CAFE", "C1", external_id="600001")],
    )
    for batch in (
        [make_update(3, cafe_dw_id=2)],
        [make_update(2)],
        [make_update(1), make_update(2)],
    ):
        add_rows(store.source.folder, order_updates=batch)
        updates.follow_updates(store).awaitTermination()
    assert values(store.read(ORDERS), "version") == [3]
    assert values(store.read(CRM_SALES), "amount") == [2]
    assert values(store.read(SYNC_ERRORS), "record_key", "amount") == [("1", 3)]


def test_old_pairing_events_are_evicted_when_retention_is_set(store_of):
    orders = [order(1), order(2, update_dttm=NOW)]
    store = store_of(
        cafes=[cafe(1)], members=[member(1)], orders=orders, lines=[line(1, 1)]
    )
    sales.release_discounts(
        store, TriggerConfig(clock=lambda: NOW), timedelta(days=8)
    ).awaitTermination()
    assert values(store.read(sales.RELEASED_DISCOUNTS), "sale_dw_id") == [1]
    assert values(store.read(sales.PAIRING_EVENTS), "cafe_ord_dw_id") == [2]


def test_cli_retention_option_evicts_old_events_and_is_rejected_for_other_streams(
    spark, store_of
):
    orders = [order(1), order(2, update_dttm=datetime.now())]
    store = store_of(
        cafes=[cafe(1)], members=[member(1)], orders=orders, lines=[line(1, 1)]
    )
    options = [
        "--source",
        store.source.folder,
        "--state",
        store.folder,
        "--forget-after",
        "30",
    ]
    cli.main(["stream", "discounts_with_sales", *options], spark)
    assert values(
        Store(store.source, store.folder).read(sales.PAIRING_EVENTS), "cafe_ord_dw_id"
    ) == [2]
    with pytest.raises(SystemExit, match="does not take"):
        cli.main(["stream", "change_dedup", *options], spark)
