"""Tests for reports on small datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from salesops.queries import cafes, merges, reconciliation
from tests.support import (
    NOON,
    cafe,
    crm,
    line,
    member,
    merge,
    order,
    values,
    write_tables,
)

WAREHOUSE_ROWS = {"cafes": [cafe(1), cafe(2)], "members": [member(1)]}


def make_april_timestamp(day):
    return datetime(2025, 4, day, 12)


def test_sales_are_credited_while_job_and_department_spans_overlap(spark, tmp_path):
    def make_span(employee_id, dept_code, start_day, end_day):
        span_type = "DEPT_DW_ID" if dept_code else "JOB_CODE_DW_ID"
        return {
            "employee_dw_id": employee_id,
            "span_type_code": span_type,
            "span_code": dept_code,
            "span_desc": "Catering Coordinator",
            "effective_start_date": make_april_timestamp(start_day),
            "effective_end_date": make_april_timestamp(end_day),
        }

    spans = [
        # Employee 1 is a coordinator on April 2-5 and from April 10, and changes cafe on April 12.
        *(make_span(1, None, 2, 5), make_span(1, None, 10, 30)),
        *(
            make_span(1, "600001", 1, 8),
            make_span(1, "600001-B", 4, 12),
            make_span(1, "600002", 12, 30),
        ),
        *(make_span(2, None, 1, 30), make_span(2, "600001", 5, 7)),
    ]
    cafe_sale_days = [
        (1, 1),
        (1, 2),
        (1, 5),
        (1, 7),
        (1, 9),
        (1, 12),
        (1, 13),
        (2, 11),
        (2, 20),
    ]
    orders = [
        order(
            day,
            cafe_dw_id=cafe_id,
            pos_orig_close_dttm=make_april_timestamp(day),
            tot_txn_usd_amt=Decimal(day),
        )
        for cafe_id, day in cafe_sale_days
    ]
    source_dir = write_tables(tmp_path, spans=spans, orders=orders, **WAREHOUSE_ROWS)
    assert sorted(cafes.coordinator_sales_credit(spark, source_dir).collect()) == [
        (1, date(2025, 4, 1), 4, 1, 2 + 5 + 12 + 20),
        (2, date(2025, 4, 1), 2, 1, 5 + 7),
    ]


def test_merge_preview_counts_members_referencing_either_side_except_new_member(
    spark, tmp_path
):
    member_xrefs = {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    source_dir = write_tables(
        tmp_path,
        members=[
            member(n, catering_member_dw_id_xref=xref)
            for n, xref in member_xrefs.items()
        ],
        orders=[order(n, n, tot_txn_usd_amt=Decimal(10**n)) for n in member_xrefs],
        queue=[merge("A", 1, 3), merge("B", 1, 9), merge("C", 1, 5, status="LOADED")],
    )
    assert sorted(merges.merge_impact_preview(spark, source_dir).collect()) == [
        ("A", "ready", 2, 3, 10 + 100 + 10_000),
        ("B", "unknown_customer", None, None, None),
    ]


def test_resent_sale_is_listed_with_its_original(spark, tmp_path):
    orders = [
        order(1, pos_ord_nbr=7),
        order(2, pos_ord_nbr=7, tot_txn_usd_amt=Decimal(11)),
        order(3, pos_ord_nbr=7, cafe_dw_id=2),
        order(4, pos_ord_nbr=7, bus_segment_dw_id=1),
        *(order(n, pos_ord_nbr=None) for n in (5, 6)),
    ]
    resent_df = reconciliation.resent_sales(
        spark, write_tables(tmp_path, orders=orders, **WAREHOUSE_ROWS)
    )
    columns = "cafe_ord_dw_id", "original_dw_id", "copies", "total_amt", "original_amt"
    assert values(resent_df, *columns) == [(2, 1, 2, 11, 10)]


def test_orphaned_records_are_classified_by_parent_issue(spark, tmp_path):
    dead_cafe = cafe(2, cafe_status="Dead", update_dttm=NOON + timedelta(days=9))
    records = [
        *(crm("CAFE", f"C{n}", external_id=f"60000{n}") for n in (1, 2)),
        crm("LEAD", "L1"),
        *(
            crm("SALE", f"of {parent}", parent_id=parent)
            for parent in ("C1", "C2", "L1", None)
        ),
        crm("ADDRESS", "home", parent_id="L1"),
        crm("BONUS_LOG", "log", parent_id="gone"),
    ]
    source_dir = write_tables(tmp_path, crm=records, cafes=[dead_cafe])
    assert values(
        reconciliation.orphaned_crm_records(spark, source_dir), "id", "issue"
    ) == [
        ("log", "unknown_parent"),
        ("of C2", "parent_to_be_purged"),
        ("of L1", "unknown_parent"),
        ("of None", "no_parent"),
    ]


def test_discount_reconciliation_classifies_each_mismatch_type(spark, tmp_path):
    crm_discounts = [("1-D1", 1), ("3-D1", 2), ("4-D1", 1), ("4-D1", 1), ("9-D1", 1)]
    source_dir = write_tables(
        tmp_path,
        lines=[line(n, n) for n in range(1, 5)],
        crm=[
            crm("DISCOUNT", f"R{n}", external_id=key, amount=amount)
            for n, (key, amount) in enumerate(crm_discounts)
        ],
    )
    assert sorted(
        reconciliation.discount_reconciliation(spark, source_dir).collect()
    ) == [
        ("2-D1", "missing_in_crm", 0, 1, None),
        ("3-D1", "amount", 1, 1, 2),
        ("4-D1", "repeated_in_crm", 2, 1, 2),
        ("9-D1", "not_in_warehouse", 1, None, 1),
    ]
