"""Table definitions and schemas for the warehouse, the CRM and the queues between them."""

from dataclasses import dataclass, replace
from typing import Any

ORDER_ID = "cafe_ord_dw_id"
LINE_ID = "cafe_ord_line_item_dw_id"
# Natural key of an order. Line items also carry it, and a resent order shares it with the original.
ORDER_KEY = ["day_dw_id", "cafe_dw_id", "pos_ord_nbr"]
MEMBER_ID = "catering_member_dw_id"
# ID of the member this one was merged into, or its own ID if it was never merged.
MEMBER_XREF_ID = "catering_member_dw_id_xref"


@dataclass(frozen=True)
class Table:
    """Definition of a table that jobs read or write.

    Tables with a `source_name` are initialized from that source table, filtered by `selector`.
    All others are created by jobs and take their schema from the rows written.

    `stamp` lists the ordering columns that determine the latest version of a row. If
    `part_column` is set, a run overwrites only the partitions it touches.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    source_name: str | None = None
    selector: str | None = None
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    stamp: tuple[str, ...] = ()
    part_column: str | None = None


def _define_source_table(
    name: str, key: str | None, schema: str, **kwargs: Any
) -> Table:
    return Table(
        name,
        " ".join(schema.split()),
        (key,) if key else (),
        source_name=name,
        **kwargs,
    )


_WAREHOUSE_AUDIT_COLUMNS = ("update_dttm", "version")

ORDERS = _define_source_table(
    "f_cafe_ord",
    "cafe_ord_dw_id",
    """
    cafe_ord_dw_id BIGINT, day_dw_id BIGINT, cafe_dw_id BIGINT, ord_dest_dw_id BIGINT,
    ord_src_sys_dw_id BIGINT, std_ord_status_dw_id BIGINT, catering_member_dw_id BIGINT,
    bus_segment_dw_id BIGINT, pos_ord_nbr BIGINT, pos_catering_cust_nbr BIGINT,
    pos_emp_server_id BIGINT, pos_cust_acct_id STRING, pos_on_acct_nbr STRING,
    pos_loyalty_card_nbr STRING, pos_ord_comments STRING, src_sys_ord_nbr STRING,
    pos_orig_close_dttm TIMESTAMP_NTZ, insert_dttm TIMESTAMP_NTZ, update_dttm TIMESTAMP_NTZ,
    version BIGINT,
    tot_txn_usd_amt DECIMAL(18,2), grs_usd_amt DECIMAL(18,2), net_tot_usd_amt DECIMAL(18,2),
    tax_usd_amt DECIMAL(18,2), srvc_chg_usd_amt DECIMAL(18,2), tip_usd_amt DECIMAL(18,2),
    tot_txn_loc_amt DECIMAL(18,2), grs_loc_amt DECIMAL(18,2), net_tot_loc_amt DECIMAL(18,2),
    tax_loc_amt DECIMAL(18,2), srvc_chg_loc_amt DECIMAL(18,2), tip_loc_amt DECIMAL(18,2),
    net_loc_amt DECIMAL(18,2)
    """,
    stamp=_WAREHOUSE_AUDIT_COLUMNS,
    part_column="day_dw_id",
)

LINES = _define_source_table(
    "f_cafe_ord_line_item",
    "cafe_ord_line_item_dw_id",
    """
    cafe_ord_line_item_dw_id BIGINT, cafe_ord_dw_id BIGINT, day_dw_id BIGINT, cafe_dw_id BIGINT,
    pos_ord_nbr BIGINT, catering_member_dw_id BIGINT, std_line_dw_id BIGINT,
    std_ord_status_dw_id BIGINT, ord_dest_dw_id BIGINT, disc_loc_amt DECIMAL(18,2),
    update_dttm TIMESTAMP_NTZ, version BIGINT
    """,
    stamp=_WAREHOUSE_AUDIT_COLUMNS,
    part_column="day_dw_id",
)

MEMBERS = _define_source_table(
    "dim_catering_membership",
    "catering_member_dw_id",
    """
    catering_member_dw_id BIGINT, catering_member_dw_id_xref BIGINT, catering_cust_nbr BIGINT,
    hub_cust_id STRING, update_dttm TIMESTAMP_NTZ, version BIGINT
    """,
    stamp=_WAREHOUSE_AUDIT_COLUMNS,
)

CAFES = _define_source_table(
    "dim_cafe",
    "cafe_dw_id",
    """
    cafe_dw_id BIGINT, cafe_nbr BIGINT, cafe_name STRING, cafe_email STRING, opened_date DATE,
    closed_date DATE, cafe_status STRING, corporate_flag STRING, franchise STRING, address STRING,
    city STRING, state_code STRING, postal_code STRING, country_dw_id BIGINT, phone_nbr STRING,
    region_name STRING, market_name STRING, district_mgrname STRING, district_mgremail STRING,
    cafe_manager STRING, price_tier_code STRING, update_dttm TIMESTAMP_NTZ
    """,
)

LOOKUP = _define_source_table(
    "dim_lookup",
    "dw_id",
    "dw_id BIGINT, dim_name STRING, code STRING, label STRING, day_date DATE",
)

ASSIGNMENTS = _define_source_table(
    "dim_assignment_span_wd",
    None,
    """
    employee_dw_id BIGINT, first_name STRING, last_name STRING, employee_nbr STRING,
    span_type_code STRING, span_value BIGINT, span_code STRING, span_desc STRING,
    effective_start_date TIMESTAMP_NTZ, effective_end_date TIMESTAMP_NTZ
    """,
)

MERGE_QUEUE = _define_source_table(
    "dim_catering_member_merge",
    "merge_seq",
    """
    merge_seq STRING, old_catering_cust_nbr BIGINT, new_catering_cust_nbr BIGINT, status STRING,
    insert_dttm TIMESTAMP_NTZ, update_dttm TIMESTAMP_NTZ, version BIGINT, load_dw_id BIGINT
    """,
    stamp=_WAREHOUSE_AUDIT_COLUMNS,
)

CRM_RECORDS = _define_source_table(
    "crm_record",
    "id",
    """
    id STRING, object_type STRING, external_id STRING, parent_id STRING, name STRING,
    status STRING, ccd_account_number BIGINT, first_name STRING, last_name STRING, open_date DATE,
    close_date DATE, activity_date DATE, amount DECIMAL(18,2),
    average_num_orders_ytd DECIMAL(18,2), was_updated_in_crm BOOLEAN,
    last_modified_date TIMESTAMP_NTZ
    """,
    stamp=("last_modified_date",),
)

ADDITIONAL_CONTACT_SLOTS = range(1, 5)

_ADDITIONAL_CONTACTS_DDL = ", ".join(
    f"additional_contact_name_{n} STRING, additional_contact_email_{n} STRING, "
    f"additional_contact_phone_{n} STRING, email_invoices_to_additional_contact_{n} BOOLEAN"
    for n in ADDITIONAL_CONTACT_SLOTS
)

CHARGE_ACCOUNTS = _define_source_table(
    "cca_record",
    "id",
    f"""
    id STRING, entity STRING, cca_number STRING, status STRING, last_modified_date TIMESTAMP_NTZ,
    cca_oracle_id STRING, org_number STRING, organization_name STRING, taxpayer_id STRING,
    set_of_books STRING, org_billing_street_address STRING, org_billing_street_address_2 STRING,
    org_billing_city STRING, org_billing_state STRING, org_billing_zip STRING,
    org_billing_country STRING, org_is_subaccount BOOLEAN, primary_org_unchanged BOOLEAN,
    subaccount_department STRING, primary_taxpayer_id STRING, primary_organization_name STRING,
    primary_organization_number STRING, primary_organization_ccd_number STRING,
    primary_organization_cca_number STRING, po_number_required BOOLEAN, standard_po_number STRING,
    send_invoices_via_email BOOLEAN, tax_exempt BOOLEAN, tax_exempt_number STRING,
    contact_name STRING, contact_email STRING, contact_phone STRING,
    email_invoices_to_contact BOOLEAN, {_ADDITIONAL_CONTACTS_DDL},
    requested_by_name STRING, requested_date DATE, start_date DATE, end_date DATE,
    user_oracle_id STRING, first_name STRING, last_name STRING, account STRING,
    ccd_account_number STRING, cafe_oracle_id STRING, cafe_number STRING,
    cca_organization_name STRING
    """,
)

_ADDRESSES_DDL = """addresses ARRAY<STRUCT<
    customer_hub_id: STRING, crm_id: STRING, is_delete: BOOLEAN, street: STRING>>"""

CHANGES = _define_source_table(
    "change_record",
    "change_seq",
    f"""
    change_seq BIGINT, kind STRING, changed_dttm TIMESTAMP_NTZ, crm_id STRING, external_id STRING,
    ccd_account_number BIGINT, merged_account_number BIGINT, client_type STRING,
    first_name STRING, last_name STRING, {_ADDRESSES_DDL},
    activity_date DATE, call_type STRING, subject STRING, business_dt STRING, order_date DATE,
    store_nbr BIGINT, pos_ord_nbr BIGINT, cafe_ord_dw_id BIGINT, dest_to STRING,
    amount DECIMAL(18,2), sf_processed_flag INT, edw_processed_flag INT
    """,
)

# Incremental feeds: full rows for updated orders and merge requests, and later change records.
ORDER_UPDATES = _define_source_table(
    "order_update", "update_seq", f"update_seq BIGINT, {ORDERS.schema}"
)
REQUEST_UPDATES = _define_source_table(
    "merge_request_update", "update_seq", f"update_seq BIGINT, {MERGE_QUEUE.schema}"
)
NEXT_CHANGES = _define_source_table("next_change_record", "change_seq", CHANGES.schema)

# This library adds two columns: `result_seq` identifies the CRM response that produced the entry,
# if any, and `payload` holds the full payload of the failed write as JSON.
SYNC_ERRORS = _define_source_table(
    "sync_error",
    "error_id",
    """
    error_id BIGINT, entity STRING, record_key STRING, status_code STRING, message STRING,
    origin STRING, error_type STRING, stored_dttm TIMESTAMP_NTZ, store_nbr BIGINT,
    cust_acct BIGINT, transaction_dt DATE, amount DECIMAL(18,2), result_seq BIGINT, payload STRING
    """,
    part_column="entity",
)

SYNC_ERROR_PAYLOADS = _define_source_table(
    "sync_error_payload",
    "error_id",
    f"""
    error_id BIGINT, crm_id STRING, external_id STRING, ccd_account_number BIGINT,
    client_type STRING, first_name STRING, last_name STRING, {_ADDRESSES_DDL},
    activity_date DATE, call_type STRING, subject STRING
    """,
)

CRM_WRITE_RESULTS = _define_source_table(
    "crm_write_result",
    "result_seq",
    """
    result_seq BIGINT, entity STRING, batch_id BIGINT, record_key STRING,
    written_dttm TIMESTAMP_NTZ, success BOOLEAN, crm_id STRING,
    errors ARRAY<STRUCT<status_code: STRING, message: STRING>>
    """,
)

REASSIGNMENTS = replace(
    CHANGES,
    name="destination_reassignment",
    selector="kind = 'DESTINATION'",
    schema="change_seq BIGINT, kind STRING, changed_dttm TIMESTAMP_NTZ, order_date DATE, "
    "store_nbr BIGINT, pos_ord_nbr BIGINT, dest_to STRING, amount DECIMAL(18,2), "
    "sf_processed_flag INT, edw_processed_flag INT",
)


def _define_crm_table(name: str, *object_types: str) -> Table:
    """Define a table of CRM records of the given types, partitioned by type if there are several."""
    quoted_types = ", ".join(f"'{object_type}'" for object_type in object_types)
    return replace(
        CRM_RECORDS,
        name=name,
        selector=f"object_type IN ({quoted_types})",
        partition_by=("object_type",) if len(object_types) > 1 else (),
    )


CRM_SALES = _define_crm_table("crm_sale", "SALE")
CRM_DISCOUNTS = _define_crm_table("crm_discount", "DISCOUNT")
CRM_MERGES = _define_crm_table("crm_merge", "MERGE")
CRM_CLIENTS = _define_crm_table("crm_client", "ACCOUNT", "LEAD")
CRM_ADDRESSES = _define_crm_table("crm_address", "ADDRESS")
CRM_ACTIVITIES = _define_crm_table("crm_activity", "TASK", "EVENT")
CRM_BONUS_PERIODS = _define_crm_table("crm_bonus_period", "BONUS_PERIOD")
CRM_BONUS_LOGS = _define_crm_table("crm_bonus_log", "BONUS_LOG")
CRM_CAFES = replace(
    _define_crm_table("crm_cafe", "CAFE"),
    schema=f"{CRM_RECORDS.schema}, catering_coordinators STRING",
)
CRM_TABLES = (
    CRM_SALES,
    CRM_DISCOUNTS,
    CRM_MERGES,
    CRM_CLIENTS,
    CRM_ADDRESSES,
    CRM_ACTIVITIES,
    CRM_BONUS_PERIODS,
    CRM_BONUS_LOGS,
    CRM_CAFES,
)
