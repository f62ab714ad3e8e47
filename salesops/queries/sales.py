"""Catering sales queries: extracts, CRM sync, and placeholder customer resolution."""

from pyspark.sql import DataFrame, SparkSession

from salesops.jobs import sales as jobs
from salesops.operators.records import apply_upserts
from salesops.plans import ledger, placeholders, sales
from salesops.plans.changes import KIND_ACCOUNT_BY_ORDER
from salesops.queries.corrections import RESULT_CODES_CTE
from salesops.queries.defaults import (
    LAST_RUN,
    NOW,
    SALES_CTE,
    SYNC_DAYS,
    read_all_sales,
    create_store,
)
from salesops.sources.readers import FolderSource
from salesops.sources.tables import CHANGES, CRM_SALES, SYNC_ERRORS, ORDERS

SALE_RECORD_COLUMNS = """
    store_nbr, tot_txn_usd_amt AS total_amt, grs_usd_amt AS pretax_sales_amt, net_loc_amt,
    net_tot_usd_amt AS pos_net_amt, tax_usd_amt AS tax_amt, srvc_chg_usd_amt AS delivery_amt,
    tip_usd_amt AS gratuity_amt, tot_txn_loc_amt AS loc_total_amt,
    grs_loc_amt AS loc_pretax_sales_amt, net_tot_loc_amt AS loc_pos_net_amt,
    tax_loc_amt AS loc_tax_amt, srvc_chg_loc_amt AS loc_delivery_amt,
    tip_loc_amt AS loc_gratuity_amt, pick_dlvry, pos_ord_comments AS other_info, cust_acct,
    pos_catering_cust_nbr AS pos_cust_acct, pos_on_acct_nbr,
    strftime(pos_orig_close_dttm, '%Y-%m-%d') AS transaction_dt, pos_emp_server_id AS emp_nbr,
    cafe_ord_dw_id AS transaction_num, src_desc, pos_ord_nbr AS pos_ord_num,
    pos_loyalty_card_nbr AS loy_card_nbr, src_sys_ord_nbr"""

_CHANGED_SALES_CTE = f"""{SALES_CTE},
changed AS (
    SELECT * FROM sales
    WHERE business_day BETWEEN '2025-02-15' AND '2025-04-30' AND update_dttm >= '2025-03-01 05:00'),
resolved AS (
    SELECT s.* REPLACE (m.catering_cust_nbr AS cust_acct)
    FROM changed s JOIN dim_catering_membership m ON m.hub_cust_id = s.pos_cust_acct_id
    WHERE s.cust_acct = -1 AND s.src_desc = 'CATERING_3_0')"""

_DEDUPLICATED_SALES_CTE = """offered AS (
    SELECT cafe_ord_dw_id::VARCHAR AS sale_number, 'fresh' AS origin, cust_acct AS rank, store_nbr,
           cust_acct, pos_orig_close_dttm::DATE AS transaction_dt, tot_txn_usd_amt AS amount
    FROM fresh
    UNION ALL
    SELECT record_key, 'replay', error_id, store_nbr, cust_acct, transaction_dt, amount
    FROM sync_error WHERE entity = 'SALE' AND record_key IS NOT NULL),
winners AS (
    SELECT *, (SELECT min(id) FROM crm_record
               WHERE object_type = 'CAFE' AND external_id = store_nbr::VARCHAR) AS cafe_id,
           EXISTS (FROM crm_record
                   WHERE object_type = 'SALE' AND external_id = sale_number) AS in_crm
    FROM offered
    QUALIFY row_number() OVER (
        PARTITION BY sale_number ORDER BY origin, rank DESC NULLS LAST) = 1)"""


def valid_catering_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catering sales joined to their dimensions."""
    return read_all_sales(FolderSource(spark, data_dir)).selectExpr(
        "cafe_ord_dw_id",
        "business_day",
        "store_nbr",
        "cust_acct",
        "pick_dlvry",
        "src_desc",
        "tot_txn_usd_amt AS total_amt",
    )


VALID_CATERING_ORDERS_SQL = f"""
WITH {SALES_CTE}
SELECT cafe_ord_dw_id, business_day, store_nbr, cust_acct, pick_dlvry, src_desc,
       tot_txn_usd_amt AS total_amt
FROM sales"""


def catering_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of each sale that changed since the last run."""
    return sales.build_sale_records(_read_changed_sales(FolderSource(spark, data_dir)))


CATERING_SALES_BY_DATE_SQL = (
    f"WITH {_CHANGED_SALES_CTE} SELECT {SALE_RECORD_COLUMNS} FROM changed"
)


def placeholder_sales_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed placeholder sales joined to members on hub ID, one record per match."""
    source = FolderSource(spark, data_dir)
    dims = source.dimensions()
    placeholder_sales = placeholders.changed_placeholder_sales(
        source.read(ORDERS), dims, LAST_RUN, SYNC_DAYS
    )
    return sales.build_sale_records(
        placeholders.with_each_hub_member(placeholder_sales, dims.members)
    )


PLACEHOLDER_SALES_RESOLVED_SQL = (
    f"WITH {_CHANGED_SALES_CTE} SELECT {SALE_RECORD_COLUMNS} FROM resolved"
)


def sales_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of each sale that an account correction references by order ID."""
    source = FolderSource(spark, data_dir)
    corrections = source.read(CHANGES).where(f"kind = '{KIND_ACCOUNT_BY_ORDER}'")
    return sales.build_sale_records(
        sales.get_sales_by_ids(source.read(ORDERS), source.dimensions(), corrections)
    )


SALES_BY_ID_SQL = f"""
WITH {SALES_CTE}
SELECT {SALE_RECORD_COLUMNS} FROM sales
WHERE cafe_ord_dw_id IN (
    SELECT cafe_ord_dw_id FROM change_record WHERE kind = 'ACCOUNT_BY_ORDER')"""


def count_catering_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales loaded since the last run, as a sanity check on the sync."""
    source = FolderSource(spark, data_dir)
    return sales.count_loaded_sales(
        source.read(ORDERS), source.dimensions(), LAST_RUN, SYNC_DAYS
    )


COUNT_CATERING_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT count(*) AS sale_count FROM sales
WHERE business_day BETWEEN '2025-02-15' AND '2025-04-30' AND insert_dttm >= '2025-03-01 06:00'"""


def order_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catering segment orders excluded from the CRM sales sync, with the reasons."""
    source = FolderSource(spark, data_dir)
    return sales.get_excluded_orders(source.read(ORDERS), source.dimensions())


ORDER_EXCLUSION_REASONS_SQL = """
SELECT * FROM (
    SELECT o.cafe_ord_dw_id,
           list_filter([
               CASE WHEN d.dw_id IS NULL THEN 'unknown_day' END,
               CASE WHEN c.cafe_dw_id IS NULL THEN 'unknown_cafe' END,
               CASE WHEN m.catering_member_dw_id IS NULL THEN 'unknown_member' END,
               CASE WHEN y.dw_id IS NULL THEN 'unknown_source' END,
               CASE WHEN t.dw_id IS NULL THEN 'unknown_destination' END,
               CASE WHEN s.dw_id IS NULL THEN 'unknown_status' END,
               CASE WHEN t.dw_id IS NOT NULL AND coalesce(t.code, '') NOT IN ('8', '64')
                    THEN 'other_destination' END,
               CASE WHEN s.dw_id IS NOT NULL AND s.label IS DISTINCT FROM 'Valid'
                    THEN 'not_valid' END], lambda reason: reason IS NOT NULL) AS reasons,
           o.tot_txn_usd_amt AS total_amt
    FROM f_cafe_ord o
    LEFT JOIN dim_lookup d ON d.dim_name = 'day' AND d.dw_id = o.day_dw_id
    LEFT JOIN dim_lookup t ON t.dim_name = 'ord_dest' AND t.dw_id = o.ord_dest_dw_id
    LEFT JOIN dim_lookup y ON y.dim_name = 'ord_src_sys' AND y.dw_id = o.ord_src_sys_dw_id
    LEFT JOIN dim_lookup s ON s.dim_name = 'ord_status' AND s.dw_id = o.std_ord_status_dw_id
    LEFT JOIN dim_cafe c ON c.cafe_dw_id = o.cafe_dw_id
    LEFT JOIN dim_catering_membership m ON m.catering_member_dw_id = o.catering_member_dw_id
    WHERE o.bus_segment_dw_id = 3)
WHERE len(reasons) > 0"""


def catering_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales at the cafe, market, region and chain levels."""
    return sales.build_monthly_rollup(read_all_sales(FolderSource(spark, data_dir)))


CATERING_SALES_ROLLUP_SQL = f"""
WITH {SALES_CTE}
SELECT date_trunc('month', business_day)::DATE AS sale_month,
       CASE grouping(region_name, market_name, cafe_dw_id)
            WHEN 0 THEN 'cafe' WHEN 1 THEN 'market' WHEN 3 THEN 'region' ELSE 'chain'
       END AS rollup_level,
       region_name, market_name, cafe_dw_id, count(*) AS sale_count,
       count(*) FILTER (destination_code = '64') AS delivery_count,
       count(*) FILTER (cust_acct = -1) AS placeholder_count,
       coalesce(sum(tot_txn_usd_amt), 0)::DECIMAL(28, 2) AS total_amt
FROM sales
GROUP BY sale_month, ROLLUP (region_name, market_name, cafe_dw_id)"""


def placeholder_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales still assigned to the placeholder customer by cafe and cause."""
    source = FolderSource(spark, data_dir)
    dims = source.dimensions()
    placeholder_sales = placeholders.placeholder_sales(source.read(ORDERS), dims)
    return placeholders.backlog(placeholder_sales, dims.members)


PLACEHOLDER_BACKLOG_SQL = f"""
WITH {SALES_CTE},
unknown AS (
    SELECT *, (SELECT count(*) FROM dim_catering_membership
               WHERE hub_cust_id = pos_cust_acct_id) AS holders
    FROM sales WHERE cust_acct = -1)
SELECT cafe_dw_id,
       CASE WHEN src_desc IS DISTINCT FROM 'CATERING_3_0' THEN 'other_source'
            WHEN pos_cust_acct_id IS NULL THEN 'no_hub_id'
            WHEN holders = 0 THEN 'unknown_hub_id'
            WHEN holders > 1 THEN 'shared_hub_id'
            WHEN (pos_orig_close_dttm::DATE = business_day) IS NOT TRUE THEN 'date_mismatch'
            ELSE 'resolvable' END AS cause,
       count(*) AS sale_count, coalesce(sum(tot_txn_usd_amt), 0)::DECIMAL(28, 2) AS total_amt,
       min(business_day) AS oldest_day
FROM unknown GROUP BY 1, 2"""


def union_with_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next sales sync: changed sales plus previously failed sales not among them."""
    source = FolderSource(spark, data_dir)
    changed_sales = jobs.as_payloads(_read_changed_sales(source), is_whole=False).drop(
        "payload"
    )
    return ledger.with_replays(changed_sales, source.read(SYNC_ERRORS), "SALE")


UNION_WITH_REPLAYS_SQL = f"""
WITH {_CHANGED_SALES_CTE}, fresh AS (FROM changed), {_DEDUPLICATED_SALES_CTE}
SELECT sale_number AS record_key, store_nbr, cust_acct, transaction_dt, amount, origin,
       EXISTS (FROM sync_error e WHERE entity = 'SALE' AND e.record_key = sale_number) AS in_ledger
FROM winners"""


def catering_sales_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed and previously failed sales into the CRM and return the resulting sales."""
    store = create_store(spark, data_dir, jobs.SYNC_JOB)
    return apply_upserts(
        store.read(CRM_SALES), jobs.sync_sales(store, NOW, SYNC_DAYS)
    ).select(
        "old_id",
        "external_id",
        "parent_id",
        "ccd_account_number",
        "close_date",
        "amount",
        "status",
        "action",
    )


CATERING_SALES_SYNC_JOB_SQL = f"""
WITH {_CHANGED_SALES_CTE}, fresh AS (FROM changed), {_DEDUPLICATED_SALES_CTE},
accepted AS (FROM winners WHERE cafe_id IS NOT NULL),
stored AS (FROM crm_record WHERE object_type = 'SALE')
SELECT r.id AS old_id, sale_number AS external_id, cafe_id AS parent_id,
       cust_acct AS ccd_account_number, transaction_dt AS close_date, w.amount, r.status,
       IF(in_crm, 'updated', 'inserted') AS action
FROM accepted w LEFT JOIN stored r ON r.external_id = sale_number
UNION ALL
SELECT id, external_id, parent_id, ccd_account_number, close_date, amount, status, 'kept'
FROM stored ANTI JOIN accepted ON external_id = sale_number"""


def member_number_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill customer numbers on placeholder sales in both systems and return each outcome."""
    store = create_store(spark, data_dir, jobs.BACKFILL_JOB)
    return jobs.backfill_member_numbers(store, NOW, SYNC_DAYS)


MEMBER_NUMBER_BACKFILL_JOB_SQL = f"""
WITH {_CHANGED_SALES_CTE}, fresh AS (FROM resolved), {_DEDUPLICATED_SALES_CTE},
requests AS (
    SELECT w.*, 'ACCOUNT_BY_ORDER' AS kind, transaction_dt::VARCHAR AS business_dt,
           cust_acct AS ccd_account_number, o.cafe_ord_dw_id, NULL::BIGINT AS pos_ord_nbr
    FROM winners w LEFT JOIN f_cafe_ord o ON o.cafe_ord_dw_id::VARCHAR = sale_number),
{RESULT_CODES_CTE}
SELECT sale_number, origin, cust_acct,
       CASE WHEN cafe_id IS NULL THEN 'rejected' WHEN in_crm THEN 'updated' ELSE 'inserted'
       END AS crm_outcome,
       result_code
FROM coded"""


def retry_failed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed sales from the sync error table in small batches and return each outcome."""
    return jobs.retry_failed_sales(create_store(spark, data_dir), NOW).select(
        "record_key", "entry_count", "error_id", "store_nbr", "amount", "outcome"
    )


RETRY_FAILED_SALES_SQL = """
SELECT record_key, count(*) OVER (PARTITION BY record_key) AS entry_count, error_id, store_nbr,
       amount,
       CASE WHEN record_key IS NULL OR NOT EXISTS (
                FROM crm_record WHERE object_type = 'CAFE' AND external_id = store_nbr::VARCHAR)
            THEN 'rejected'
            WHEN EXISTS (FROM crm_record WHERE object_type = 'SALE' AND external_id = record_key)
            THEN 'updated' ELSE 'inserted' END AS outcome
FROM sync_error WHERE entity = 'SALE'
QUALIFY error_id = max(error_id) OVER (PARTITION BY record_key)"""


def _read_changed_sales(source: FolderSource) -> DataFrame:
    return sales.get_changed_sales(
        source.read(ORDERS), source.dimensions(), LAST_RUN, SYNC_DAYS
    )
