"""Warehouse consistency checks and reconciliation against the CRM."""

from pyspark.sql import DataFrame, SparkSession

from salesops.plans import cafes, discounts, lookups, reconciliation
from salesops.queries.defaults import SALES_CTE, TODAY, read_all_sales
from salesops.queries.discounts import DISCOUNT_LINES_CTE
from salesops.sources.readers import FolderSource
from salesops.sources.tables import (
    CAFES,
    CRM_DISCOUNTS,
    CRM_RECORDS,
    CRM_SALES,
    LINES,
    LOOKUP,
    ORDERS,
)


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that differ between the warehouse and the CRM, with the mismatch type."""
    source = FolderSource(spark, data_dir)
    return reconciliation.find_sale_mismatches(
        read_all_sales(source), source.read(CRM_SALES)
    )


SALES_RECONCILIATION_SQL = f"""
WITH {SALES_CTE},
compared AS (
    SELECT coalesce(external_id, cafe_ord_dw_id::VARCHAR) AS sale_number,
           CASE WHEN count(id) = 0 THEN 'missing_in_crm'
                WHEN count(cafe_ord_dw_id) = 0 THEN 'not_in_warehouse'
                WHEN count(id) > 1 THEN 'repeated_in_crm'
                WHEN bool_or(tot_txn_usd_amt IS DISTINCT FROM amount) THEN 'amount'
                WHEN bool_or(cust_acct IS DISTINCT FROM ccd_account_number) THEN 'customer'
                WHEN bool_or(pos_orig_close_dttm::DATE IS DISTINCT FROM close_date) THEN 'date'
           END AS issue,
           count(id) AS crm_records, max(tot_txn_usd_amt) AS warehouse_amount,
           sum(amount)::DECIMAL(28, 2) AS crm_amount
    FROM sales FULL JOIN (FROM crm_record WHERE object_type = 'SALE' AND external_id IS NOT NULL)
      ON external_id = cafe_ord_dw_id::VARCHAR
    GROUP BY 1)
SELECT * FROM compared WHERE issue IS NOT NULL"""


def discount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked discounts that differ between warehouse and CRM, with the mismatch type."""
    source = FolderSource(spark, data_dir)
    lines = source.read(LINES)
    lookup = source.read(LOOKUP)
    tracked_discounts = discounts.catering_discounts(
        lines, lookup, lookups.tracked_discount_codes(lookup)
    )
    warehouse_discounts = discounts.as_payloads(tracked_discounts)
    return reconciliation.find_discount_mismatches(
        warehouse_discounts, source.read(CRM_DISCOUNTS)
    )


DISCOUNT_RECONCILIATION_SQL = f"""
WITH {DISCOUNT_LINES_CTE},
booked AS (
    SELECT cafe_ord_dw_id || '-' || discount_code AS key,
           last(disc_loc_amt ORDER BY cafe_ord_line_item_dw_id) AS given
    FROM discount_lines l
    JOIN dim_lookup d ON d.dim_name = 'day' AND d.dw_id = l.day_dw_id
    JOIN dim_lookup t ON t.dim_name = 'ord_dest' AND t.dw_id = l.ord_dest_dw_id
    WHERE is_tracked AND t.code IN ('8', '64') AND cafe_ord_dw_id IS NOT NULL GROUP BY 1),
compared AS (
    SELECT coalesce(external_id, key) AS discount_key,
           CASE WHEN count(id) = 0 THEN 'missing_in_crm'
                WHEN count(key) = 0 THEN 'not_in_warehouse'
                WHEN count(id) > 1 THEN 'repeated_in_crm'
                WHEN bool_or(given IS DISTINCT FROM amount) THEN 'amount' END AS issue,
           count(id) AS crm_records, max(given) AS warehouse_amount,
           sum(amount)::DECIMAL(28, 2) AS crm_amount
    FROM booked
    FULL JOIN (FROM crm_record WHERE object_type = 'DISCOUNT' AND external_id IS NOT NULL)
      ON external_id = key
    GROUP BY 1)
SELECT * FROM compared WHERE issue IS NOT NULL"""


def resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sales resent by the POS, which the CRM double-counts, with each original."""
    return reconciliation.find_resent_sales(
        read_all_sales(FolderSource(spark, data_dir))
    )


RESENT_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT cafe_ord_dw_id, business_day, store_nbr, tot_txn_usd_amt AS total_amt,
       count(*) OVER w AS copies, min(cafe_ord_dw_id) OVER w AS original_dw_id,
       first_value(tot_txn_usd_amt) OVER (w ORDER BY cafe_ord_dw_id) AS original_amt
FROM sales WHERE pos_ord_nbr IS NOT NULL
WINDOW w AS (PARTITION BY day_dw_id, cafe_dw_id, pos_ord_nbr)
QUALIFY cafe_ord_dw_id > original_dw_id"""


def orphaned_crm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CRM sales, addresses and bonus logs whose parent is missing, invalid or to be purged."""
    source = FolderSource(spark, data_dir)
    dead_cafes = cafes.filter_recently_dead_cafes(source.read(CAFES), TODAY)
    return reconciliation.find_orphaned_records(source.read(CRM_RECORDS), dead_cafes)


ORPHANED_CRM_RECORDS_SQL = """
SELECT c.id, c.object_type, c.parent_id,
       CASE WHEN c.parent_id IS NULL THEN 'no_parent'
            WHEN concat(c.object_type, '>', p.object_type) NOT IN (
                'SALE>CAFE', 'ADDRESS>ACCOUNT', 'ADDRESS>LEAD', 'BONUS_LOG>BONUS_PERIOD')
            THEN 'unknown_parent'
            WHEN p.object_type = 'CAFE' AND d.cafe_nbr IS NOT NULL THEN 'parent_to_be_purged'
       END AS issue
FROM crm_record c
LEFT JOIN crm_record p ON p.id = c.parent_id
LEFT JOIN (SELECT DISTINCT cafe_nbr FROM dim_cafe
           WHERE cafe_nbr > 0 AND contains(cafe_status, 'Dead') AND update_dttm >= '2025-04-24') d
  ON d.cafe_nbr::VARCHAR = p.external_id
WHERE c.object_type IN ('SALE', 'ADDRESS', 'BONUS_LOG') AND issue IS NOT NULL"""


def daily_sales_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sale counts and amounts in both systems, with the CRM's running shortfall."""
    source = FolderSource(spark, data_dir)
    return reconciliation.compute_daily_control_totals(
        read_all_sales(source), source.read(CRM_SALES)
    )


DAILY_SALES_CONTROL_TOTALS_SQL = f"""
WITH {SALES_CTE},
booked AS (SELECT pos_orig_close_dttm::DATE AS sale_day, count(*) AS n,
                  sum(tot_txn_usd_amt) AS amount
           FROM sales GROUP BY 1),
recorded AS (SELECT close_date AS sale_day, count(*) AS n, sum(amount) AS amount
             FROM crm_record WHERE object_type = 'SALE' GROUP BY 1)
SELECT sale_day, coalesce(w.n, 0) AS warehouse_count, coalesce(c.n, 0) AS crm_count,
       coalesce(w.amount, 0)::DECIMAL(28, 2) AS warehouse_amount,
       coalesce(c.amount, 0)::DECIMAL(28, 2) AS crm_amount,
       sum(coalesce(w.n, 0) - coalesce(c.n, 0)) OVER (ORDER BY sale_day)::BIGINT
       AS running_shortfall
FROM booked w FULL JOIN recorded c USING (sale_day) WHERE sale_day IS NOT NULL"""


def order_line_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched orders and lines, which corrections and merges would treat differently."""
    source = FolderSource(spark, data_dir)
    return reconciliation.find_order_line_mismatches(
        source.read(ORDERS), source.read(LINES)
    )


ORDER_LINE_CONSISTENCY_SQL = """
SELECT coalesce(o.cafe_ord_dw_id, l.cafe_ord_dw_id) AS cafe_ord_dw_id,
       o.cafe_ord_dw_id IS NOT NULL AS has_order, count(cafe_ord_line_item_dw_id) AS line_count,
       count(*) FILTER (o.cafe_ord_dw_id = l.cafe_ord_dw_id AND (
           o.day_dw_id IS DISTINCT FROM l.day_dw_id OR o.cafe_dw_id IS DISTINCT FROM l.cafe_dw_id
           OR o.pos_ord_nbr IS DISTINCT FROM l.pos_ord_nbr)) AS key_mismatches,
       count(*) FILTER (o.cafe_ord_dw_id = l.cafe_ord_dw_id
           AND o.catering_member_dw_id IS DISTINCT FROM l.catering_member_dw_id)
       AS member_mismatches
FROM f_cafe_ord o FULL JOIN (FROM f_cafe_ord_line_item WHERE cafe_ord_dw_id IS NOT NULL) l
  ON o.cafe_ord_dw_id = l.cafe_ord_dw_id
GROUP BY 1, 2 HAVING NOT has_order OR line_count = 0 OR key_mismatches + member_mismatches > 0"""


def ambiguous_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys, which break lookups, block merges or fan out sales."""
    source = FolderSource(spark, data_dir)
    orders = source.read(ORDERS)
    crm_records = source.read(CRM_RECORDS)
    return reconciliation.find_duplicate_keys(orders, source.dimensions(), crm_records)


AMBIGUOUS_KEY_AUDIT_SQL = """
SELECT key_kind, key_text, count(*) AS row_count
FROM (SELECT 'customer_number' AS key_kind, catering_cust_nbr::VARCHAR AS key_text
      FROM dim_catering_membership
      UNION ALL SELECT 'hub_id', hub_cust_id FROM dim_catering_membership
      UNION ALL SELECT 'cafe_number', cafe_nbr::VARCHAR FROM dim_cafe
      UNION ALL SELECT 'order_key', day_dw_id || '|' || cafe_dw_id || '|' || pos_ord_nbr
                FROM f_cafe_ord
      UNION ALL SELECT 'crm_external_id', object_type || '|' || external_id FROM crm_record)
WHERE key_text IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""
