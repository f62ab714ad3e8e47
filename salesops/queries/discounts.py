"""Discount queries: incremental extract, CRM sync and usage by discount code."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesops.jobs.discounts import sync_discounts
from salesops.operators.records import apply_upserts
from salesops.plans import discounts, lookups
from salesops.queries.defaults import (
    LAST_RUN,
    SALES_CTE,
    SYNC_DAYS,
    read_all_sales,
    create_store,
)
from salesops.sources.readers import FolderSource
from salesops.sources.tables import CRM_DISCOUNTS, LINES, LOOKUP

WINDOW_END = datetime(2025, 4, 30, 6)

DISCOUNT_LINES_CTE = """discount_lines AS (
    SELECT l.*, i.code AS discount_code,
           i.code IN (SELECT code FROM dim_lookup WHERE dim_name = 'tracked_discount') AS is_tracked
    FROM f_cafe_ord_line_item l
    JOIN dim_lookup i ON i.dim_name = 'line_item' AND i.dw_id = l.std_line_dw_id
    JOIN dim_lookup s ON s.dim_name = 'ord_status' AND s.dw_id = l.std_ord_status_dw_id
    WHERE i.label = 'DISCOUNT' AND s.label = 'Valid')"""

_CHANGED_DISCOUNTS_CTE = f"""{DISCOUNT_LINES_CTE},
changed AS (
    SELECT l.* FROM discount_lines l
    JOIN dim_lookup d ON d.dim_name = 'day' AND d.dw_id = l.day_dw_id
    JOIN dim_lookup t ON t.dim_name = 'ord_dest' AND t.dw_id = l.ord_dest_dw_id
    WHERE is_tracked AND t.code IN ('8', '64') AND d.day_date BETWEEN '2025-02-15' AND '2025-04-30'
      AND update_dttm BETWEEN '2025-03-01 05:00' AND '2025-04-30 06:00')"""


def discounts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catering discount lines with tracked codes that changed in the update window."""
    source = FolderSource(spark, data_dir)
    lines = source.read(LINES)
    lookup = source.read(LOOKUP)
    codes = lookups.tracked_discount_codes(lookup)
    changed = discounts.changed_discounts(
        lines, lookup, codes, LAST_RUN, WINDOW_END, SYNC_DAYS
    )
    return changed.select("discount_code", "sale_dw_id", "discount_amt")


DISCOUNTS_BY_DATE_SQL = f"""
WITH {_CHANGED_DISCOUNTS_CTE}
SELECT discount_code, cafe_ord_dw_id AS sale_dw_id, disc_loc_amt AS discount_amt FROM changed"""


def discount_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed and previously failed discounts and return the resulting CRM discounts."""
    store = create_store(spark, data_dir)
    after = apply_upserts(
        store.read(CRM_DISCOUNTS),
        sync_discounts(store, LAST_RUN, WINDOW_END, SYNC_DAYS),
    )
    return after.select("old_id", "external_id", "name", "amount", "action")


DISCOUNT_SYNC_JOB_SQL = f"""
WITH {_CHANGED_DISCOUNTS_CTE},
offered AS (
    SELECT cafe_ord_dw_id || '-' || discount_code AS key, true AS is_fresh,
           cafe_ord_line_item_dw_id AS rank, discount_code, disc_loc_amt AS amount
    FROM changed
    UNION ALL
    SELECT record_key, false, error_id, NULL, amount FROM sync_error WHERE entity = 'DISCOUNT'),
accepted AS (
    FROM offered WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY is_fresh DESC, rank DESC) = 1
        AND amount IS NOT NULL),
stored AS (FROM crm_record WHERE object_type = 'DISCOUNT')
SELECT r.id AS old_id, key AS external_id, IF(is_fresh, discount_code, r.name) AS name, w.amount,
       IF(r.id IS NULL, 'inserted', 'updated') AS action
FROM accepted w LEFT JOIN stored r ON r.external_id = key
UNION ALL
SELECT id, external_id, name, amount, 'kept' FROM stored ANTI JOIN accepted ON external_id = key"""


def discount_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discount amounts and associated sales by discount code, month and country."""
    source = FolderSource(spark, data_dir)
    lines = discounts.valid_discount_lines(source.read(LINES), source.read(LOOKUP))
    return discounts.usage(lines, read_all_sales(source))


DISCOUNT_USAGE_SQL = f"""
WITH {SALES_CTE}, {DISCOUNT_LINES_CTE},
uses AS (
    SELECT discount_code, date_trunc('month', business_day)::DATE AS sale_month, country_dw_id,
           cafe_ord_dw_id, s.catering_member_dw_id, disc_loc_amt, grs_loc_amt,
           row_number() OVER (PARTITION BY cafe_ord_dw_id, discount_code) AS nth
    FROM discount_lines JOIN sales s USING (cafe_ord_dw_id))
SELECT discount_code, sale_month, country_dw_id, count(*) AS line_count,
       count(DISTINCT cafe_ord_dw_id) AS sale_count,
       count(DISTINCT catering_member_dw_id) AS member_count,
       coalesce(sum(disc_loc_amt), 0)::DECIMAL(28, 2) AS discount_amt,
       coalesce(sum(grs_loc_amt) FILTER (nth = 1), 0)::DECIMAL(28, 2) AS gross_amt
FROM uses GROUP BY 1, 2, 3"""
