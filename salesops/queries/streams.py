"""Queries that run each stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from salesops.jobs.corrections import RESOLVED_REQUESTS
from salesops.plans import corrections, no_sales
from salesops.queries.corrections import (
    REQUESTS_WITH_RESULT_CODES_CTE,
    MATCHED_CORRECTIONS_CTE,
)
from salesops.queries.defaults import (
    ALL_DAYS,
    LOAD_ID,
    NOW,
    SALES_CTE,
    TODAY,
    create_store,
)
from salesops.queries.discounts import DISCOUNT_LINES_CTE
from salesops.queries.merges import PUBLISHED_STATUS_EXPR
from salesops.sources.tables import CRM_CAFES, CRM_MERGES, ORDERS
from salesops.streaming import changes, monitors, sales, updates
from salesops.streaming.batches import TriggerConfig

RUN_ONCE_TRIGGER = TriggerConfig(clock=lambda: NOW)


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the overlapping change feed so that each change is emitted exactly once."""
    store = create_store(spark, data_dir)
    changes.deduplicate_changes(store, RUN_ONCE_TRIGGER).awaitTermination()
    return store.read(changes.DISTINCT_CHANGES).select(
        "change_seq",
        "kind",
        "changed_dttm",
        "crm_id",
        "external_id",
        "ccd_account_number",
    )


STREAM_CHANGE_DEDUP_SQL = """
SELECT DISTINCT change_seq, kind, changed_dttm, crm_id, external_id, ccd_account_number
FROM change_record"""


def stream_account_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming account corrections and return the current state of the affected orders."""
    store = create_store(spark, data_dir)
    changes.correct_accounts(store, RUN_ONCE_TRIGGER, LOAD_ID).awaitTermination()
    orders = corrections.with_hits(store.read(ORDERS), store.read(RESOLVED_REQUESTS))
    corrected = orders.where("is_changed")
    return corrected.select(
        "cafe_ord_dw_id", "catering_member_dw_id", "version", "last_change_seq"
    )


STREAM_ACCOUNT_CORRECTIONS_SQL = f"""
WITH {REQUESTS_WITH_RESULT_CODES_CTE}, facts AS (SELECT *, cafe_ord_dw_id AS row_id FROM f_cafe_ord), {MATCHED_CORRECTIONS_CTE}
SELECT cafe_ord_dw_id, member AS catering_member_dw_id, version + n AS version, last_change_seq
FROM facts JOIN hits USING (row_id)"""


def stream_merge_status_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incoming merge statuses and return the CRM merges with their old and new status."""
    store = create_store(spark, data_dir)
    before = store.source.read(CRM_MERGES).selectExpr(
        "id", "id AS old_id", "status AS old_status"
    )
    changes.publish_merge_statuses(store, RUN_ONCE_TRIGGER).awaitTermination()
    after = store.read(CRM_MERGES).join(before, "id", "left")
    return after.select("old_id", "external_id", "old_status", "status")


STREAM_MERGE_STATUS_SYNC_SQL = f"""
SELECT id AS old_id, coalesce(merge_seq, external_id) AS external_id, status AS old_status,
       coalesce(published, status) AS status
FROM (FROM crm_record WHERE object_type = 'MERGE')
FULL JOIN (SELECT merge_seq, {PUBLISHED_STATUS_EXPR} AS published FROM dim_catering_member_merge)
  ON external_id = merge_seq"""


def stream_catering_sales_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming orders as CRM sales and return the outcome for each."""
    store = create_store(spark, data_dir)
    sales.sync_sales(store, RUN_ONCE_TRIGGER).awaitTermination()
    return store.read(sales.SALE_OUTCOMES).selectExpr(
        "record_key AS sale_number",
        "parent_id AS cafe_id",
        "cust_acct",
        "transaction_dt AS close_date",
        "amount",
        "outcome",
    )


STREAM_CATERING_SALES_SYNC_SQL = f"""
WITH {SALES_CTE},
cafes AS (SELECT external_id, min(id) AS cafe_id
          FROM crm_record WHERE object_type = 'CAFE' GROUP BY 1)
SELECT cafe_ord_dw_id::VARCHAR AS sale_number, cafe_id, cust_acct,
       pos_orig_close_dttm::DATE AS close_date, tot_txn_usd_amt AS amount,
       CASE WHEN cafe_id IS NULL THEN 'rejected'
            WHEN cafe_ord_dw_id::VARCHAR IN (
                SELECT external_id FROM crm_record WHERE object_type = 'SALE') THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM sales LEFT JOIN cafes ON external_id = store_nbr::VARCHAR"""


def stream_source_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and the last-sent version of each updated order and merge request."""
    store = create_store(spark, data_dir)
    updates.follow_updates(store, RUN_ONCE_TRIGGER).awaitTermination()
    progress_tables = {
        "ORDER": updates.ORDER_PROGRESS,
        "MERGE": updates.REQUEST_PROGRESS,
    }
    orders, requests = (
        store.read(table).selectExpr(
            f"'{entity}' AS entity",
            f"CAST({table.key[0]} AS STRING) AS record_key",
            "newest.update_seq",
            "newest.version",
            "newest.update_dttm",
            "sent.update_seq AS sent_update_seq",
            "shown.*",
        )
        for entity, table in progress_tables.items()
    )
    return orders.unionByName(requests, allowMissingColumns=True)


STREAM_SOURCE_UPDATES_SQL = f"""
WITH {SALES_CTE.replace("f_cafe_ord", "order_update")},
versions AS (
    SELECT 'ORDER' AS entity, cafe_ord_dw_id::VARCHAR AS record_key,
           update_seq, version, update_dttm
    FROM (FROM order_update UNION ALL BY NAME FROM f_cafe_ord)
    UNION
    SELECT 'MERGE', merge_seq, update_seq, version, update_dttm
    FROM (FROM merge_request_update UNION ALL BY NAME FROM dim_catering_member_merge)),
ranked AS (
    SELECT *, row_number() OVER downwards = 1 AS is_newest,
           bool_and(update_seq IS NOT NULL) OVER downwards AS is_above_original
    FROM versions
    WINDOW downwards AS (
        PARTITION BY entity, record_key
        ORDER BY update_dttm DESC NULLS LAST, version DESC NULLS LAST, update_seq DESC NULLS LAST)
    QUALIFY count(update_seq) OVER (PARTITION BY entity, record_key) > 0),
acceptable AS (
    SELECT 'ORDER' AS entity, update_seq, cust_acct, tot_txn_usd_amt AS amount, NULL AS status
    FROM sales
    WHERE store_nbr::VARCHAR IN (SELECT external_id FROM crm_record WHERE object_type = 'CAFE')
    UNION
    SELECT 'MERGE', update_seq, NULL, NULL, {PUBLISHED_STATUS_EXPR} FROM merge_request_update),
sent AS (
    FROM ranked JOIN acceptable USING (entity, update_seq) WHERE is_above_original
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity, record_key ORDER BY update_dttm DESC, version DESC, update_seq DESC))
SELECT entity, record_key, n.update_seq, n.version, n.update_dttm,
       s.update_seq AS sent_update_seq, cust_acct, amount, status
FROM ranked n LEFT JOIN sent s USING (entity, record_key) WHERE n.is_newest"""


def stream_placeholder_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming placeholder sales to customers and return each sale's resolution state."""
    store = create_store(spark, data_dir)
    sales.resolve_placeholders(store, RUN_ONCE_TRIGGER).awaitTermination()
    resolutions = store.read(sales.PLACEHOLDER_RESOLUTIONS)
    return resolutions.select(
        "cafe_ord_dw_id", "match_count", "state", "member_dw_id", "cust_acct"
    )


STREAM_PLACEHOLDER_RESOLUTION_SQL = f"""
WITH {SALES_CTE}
SELECT cafe_ord_dw_id, count(hub_cust_id) AS match_count,
       ['unmatched', 'resolved', 'ambiguous'][least(match_count, 2) + 1] AS state,
       IF(match_count = 1, max(m.catering_member_dw_id), NULL) AS member_dw_id,
       IF(match_count = 1, max(m.catering_cust_nbr), NULL) AS cust_acct
FROM sales s LEFT JOIN dim_catering_membership m ON hub_cust_id = pos_cust_acct_id
WHERE s.cust_acct = -1 AND src_desc = 'CATERING_3_0' GROUP BY 1"""


def stream_discounts_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each tracked discount once its matching sale has arrived."""
    store = create_store(spark, data_dir)
    sales.release_discounts(store, RUN_ONCE_TRIGGER).awaitTermination()
    return store.read(sales.RELEASED_DISCOUNTS)


STREAM_DISCOUNTS_WITH_SALES_SQL = f"""
WITH {SALES_CTE}, {DISCOUNT_LINES_CTE}
SELECT cafe_ord_line_item_dw_id, cafe_ord_dw_id AS sale_dw_id, store_nbr, discount_code,
       disc_loc_amt AS discount_amt, grs_loc_amt AS gross_amt
FROM discount_lines l JOIN sales s USING (cafe_ord_dw_id)
WHERE is_tracked
  AND l.update_dttm BETWEEN s.update_dttm - INTERVAL 168 HOUR
                        AND s.update_dttm + INTERVAL 168 HOUR"""


def stream_cafe_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each open cafe's latest sale and flag the cafes with no recent sales."""
    store = create_store(spark, data_dir)
    monitors.watch_cafe_sales(
        store, RUN_ONCE_TRIGGER, until=ALL_DAYS.last
    ).awaitTermination()
    return no_sales.silence_alerts(
        store.read(CRM_CAFES), store.read(monitors.LATEST_SALES), TODAY
    )


STREAM_CAFE_SILENCE_SQL = """
SELECT c.id AS cafe_id, count(s.id) AS sale_count, max(s.close_date) AS last_sale_day,
       (DATE '2025-04-30' - last_sale_day)::INT AS silent_days,
       silent_days IS DISTINCT FROM 0 AS alert
FROM crm_record c LEFT JOIN crm_record s
  ON s.object_type = 'SALE' AND s.parent_id = c.id AND s.close_date <= '2025-04-30'
WHERE c.object_type = 'CAFE' AND c.close_date IS NULL AND c.open_date <= '2025-05-01' GROUP BY 1"""


def stream_error_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process CRM write results and return the records that are currently failing."""
    store = create_store(spark, data_dir)
    monitors.watch_failing_records(store, RUN_ONCE_TRIGGER).awaitTermination()
    return store.read(monitors.FAILING_RECORDS).drop("bucket")


STREAM_ERROR_LEDGER_SQL = """
WITH still_open AS (
    FROM crm_write_result f
    WHERE NOT success AND len(errors) > 0 AND NOT EXISTS (
        FROM crm_write_result s
        WHERE s.success AND s.entity = f.entity AND s.record_key IS NOT DISTINCT FROM f.record_key
          AND s.result_seq > f.result_seq))
SELECT entity, record_key, count(*) OVER w AS failure_count, result_seq,
       errors[1].status_code AS status_code, written_dttm AS stored_dttm
FROM still_open WINDOW w AS (PARTITION BY entity, record_key)
QUALIFY result_seq = max(result_seq) OVER w"""


def stream_delivery_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's write failure rate over sliding one-hour windows."""
    store = create_store(spark, data_dir)
    monitors.watch_failure_rates(store, RUN_ONCE_TRIGGER).awaitTermination()
    return store.read(monitors.FAILURE_RATES)


STREAM_DELIVERY_FAILURE_RATE_SQL = """
SELECT entity, time_bucket(INTERVAL 15 MINUTE, written_dttm) - to_minutes(back) AS window_start,
       count(*) AS reply_count, count(*) FILTER (NOT success) AS failure_count,
       failure_count / reply_count AS failure_rate,
       reply_count >= 20 AND failure_rate > 0.5 AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM crm_write_result) GROUP BY 1, 2"""
