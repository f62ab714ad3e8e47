"""Account corrections and destination reassignments."""

from pyspark.sql import DataFrame, SparkSession

from salesops.jobs import corrections as jobs
from salesops.plans import corrections
from salesops.plans.changes import KIND_ACCOUNT_BY_ORDER, KIND_ACCOUNT_BY_POS
from salesops.queries.defaults import CHANGES_CTE, LOAD_ID, NOW, create_store
from salesops.sources.readers import FolderSource, Reader
from salesops.sources.scratch import materialize
from salesops.sources.tables import CHANGES, LINES, ORDERS, Table

RESULT_CODES_CTE = r"""looked_up AS (
    SELECT r.*,
           (SELECT list(catering_member_dw_id) FROM dim_catering_membership
            WHERE catering_cust_nbr = r.ccd_account_number) AS members,
           (SELECT list(cafe_dw_id) FROM dim_cafe WHERE cafe_nbr = r.store_nbr) AS cafes,
           (SELECT list(dw_id) FROM dim_lookup
            WHERE dim_name = 'day' AND day_date = try_cast(r.business_dt AS DATE)
              AND regexp_full_match(r.business_dt, '\d{4}-\d\d?-\d\d?')) AS days
    FROM requests r),
coded AS (
    SELECT r.*, days[1] AS day_id, cafes[1] AS store_id,
           CASE WHEN members IS NULL THEN -2
                WHEN (len(members) = 1 AND len(cafes) = 1 AND len(days) = 1) IS NOT TRUE THEN -1
                ELSE (SELECT count(*) FROM f_cafe_ord o
                      WHERE o.day_dw_id = r.days[1] AND o.cafe_dw_id = r.cafes[1]
                        AND IF(r.kind = 'ACCOUNT_BY_POS', o.pos_ord_nbr = r.pos_ord_nbr,
                               o.cafe_ord_dw_id = r.cafe_ord_dw_id))
           END::INT AS result_code
    FROM looked_up r)"""

REQUESTS_WITH_RESULT_CODES_CTE = f"""{CHANGES_CTE},
requests AS (FROM changes WHERE kind IN ('ACCOUNT_BY_POS', 'ACCOUNT_BY_ORDER')),
{RESULT_CODES_CTE}"""

MATCHED_CORRECTIONS_CTE = """hits AS (
    SELECT f.row_id, count(*) AS n, max(change_seq) AS last_change_seq,
           arg_max(members[1], change_seq) AS member
    FROM facts f JOIN coded r ON f.day_dw_id = r.day_id AND f.cafe_dw_id = r.store_id
    WHERE result_code >= 0 AND IF(kind = 'ACCOUNT_BY_POS', f.pos_ord_nbr = r.pos_ord_nbr,
                                  f.cafe_ord_dw_id = r.cafe_ord_dw_id)
    GROUP BY 1)"""

_CORRECTION_RESULTS_QUERY = f"""
WITH {REQUESTS_WITH_RESULT_CODES_CTE}
SELECT change_seq, result_code, CASE WHEN result_code >= 0 THEN members[1] END AS member_dw_id
FROM coded"""

_CORRECTED_COLUMNS = """
    coalesce(member, catering_member_dw_id) AS catering_member_dw_id,
    version + coalesce(n, 0) AS version,
    IF(n IS NULL, update_dttm, TIMESTAMP '2025-05-01 06:00') AS update_dttm"""


def resolve_correction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account correction to its warehouse IDs, or list all its failure reasons."""
    source = FolderSource(spark, data_dir)
    requests = corrections.requests_in(source.read(CHANGES)).distinct()
    return corrections.failure_causes(
        corrections.resolve(requests, source.dimensions())
    ).select(
        "change_seq",
        "kind",
        "day_dw_id",
        "cafe_dw_id",
        "member_dw_id",
        "error_code",
        "causes",
    )


RESOLVE_CORRECTION_KEYS_SQL = rf"""
WITH {REQUESTS_WITH_RESULT_CODES_CTE}
SELECT change_seq, kind, IF(len(days) = 1, day_id, NULL) AS day_dw_id,
       IF(len(cafes) = 1, store_id, NULL) AS cafe_dw_id,
       IF(result_code >= 0, members[1], NULL) AS member_dw_id,
       IF(result_code < 0, result_code, NULL) AS error_code,
       IF(members IS NULL, ['unknown_customer'], [])
       || IF(len(members) > 1, ['shared_customer_number'], [])
       || IF(len(cafes) = 1, [], ['unknown_or_shared_store'])
       || IF(len(days) = 1, [], [IF(is_date, 'unknown_day', 'bad_date')]) AS causes
FROM (SELECT *, try_cast(business_dt AS DATE) IS NOT NULL
                AND regexp_full_match(business_dt, '\d{{4}}-\d\d?-\d\d?') AS is_date
      FROM coded)"""


def account_correction_by_pos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply account corrections keyed by day, store and POS order number; return result codes."""
    return _run_correction_job(spark, data_dir, KIND_ACCOUNT_BY_POS)


ACCOUNT_CORRECTION_BY_POS_JOB_SQL = (
    f"{_CORRECTION_RESULTS_QUERY} WHERE kind = 'ACCOUNT_BY_POS'"
)


def account_correction_by_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply account corrections keyed by day, store and order ID; return result codes."""
    return _run_correction_job(spark, data_dir, KIND_ACCOUNT_BY_ORDER)


ACCOUNT_CORRECTION_BY_ORDER_JOB_SQL = (
    f"{_CORRECTION_RESULTS_QUERY} WHERE kind = 'ACCOUNT_BY_ORDER'"
)


def corrected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with both kinds of account correction applied."""
    return _get_corrected_rows(FolderSource(spark, data_dir), ORDERS, "tot_txn_usd_amt")


CORRECTED_ORDERS_SQL = f"""
WITH {REQUESTS_WITH_RESULT_CODES_CTE}, facts AS (SELECT *, cafe_ord_dw_id AS row_id FROM f_cafe_ord), {MATCHED_CORRECTIONS_CTE}
SELECT cafe_ord_dw_id, {_CORRECTED_COLUMNS}, tot_txn_usd_amt
FROM facts LEFT JOIN hits USING (row_id)"""


def corrected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with both kinds of account correction applied."""
    return _get_corrected_rows(FolderSource(spark, data_dir), LINES, "disc_loc_amt")


CORRECTED_ORDER_LINES_SQL = f"""
WITH {REQUESTS_WITH_RESULT_CODES_CTE},
facts AS (SELECT *, cafe_ord_line_item_dw_id AS row_id FROM f_cafe_ord_line_item), {MATCHED_CORRECTIONS_CTE}
SELECT cafe_ord_line_item_dw_id, {_CORRECTED_COLUMNS}, disc_loc_amt
FROM facts LEFT JOIN hits USING (row_id)"""


def destination_reassignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward destination reassignments not yet processed by the CRM, joined to their orders."""
    return jobs.hand_on_reassignments(create_store(spark, data_dir), NOW).rows


DESTINATION_REASSIGNMENT_JOB_SQL = f"""
WITH {CHANGES_CTE}
SELECT r.change_seq AS reassignment_id, o.cafe_ord_dw_id, c.cafe_nbr,
       r.order_date::VARCHAR AS order_date, r.pos_ord_nbr, r.dest_to, r.amount AS gross_loc_amt,
       r.sf_processed_flag, r.edw_processed_flag
FROM changes r
JOIN dim_lookup d ON d.dim_name = 'day' AND d.day_date = r.order_date
JOIN dim_cafe c ON c.cafe_nbr = r.store_nbr
JOIN f_cafe_ord o
  ON o.day_dw_id = d.dw_id AND o.cafe_dw_id = c.cafe_dw_id AND o.pos_ord_nbr = r.pos_ord_nbr
WHERE r.kind = 'DESTINATION' AND r.edw_processed_flag = 1 AND r.sf_processed_flag = 0"""


def resolve_correction_requests(source: Reader) -> DataFrame:
    """Deduplicate both kinds of account correction in the change feed and resolve warehouse IDs."""
    requests = corrections.requests_in(source.read(CHANGES)).distinct()
    return materialize(corrections.resolve(requests, source.dimensions()))


def _run_correction_job(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    store = create_store(spark, data_dir)
    results = jobs.correct_accounts(store, store.read(CHANGES), [kind], NOW, LOAD_ID)
    return results.select("change_seq", "result_code", "member_dw_id")


def _get_corrected_rows(
    source: FolderSource, table: Table, amount_col: str
) -> DataFrame:
    corrected = corrections.corrected(
        source.read(table), resolve_correction_requests(source), NOW
    )
    return corrected.select(
        *table.key, "catering_member_dw_id", "version", "update_dttm", amount_col
    )
