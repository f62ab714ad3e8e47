"""Customer merge queries: queue processing, merge results, and survivor resolution."""

from pyspark.sql import DataFrame, SparkSession

from salesops.functions.dates import changed_since
from salesops.jobs import merges as jobs
from salesops.operators.records import apply_upserts
from salesops.plans import merge_queue, survivors
from salesops.plans.merges import MergeRun
from salesops.queries.defaults import (
    CHANGES_CTE,
    LAST_RUN,
    LOAD_ID,
    NOW,
    SALES_CTE,
    read_all_sales,
    create_store,
)
from salesops.sources.readers import FolderSource
from salesops.sources.tables import (
    CHANGES,
    CRM_MERGES,
    CRM_RECORDS,
    SYNC_ERRORS,
    LINES,
    MEMBER_ID,
    MEMBERS,
    MERGE_QUEUE,
    ORDERS,
    MEMBER_XREF_ID,
)

INTAKE_CTE = """intake AS (
    SELECT change_seq, external_id AS merge_seq, merged_account_number AS old_catering_cust_nbr,
           ccd_account_number AS new_catering_cust_nbr,
           CASE WHEN coalesce(external_id, '') = '' THEN 'The request has no name'
                WHEN external_id IN (SELECT merge_seq FROM dim_catering_member_merge)
                THEN 'A request of this name is in the queue already'
                WHEN change_seq > min(change_seq) OVER (PARTITION BY external_id)
                THEN 'An earlier change has the same request name'
                ELSE 'Success' END AS reply
    FROM changes WHERE kind = 'MERGE')"""

VALIDATED_REQUESTS_CTE = """waiting AS (
    SELECT q.*,
           (SELECT list(catering_member_dw_id) FROM dim_catering_membership
            WHERE catering_cust_nbr = q.old_catering_cust_nbr) AS olds,
           (SELECT list(catering_member_dw_id) FROM dim_catering_membership
            WHERE catering_cust_nbr = q.new_catering_cust_nbr) AS news
    FROM dim_catering_member_merge q WHERE status IN ('NEW', 'INWORK', 'FAIL1')),
stated AS (
    SELECT *, olds[1] AS old_id, news[1] AS new_id,
           CASE WHEN len(olds) > 1 OR len(news) > 1 THEN 'ambiguous'
                WHEN olds IS NULL OR news IS NULL THEN 'unknown_customer' ELSE 'ready' END AS state
    FROM waiting),
judged AS (
    SELECT *, CASE WHEN merge_seq > (SELECT min(merge_seq) FROM stated WHERE state = 'ambiguous')
                   THEN 'held'
                   WHEN state = 'ambiguous' THEN state
                   WHEN state = 'ready' THEN 'applied' ELSE 'failed' END AS outcome
    FROM stated)"""

# `pointed` holds the history of each member's xref ID during the run. `moved` holds every
# reassignment of the orders that a member owned at the start of the run.
_APPLIED_MERGES_CTE = f"""{VALIDATED_REQUESTS_CTE},
applied AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY merge_seq) AS step, old_id, new_id
    FROM judged WHERE outcome = 'applied'),
pointed(member, pointer, since) AS (
    SELECT catering_member_dw_id, catering_member_dw_id_xref, 0::BIGINT FROM dim_catering_membership
    UNION ALL
    SELECT member, arg_min(new_id, step), min(step)
    FROM pointed JOIN applied ON old_id = pointer AND step > since GROUP BY member),
sweeps AS MATERIALIZED (
    SELECT member, step, new_id
    FROM (SELECT *, lead(since) OVER (PARTITION BY member ORDER BY since) AS till FROM pointed)
    JOIN applied ON new_id = pointer
    WHERE member <> new_id AND step >= since AND (till IS NULL OR step < till)),
moved(origin, owner, since) AS (
    SELECT catering_member_dw_id, catering_member_dw_id, 0::BIGINT FROM dim_catering_membership
    UNION ALL
    SELECT origin, arg_min(new_id, step), min(step)
    FROM moved JOIN sweeps ON member = owner AND step > since GROUP BY origin)"""

_SURVIVORS_CTE = """walked(member, state, survivor_dw_id, hops) AS (
    SELECT catering_member_dw_id, 'resolved', catering_member_dw_id, 0::BIGINT
    FROM dim_catering_membership WHERE catering_member_dw_id_xref = catering_member_dw_id
    UNION ALL
    SELECT m.catering_member_dw_id, 'broken', NULL, NULL
    FROM dim_catering_membership m
    ANTI JOIN dim_catering_membership t ON t.catering_member_dw_id = m.catering_member_dw_id_xref
    UNION ALL
    SELECT catering_member_dw_id, state, survivor_dw_id, hops + 1
    FROM walked JOIN dim_catering_membership
      ON catering_member_dw_id_xref = member AND catering_member_dw_id <> member),
survivors AS (
    SELECT m.catering_member_dw_id, coalesce(state, 'cycle') AS state, survivor_dw_id, hops,
           s.catering_cust_nbr AS survivor_cust_nbr
    FROM dim_catering_membership m LEFT JOIN walked ON member = m.catering_member_dw_id
    LEFT JOIN dim_catering_membership s ON s.catering_member_dw_id = survivor_dw_id)"""

PUBLISHED_STATUS_EXPR = """
    CASE status WHEN 'LOADED' THEN 'Success' WHEN 'FAIL1' THEN 'FAIL1-' || version
                ELSE status END"""


def merge_request_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue new CRM merge requests and return each request with its response."""
    store = create_store(spark, data_dir)
    return jobs.take_in_requests(store, store.read(CHANGES), NOW, LOAD_ID)


MERGE_REQUEST_INTAKE_JOB_SQL = f"""
WITH {CHANGES_CTE}, {INTAKE_CTE}
SELECT * EXCLUDE (reply), reply = 'Success' AS accepted, IF(accepted, 'NEW', NULL) AS status,
       IF(accepted, 0::BIGINT, NULL) AS version,
       IF(accepted, TIMESTAMP '2025-05-01 06:00', NULL) AS insert_dttm,
       insert_dttm AS update_dttm, reply
FROM intake"""


def merge_enqueue_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue new CRM merge requests, then return the merge rows of the sync error table."""
    store = create_store(spark, data_dir)
    jobs.take_in_requests(store, store.read(CHANGES), NOW, LOAD_ID)
    merge_errors = store.read(SYNC_ERRORS).where("entity = 'MERGE'")
    return merge_errors.select(
        "record_key", "status_code", "message", "origin", "stored_dttm"
    )


MERGE_ENQUEUE_ERRORS_SQL = f"""
WITH {CHANGES_CTE}, {INTAKE_CTE}
SELECT record_key, status_code, message, origin, stored_dttm
FROM sync_error ANTI JOIN intake ON record_key IS NOT DISTINCT FROM merge_seq WHERE entity = 'MERGE'
UNION ALL
SELECT merge_seq, '100', arg_max(reply, change_seq) AS last, 'EDW', TIMESTAMP '2025-05-01 06:00'
FROM intake GROUP BY merge_seq HAVING last <> 'Success'"""


def resolve_merge_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending merge requests with their old and new member IDs, or why the lookup failed."""
    source = FolderSource(spark, data_dir)
    requests = merge_queue.resolve_members(
        source.read(MERGE_QUEUE), source.read(MEMBERS)
    )
    return requests.select("merge_seq", "status", "state", "old_id", "new_id")


RESOLVE_MERGE_MEMBERS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT merge_seq, status, state, IF(state = 'ready', old_id, NULL) AS old_id,
       IF(state = 'ready', new_id, NULL) AS new_id
FROM stated"""


def customer_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the merge queue and return every request in it with its outcome."""
    store = create_store(spark, data_dir)
    finalized = store.read(MERGE_QUEUE).where(f"NOT {merge_queue.IS_PENDING}")
    untouched = finalized.selectExpr("*", "'untouched' AS outcome")
    requests = jobs.merge_customers(store, NOW, LOAD_ID).unionByName(untouched)
    return requests.select("merge_seq", "outcome", "status", "version", "update_dttm")


CUSTOMER_MERGE_JOB_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT merge_seq, coalesce(outcome, 'untouched') AS outcome,
       CASE WHEN outcome = 'applied' THEN 'LOADED'
            WHEN outcome = 'failed' AND q.status = 'FAIL1' AND q.insert_dttm <= '2025-04-24'
            THEN 'FAIL2'
            WHEN outcome = 'failed' THEN 'FAIL1'
            WHEN q.status = 'NEW' THEN 'INWORK' ELSE q.status END AS status,
       q.version + IF(outcome IN ('applied', 'failed'), 1, 0) AS version,
       IF(outcome IN ('applied', 'failed'), TIMESTAMP '2025-05-01 06:00', q.update_dttm)
       AS update_dttm
FROM dim_catering_member_merge q LEFT JOIN judged USING (merge_seq)"""


def merge_member_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all members with their xref IDs after applying the merge requests in order."""
    members = _create_merge_run(FolderSource(spark, data_dir)).members(NOW)
    return members.select(
        MEMBER_ID, "catering_cust_nbr", MEMBER_XREF_ID, "version", "update_dttm"
    )


MERGE_MEMBER_POINTERS_SQL = f"""
WITH RECURSIVE {_APPLIED_MERGES_CTE}
SELECT catering_member_dw_id, catering_cust_nbr,
       last(pointer ORDER BY since) AS catering_member_dw_id_xref,
       version + count(*) - 1 AS version,
       IF(count(*) > 1, TIMESTAMP '2025-05-01 06:00', update_dttm) AS update_dttm
FROM dim_catering_membership m JOIN pointed ON member = catering_member_dw_id
GROUP BY 1, 2, m.version, m.update_dttm"""


def merge_repoint_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders after a merge run, with their reassigned member IDs."""
    source = FolderSource(spark, data_dir)
    merge_run = _create_merge_run(source)
    original_orders = source.read(ORDERS)
    orders = merge_run.orders(original_orders, merge_run.moving_orders(original_orders))
    return orders.select(
        "cafe_ord_dw_id", MEMBER_ID, "move_count", "version", "update_dttm"
    )


MERGE_REPOINT_ORDERS_SQL = f"""
WITH RECURSIVE {_APPLIED_MERGES_CTE}
SELECT cafe_ord_dw_id, coalesce(owner, catering_member_dw_id) AS catering_member_dw_id,
       coalesce(moves, 0) AS move_count, version, update_dttm
FROM f_cafe_ord
LEFT JOIN (SELECT origin, arg_max(owner, since) AS owner, count(*) - 1 AS moves
           FROM moved GROUP BY 1) ON origin = catering_member_dw_id"""


def merge_repoint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines after a merge run, reassigned with their orders by natural key."""
    source = FolderSource(spark, data_dir)
    merge_run = _create_merge_run(source)
    lines = merge_run.lines(
        source.read(LINES), merge_run.moving_orders(source.read(ORDERS)), NOW
    )
    return lines.select("cafe_ord_line_item_dw_id", MEMBER_ID, "version", "update_dttm")


MERGE_REPOINT_LINES_SQL = f"""
WITH RECURSIVE {_APPLIED_MERGES_CTE},
touched AS (
    SELECT day_dw_id, cafe_dw_id, pos_ord_nbr, arg_max(owner, since) AS owner,
           count(DISTINCT since) AS touches
    FROM f_cafe_ord JOIN moved ON origin = catering_member_dw_id AND since > 0 GROUP BY 1, 2, 3)
SELECT cafe_ord_line_item_dw_id, coalesce(owner, catering_member_dw_id) AS catering_member_dw_id,
       version + coalesce(touches, 0) AS version,
       IF(touches IS NULL, update_dttm, TIMESTAMP '2025-05-01 06:00') AS update_dttm
FROM f_cafe_ord_line_item LEFT JOIN touched USING (day_dw_id, cafe_dw_id, pos_ord_nbr)"""


def merge_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the members and orders each pending request would reassign if run in isolation."""
    source = FolderSource(spark, data_dir)
    return merge_queue.preview_merge_impact(
        *map(source.read, (MERGE_QUEUE, MEMBERS, ORDERS))
    )


MERGE_IMPACT_PREVIEW_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE},
moving AS (
    SELECT merge_seq, count(*) AS orders, sum(tot_txn_usd_amt) AS amount
    FROM (SELECT DISTINCT merge_seq, new_id, unnest([old_id, new_id]) AS target FROM stated)
    JOIN dim_catering_membership m ON m.catering_member_dw_id_xref = target
    JOIN f_cafe_ord USING (catering_member_dw_id)
    WHERE m.catering_member_dw_id <> new_id GROUP BY 1)
SELECT merge_seq, state,
       IF(state = 'ready', (SELECT count(*) FROM dim_catering_membership
                            WHERE catering_member_dw_id_xref = old_id), NULL) AS member_count,
       IF(state = 'ready', coalesce(orders, 0), NULL) AS order_count,
       IF(state = 'ready', coalesce(amount, 0), NULL)::DECIMAL(28, 2) AS total_amt
FROM stated LEFT JOIN moving USING (merge_seq)"""


def merge_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merge requests changed since the last run, with their status in the CRM's format."""
    queue = FolderSource(spark, data_dir).read(MERGE_QUEUE)
    return merge_queue.get_published_statuses(
        queue.where(changed_since("update_dttm", LAST_RUN))
    )


MERGE_STATUS_FEED_SQL = f"""
SELECT merge_seq, {PUBLISHED_STATUS_EXPR} AS status
FROM dim_catering_member_merge WHERE update_dttm >= '2025-03-01 05:00'"""


def merge_status_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish changed merge statuses and return the CRM merge records after the upsert."""
    store = create_store(spark, data_dir, jobs.STATUS_JOB)
    synced_merges = apply_upserts(
        store.read(CRM_MERGES), jobs.publish_statuses(store, NOW)
    )
    return synced_merges.select("old_id", "external_id", "status", "action")


MERGE_STATUS_SYNC_JOB_SQL = f"""
SELECT id AS old_id, coalesce(merge_seq, external_id) AS external_id,
       coalesce(published, status) AS status,
       CASE WHEN id IS NULL THEN 'inserted' WHEN merge_seq IS NULL THEN 'kept' ELSE 'updated'
       END AS action
FROM (FROM crm_record WHERE object_type = 'MERGE')
FULL JOIN (SELECT merge_seq, {PUBLISHED_STATUS_EXPR} AS published FROM dim_catering_member_merge
           WHERE update_dttm >= '2025-03-01 05:00') ON external_id = merge_seq"""


def survivor_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each member's stored xref chain to its survivor, flagging broken or cyclic chains."""
    members = FolderSource(spark, data_dir).read(MEMBERS)
    return survivors.resolve_survivors(members).drop("survivor_cust_nbr")


SURVIVOR_CHAIN_RESOLUTION_SQL = f"""
WITH RECURSIVE {_SURVIVORS_CTE} SELECT * EXCLUDE (survivor_cust_nbr) FROM survivors"""


def survivor_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-placeholder sales by surviving customer, across all its merged accounts."""
    source = FolderSource(spark, data_dir)
    return survivors.aggregate_sales_by_survivor(
        read_all_sales(source), source.read(MEMBERS)
    )


SURVIVOR_SALES_TOTALS_SQL = f"""
WITH RECURSIVE {_SURVIVORS_CTE}, {SALES_CTE}
SELECT m.catering_member_dw_id AS customer_dw_id, m.catering_cust_nbr,
       count(DISTINCT s.catering_member_dw_id) AS account_count, count(*) AS sale_count,
       coalesce(sum(tot_txn_usd_amt), 0)::DECIMAL(28, 2) AS total_amt,
       min(business_day) AS first_day, max(business_day) AS last_day
FROM sales s JOIN survivors v ON v.catering_member_dw_id = s.catering_member_dw_id
JOIN dim_catering_membership m
  ON m.catering_member_dw_id = coalesce(survivor_dw_id, s.catering_member_dw_id)
WHERE cust_acct IS DISTINCT FROM -1 GROUP BY 1, 2"""


def stale_crm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM records that still reference a customer who was merged into another."""
    source = FolderSource(spark, data_dir)
    return survivors.find_stale_records(source.read(CRM_RECORDS), source.read(MEMBERS))


STALE_CRM_CUSTOMERS_SQL = f"""
WITH RECURSIVE {_SURVIVORS_CTE}
SELECT id, object_type, ccd_account_number, survivor_cust_nbr, hops
FROM crm_record
JOIN (FROM dim_catering_membership QUALIFY count(*) OVER (PARTITION BY catering_cust_nbr) = 1)
  ON catering_cust_nbr = ccd_account_number
JOIN survivors USING (catering_member_dw_id)
WHERE object_type IN ('SALE', 'TASK', 'EVENT', 'ACCOUNT', 'LEAD') AND hops > 0"""


def merge_request_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer numbers linked by merge requests into connected components."""
    return survivors.group_connected_customers(
        FolderSource(spark, data_dir).read(MERGE_QUEUE)
    )


MERGE_REQUEST_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT old_catering_cust_nbr AS a, new_catering_cust_nbr AS b FROM dim_catering_member_merge
    UNION
    SELECT new_catering_cust_nbr, old_catering_cust_nbr FROM dim_catering_member_merge),
reach(nbr, origin) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM reach JOIN links ON a = nbr WHERE b > origin),
labelled AS (SELECT nbr, min(origin) AS group_nbr FROM reach GROUP BY 1),
waiting AS (
    SELECT group_nbr, count(*) AS requests FROM dim_catering_member_merge
    JOIN labelled ON nbr = coalesce(old_catering_cust_nbr, new_catering_cust_nbr)
    WHERE status IN ('NEW', 'INWORK', 'FAIL1') GROUP BY 1)
SELECT nbr AS catering_cust_nbr, group_nbr, count(*) OVER (PARTITION BY group_nbr) AS group_size,
       coalesce(requests, 0) AS waiting_requests
FROM labelled LEFT JOIN waiting USING (group_nbr)"""


def _create_merge_run(source: FolderSource) -> MergeRun:
    members = source.read(MEMBERS)
    return MergeRun(
        merge_queue.evaluate_requests(source.read(MERGE_QUEUE), members), members
    )
