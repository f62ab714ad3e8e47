"""Queries for syncing clients, addresses, activities and bonuses from the customer hub to CRM."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from salesops.jobs import activities, bonus, replay, stand_ins
from salesops.jobs import clients as jobs
from salesops.operators.records import apply_upserts
from salesops.plans import clients
from salesops.plans.changes import parse_ledger_payloads
from salesops.queries.defaults import CHANGES_CTE, NOW, create_store
from salesops.sources.readers import FolderSource
from salesops.sources.tables import (
    CHANGES,
    CRM_ACTIVITIES,
    CRM_ADDRESSES,
    CRM_BONUS_PERIODS,
    CRM_CLIENTS,
    SYNC_ERRORS,
)

_CLIENTS_CTE = f"""{CHANGES_CTE},
clients AS (
    SELECT *, IF(client_type = 'CLIENT', 'ACCOUNT', 'LEAD') AS object_type
    FROM changes WHERE kind = 'CLIENT'),
entries AS (
    SELECT change_seq, crm_id AS parent_id, generate_subscripts(addresses, 1)::INT AS entry_no,
           unnest(addresses, recursive := true)
    FROM clients),
stored_clients AS (FROM crm_record WHERE object_type IN ('ACCOUNT', 'LEAD'))"""


def route_client_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each client change and each of its addresses as a create, update or delete."""
    return clients.routed(
        clients.client_changes(FolderSource(spark, data_dir).read(CHANGES))
    )


ROUTE_CLIENT_CHANGES_SQL = f"""
WITH {_CLIENTS_CTE}
SELECT change_seq, 0 AS entry_no, object_type, IF(crm_id IS NULL, 'create', 'update') AS action,
       crm_id, NULL::VARCHAR AS customer_hub_id
FROM clients
UNION ALL
SELECT change_seq, entry_no, 'ADDRESS',
       IF(is_delete, 'delete', IF(crm_id IS NULL, 'create', 'update')), crm_id, customer_hub_id
FROM entries"""


def client_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the hub's client changes and return the resulting CRM accounts and leads."""
    store = create_store(spark, data_dir)
    before = store.read(CRM_CLIENTS)
    after = apply_upserts(
        before, jobs.sync_clients(store, store.read(CHANGES), NOW).clients.rows()
    )
    return after.select(
        "old_id",
        "object_type",
        "ccd_account_number",
        "first_name",
        "last_name",
        "action",
    )


CLIENT_SYNC_JOB_SQL = f"""
WITH {_CLIENTS_CTE},
updates AS (
    SELECT c.* FROM clients c
    JOIN stored_clients s ON s.id = c.crm_id AND s.object_type = c.object_type
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY crm_id))
SELECT crm_id AS old_id, object_type, ccd_account_number, first_name, last_name, 'updated' AS action
FROM updates
UNION ALL
SELECT id, object_type, ccd_account_number, first_name, last_name, 'kept'
FROM stored_clients ANTI JOIN updates ON id = crm_id
UNION ALL
SELECT NULL, object_type, ccd_account_number, first_name, last_name, 'created'
FROM clients WHERE crm_id IS NULL AND ccd_account_number IS NOT NULL
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY object_type, ccd_account_number)"""


def client_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the hub's clients and addresses to a stub writer and return the response for each."""
    store = create_store(spark, data_dir)
    sync_result = jobs.sync_clients(
        store, store.read(CHANGES), NOW, stand_ins.client_writer()
    )
    pending_retries = parse_ledger_payloads(store.read(SYNC_ERRORS), "CLIENT")
    pending_retries = pending_retries.selectExpr(
        "change_seq", "0 AS entry_no", "true AS is_waiting"
    )
    return sync_result.replies.join(
        pending_retries, ["change_seq", "entry_no"], "left"
    ).selectExpr(
        "change_seq",
        "entry_no",
        "object_type",
        "action",
        "status_code",
        "coalesce(returned_id, crm_id) AS crm_id",
        "is_waiting IS NOT NULL AS in_ledger",
    )


CLIENT_DELIVERY_JOB_SQL = f"""
WITH {_CLIENTS_CTE},
routed AS (
    SELECT change_seq, 0 AS entry_no, object_type, IF(crm_id IS NULL, 'create', 'update') AS action,
           crm_id, ccd_account_number::VARCHAR AS key, last_name AS needed,
           change_seq = max(change_seq) OVER (PARTITION BY ccd_account_number) AS is_last
    FROM clients
    UNION ALL
    SELECT change_seq, entry_no, 'ADDRESS',
           IF(is_delete, 'delete', IF(crm_id IS NULL, 'create', 'update')),
           crm_id, customer_hub_id, street, false
    FROM entries),
judged AS (
    SELECT *, CASE WHEN action <> 'create' AND NOT EXISTS (
                       FROM crm_record r WHERE r.id = crm_id AND r.object_type = routed.object_type)
                   THEN 'UNKNOWN_REFERENCE'
                   WHEN action <> 'delete' AND (key IS NULL OR needed IS NULL)
                   THEN 'MISSING_VALUE' END AS status_code
    FROM routed)
SELECT change_seq, entry_no, object_type, action, status_code,
       IF(status_code IS NULL AND action = 'create', object_type || '-' || key, crm_id) AS crm_id,
       is_last AND status_code IS NOT NULL AS in_ledger
FROM judged"""


def client_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay failed clients and activities from error ledger payloads and return the outcomes."""
    return replay.replay_clients(create_store(spark, data_dir), NOW)


CLIENT_REPLAY_SQL = """
WITH newest AS (
    SELECT entity, record_key, max(error_id) AS error_id FROM sync_error
    WHERE entity IN ('CLIENT', 'ACTIVITY') GROUP BY ALL),
payloads AS (FROM newest JOIN sync_error_payload USING (error_id)),
clients AS (
    SELECT *, IF(client_type = 'CLIENT', 'ACCOUNT', 'LEAD') AS type,
           coalesce('id ' || crm_id, 'new ' || ccd_account_number) AS target,
           EXISTS (FROM crm_record WHERE id = crm_id AND object_type = type) AS is_stored
    FROM payloads WHERE entity = 'CLIENT'),
entries AS (
    SELECT error_id, crm_id AS parent_id, generate_subscripts(addresses, 1) AS entry_no,
           unnest(addresses, recursive := true)
    FROM clients),
parents AS (
    SELECT parent_id FROM crm_record
    WHERE object_type = 'ADDRESS' AND NOT EXISTS (FROM entries WHERE is_delete AND crm_id = id)
    UNION ALL
    SELECT parent_id FROM entries
    WHERE is_delete IS NOT TRUE AND crm_id IS NULL AND customer_hub_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_hub_id ORDER BY error_id DESC, entry_no DESC)),
replayed AS (
    SELECT error_id, type, is_stored, is_stored OR crm_id IS NULL AND target IS NOT NULL AS ok,
           first({'number': ccd_account_number, 'first': first_name, 'last': last_name,
                  'name': NULL::VARCHAR, 'day': NULL::DATE})
               OVER (PARTITION BY type, target ORDER BY error_id DESC) AS record,
           (SELECT count(*) FROM parents WHERE parent_id = crm_id) AS address_count
    FROM clients
    UNION ALL
    SELECT error_id, type,
           EXISTS (FROM crm_record r WHERE r.external_id = p.external_id AND object_type = type),
           external_id IS NOT NULL,
           first({'number': ccd_account_number, 'first': NULL, 'last': NULL,
                  'name': subject, 'day': activity_date})
               OVER (PARTITION BY type, external_id ORDER BY error_id DESC),
           NULL
    FROM payloads p
    JOIN (SELECT DISTINCT code, label AS type FROM dim_lookup
          WHERE dim_name = 'call_type' AND label IN ('TASK', 'EVENT')) ON code = call_type
    WHERE entity = 'ACTIVITY')
SELECT entity, record_key, error_id, type AS object_type,
       CASE WHEN error_id NOT IN (SELECT error_id FROM payloads) THEN 'no_payload'
            WHEN type IS NULL THEN 'dropped' WHEN NOT ok THEN 'failed'
            WHEN is_stored THEN 'updated' ELSE 'created' END AS outcome,
       IF(ok, record.number, NULL) AS ccd_account_number, IF(ok, record.first, NULL) AS first_name,
       IF(ok, record.last, NULL) AS last_name, IF(ok, record.name, NULL) AS name,
       IF(ok, record.day, NULL) AS activity_date,
       IF(is_stored, address_count, NULL) AS address_count
FROM newest LEFT JOIN replayed USING (error_id)"""


def client_address_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the address entries in client changes and return the resulting CRM addresses."""
    store = create_store(spark, data_dir)
    address_writes = jobs.sync_addresses(store, store.read(CHANGES), NOW)
    after = apply_upserts(store.read(CRM_ADDRESSES), address_writes)
    return after.select("old_id", "external_id", "parent_id", "name", "action")


CLIENT_ADDRESS_SYNC_SQL = f"""
WITH {_CLIENTS_CTE},
winners AS (
    FROM entries WHERE is_delete IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY crm_id, IF(crm_id IS NULL, customer_hub_id, NULL)
                               ORDER BY change_seq DESC, entry_no DESC) = 1)
SELECT id AS old_id, IF(w.crm_id IS NULL, external_id, customer_hub_id) AS external_id, s.parent_id,
       IF(w.crm_id IS NULL, name, street) AS name, IF(w.crm_id IS NULL, 'kept', 'updated') AS action
FROM crm_record s LEFT JOIN winners w ON w.crm_id = s.id
WHERE object_type = 'ADDRESS' AND NOT EXISTS (FROM entries e WHERE e.is_delete AND e.crm_id = s.id)
UNION ALL
SELECT NULL, customer_hub_id, parent_id, street, 'created'
FROM winners WHERE crm_id IS NULL AND customer_hub_id IS NOT NULL"""


def client_flag_reset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset `was_updated_in_crm` for synced clients and return all accounts and leads."""
    store = create_store(spark, data_dir)
    reset_ids = jobs.reset_flags(store, store.read(CHANGES), NOW).selectExpr(
        "id", "true AS was_named"
    )
    after = (
        store.read(CRM_CLIENTS).join(reset_ids, "id", "left").fillna(False, "was_named")
    )
    return after.select("id", "object_type", "was_named", "was_updated_in_crm")


CLIENT_FLAG_RESET_JOB_SQL = f"""
WITH {_CLIENTS_CTE}
SELECT id, object_type, was_named, IF(was_named, false, was_updated_in_crm) AS was_updated_in_crm
FROM (SELECT *, EXISTS (FROM clients c
                        WHERE c.crm_id = s.id AND c.object_type = s.object_type) AS was_named
      FROM stored_clients s)"""


def backfill_generated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill client changes and their addresses with the IDs from successful CRM writes."""
    store = create_store(spark, data_dir)
    return jobs.backfill_generated_ids(store, store.read(CHANGES), NOW).selectExpr(
        "change_seq",
        "ccd_account_number",
        "crm_id",
        "addresses.customer_hub_id AS address_hub_ids",
        "addresses.crm_id AS address_crm_ids",
    )


BACKFILL_GENERATED_IDS_SQL = f"""
WITH {_CLIENTS_CTE},
written AS (
    SELECT entity, record_key, arg_max(crm_id, result_seq) AS id FROM crm_write_result
    WHERE success AND crm_id IS NOT NULL GROUP BY 1, 2),
lists AS (
    SELECT change_seq, list(coalesce(id, crm_id) ORDER BY entry_no) AS ids
    FROM entries LEFT JOIN written ON entity = 'ADDRESS' AND record_key = customer_hub_id
    GROUP BY 1)
SELECT change_seq, ccd_account_number, coalesce(id, crm_id) AS crm_id,
       [entry.customer_hub_id FOR entry IN addresses] AS address_hub_ids,
       IF(len(addresses) = 0, [], ids) AS address_crm_ids
FROM clients LEFT JOIN lists USING (change_seq)
LEFT JOIN written ON entity = 'CLIENT' AND record_key = ccd_account_number::VARCHAR"""


def activity_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the contact history and return the resulting CRM tasks and events."""
    store = create_store(spark, data_dir)
    before = store.read(CRM_ACTIVITIES)
    return apply_upserts(
        before, activities.sync_activities(store, store.read(CHANGES), NOW)
    ).select(
        "old_id",
        "object_type",
        "external_id",
        "name",
        "ccd_account_number",
        "activity_date",
        "action",
    )


ACTIVITY_SYNC_JOB_SQL = """
WITH winners AS (
    SELECT c.*, t.label AS object_type
    FROM change_record c JOIN dim_lookup t ON t.dim_name = 'call_type' AND t.code = c.call_type
    WHERE kind = 'ACTIVITY' AND t.label IN ('TASK', 'EVENT') AND external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.label, external_id ORDER BY change_seq DESC) = 1),
stored AS (FROM crm_record WHERE object_type IN ('TASK', 'EVENT'))
SELECT id AS old_id, object_type, external_id, subject AS name, w.ccd_account_number,
       w.activity_date, IF(id IS NULL, 'inserted', 'updated') AS action
FROM winners w LEFT JOIN stored USING (object_type, external_id)
UNION ALL
SELECT id, object_type, external_id, name, ccd_account_number, activity_date, 'kept'
FROM stored ANTI JOIN winners USING (object_type, external_id)"""


def bonus_period_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bonus period changes in all-or-nothing daily batches and return the resulting periods.

    A batch fails if any of its changes is rejected. The result still reflects the other batches.
    """
    store = create_store(spark, data_dir)
    with suppress(bonus.RejectedRunError):
        bonus.update_periods(store, store.read(CHANGES), NOW)
    applied_changes = bonus.last_applied(store.read(bonus.PERIOD_RESULTS))
    periods = store.read(CRM_BONUS_PERIODS).join(applied_changes, "id", "left")
    return periods.selectExpr(
        "id", "name", "amount", "change_seq AS applied_change_seq"
    )


BONUS_PERIOD_UPDATE_JOB_SQL = f"""
WITH {CHANGES_CTE}, periods AS (FROM crm_record WHERE object_type = 'BONUS_PERIOD'),
sound AS (
    SELECT c.* FROM changes c LEFT JOIN periods p ON p.id = c.crm_id WHERE kind = 'BONUS_PERIOD'
    QUALIFY bool_and(p.id IS NOT NULL) OVER (PARTITION BY changed_dttm::DATE))
SELECT id, name, IF(change_seq IS NULL, p.amount, c.amount) AS amount,
       change_seq AS applied_change_seq
FROM periods p LEFT JOIN sound c ON c.crm_id = p.id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_dttm::DATE DESC, change_seq DESC) = 1"""


def bonus_log_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete processed bonus logs from the CRM and return the result of each deletion."""
    store = create_store(spark, data_dir)
    return bonus.purge_logs(store, store.read(CHANGES), NOW)


BONUS_LOG_PURGE_JOB_SQL = f"""
WITH {CHANGES_CTE}
SELECT change_seq, crm_id,
       id IS NOT NULL AND change_seq = min(change_seq) OVER (PARTITION BY crm_id) AS success,
       IF(success, r.name, NULL) AS name
FROM changes LEFT JOIN crm_record r ON id = crm_id AND object_type = 'BONUS_LOG'
WHERE kind = 'BONUS_LOG'"""
