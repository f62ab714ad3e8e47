"""Charge account queries: finance exports and audits of organizations and authorizations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from salesops.jobs.exports import export_changed, export_query
from salesops.plans import exports, organizations
from salesops.queries.defaults import SALES_CTE, TODAY, read_all_sales, create_store
from salesops.sources.readers import FolderSource
from salesops.sources.tables import CHARGE_ACCOUNTS

LONG_STANDING_ORGANIZATIONS = """
    SELECT * FROM cca_record
    WHERE entity = 'ORGANIZATION' AND lower(status) = lower(:status) AND requested_date < :before"""


def organization_compare_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the organizations changed in the last week, with their contacts."""
    exported = export_changed(
        create_store(spark, data_dir), exports.ORGANIZATIONS, TODAY
    )
    return exported.withColumn(
        "contact_count", size(organizations.contact_list())
    ).select(
        "id",
        "cca_oracle_id",
        "cca_number",
        "status",
        "contact_count",
        "payload",
        "batch_id",
    )


def authorized_user_compare_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the authorized users changed in the last week."""
    return export_changed(create_store(spark, data_dir), exports.USERS, TODAY).select(
        "id",
        "status",
        "first_name",
        "last_name",
        "account",
        "user_oracle_id",
        "cca_number",
        "ccd_account_number",
        "last_modified_date",
        "payload",
        "batch_id",
    )


def authorized_cafe_compare_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the cafe authorizations changed in the last week."""
    return export_changed(create_store(spark, data_dir), exports.CAFES, TODAY).select(
        "id",
        "cafe_oracle_id",
        "cafe_number",
        "cca_number",
        "status",
        "cca_organization_name",
        "last_modified_date",
        "payload",
        "batch_id",
    )


def custom_query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export approved organizations requested before this year, using a custom SQL query."""
    parameters = {"status": "Approved", "before": date(TODAY.year, 1, 1)}
    store = create_store(spark, data_dir)
    exported = export_query(
        store, exports.ORGANIZATIONS, LONG_STANDING_ORGANIZATIONS, parameters
    )
    return exported.select(
        "id", "organization_name", "status", "requested_date", "payload", "batch_id"
    )


def organization_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each organization's populated contact slots into rows."""
    return organizations.contacts(FolderSource(spark, data_dir).read(CHARGE_ACCOUNTS))


ORGANIZATION_CONTACTS_SQL = "\nUNION ALL".join(
    f"""
SELECT id AS organization_id, {slot} AS slot, {name} AS name, {email} AS email, {phone} AS phone,
       {invoices} AS email_invoices
FROM cca_record WHERE entity = 'ORGANIZATION' AND {email} <> ''"""
    for slot, (name, email, phone, invoices) in enumerate(organizations.CONTACT_SLOTS)
)


def organization_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization with the root of its parent account hierarchy."""
    return organizations.hierarchy(FolderSource(spark, data_dir).read(CHARGE_ACCOUNTS))


ORGANIZATION_HIERARCHY_SQL = """
WITH RECURSIVE orgs AS (
    SELECT id, coalesce(primary_organization_cca_number, '') = '' AS is_root,
           (SELECT min(p.id) FROM cca_record p
            WHERE p.entity = 'ORGANIZATION' AND p.cca_number = o.primary_organization_cca_number
           ) AS parent
    FROM cca_record o WHERE entity = 'ORGANIZATION'),
walked(id, state, root_id, depth) AS (
    SELECT id, IF(is_root, 'resolved', 'broken'), IF(is_root, id, NULL),
           IF(is_root, 0::BIGINT, NULL)
    FROM orgs WHERE is_root OR parent IS NULL
    UNION ALL
    SELECT o.id, state, root_id, depth + 1 FROM walked w JOIN orgs o ON o.parent = w.id
    WHERE NOT is_root)
SELECT id, coalesce(state, 'cycle') AS state, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size
FROM orgs LEFT JOIN walked USING (id)"""


def authorization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active authorizations whose organization is missing, unapproved or expired."""
    accounts = FolderSource(spark, data_dir).read(CHARGE_ACCOUNTS)
    return organizations.unbacked_authorizations(accounts, TODAY)


AUTHORIZATION_AUDIT_SQL = """
WITH orgs AS (
    SELECT cca_number,
           coalesce(lower(status), '') IN ('rejected', 'requested', 'inactive') AS refused,
           coalesce(end_date < '2025-05-01', false) AS ended
    FROM cca_record WHERE entity = 'ORGANIZATION')
SELECT id, entity, a.cca_number, count(refused) AS organization_count,
       CASE WHEN count(refused) = 0 THEN 'no_organization'
            WHEN bool_and(refused) THEN 'organization_refused'
            ELSE 'organization_ended' END AS issue
FROM cca_record a LEFT JOIN orgs o ON o.cca_number = a.cca_number
WHERE entity IN ('USER', 'CAFE') AND lower(status) = 'active'
GROUP BY 1, 2, 3 HAVING count(*) FILTER (NOT refused AND NOT ended) = 0"""


def unauthorized_account_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales charged to an account at a cafe that its organization has not authorized."""
    source = FolderSource(spark, data_dir)
    return organizations.unauthorized_sales(
        read_all_sales(source), source.read(CHARGE_ACCOUNTS)
    )


UNAUTHORIZED_ACCOUNT_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT cafe_ord_dw_id, pos_on_acct_nbr, store_nbr, tot_txn_usd_amt AS total_amt,
       IF(EXISTS (FROM cca_record WHERE entity = 'ORGANIZATION' AND cca_number = pos_on_acct_nbr),
          'cafe_not_authorized', 'unknown_account') AS issue
FROM sales
WHERE pos_on_acct_nbr <> '' AND NOT EXISTS (
    FROM cca_record
    WHERE entity = 'CAFE' AND lower(status) = 'active' AND cca_number = pos_on_acct_nbr
      AND cafe_number = store_nbr::VARCHAR)"""
