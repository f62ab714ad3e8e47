"""Simulate two nightly runs in DuckDB by running each job's SQL in order with shifted dates."""

from datetime import timedelta

from salesops.queries.catalog import discover_queries
from salesops.queries.defaults import LAST_RUN, NOW
from tests.support import connect

ORDER_ID = "cafe_ord_dw_id"
LINE_ID = "cafe_ord_line_item_dw_id"
MEMBER = "catering_member_dw_id"
MERGE_QUEUE_TABLE = "dim_catering_member_merge"
AUDIT_COLUMNS = "version", "update_dttm"
HUB_TYPES = (
    "('ACCOUNT', 'LEAD', 'ADDRESS', 'TASK', 'EVENT', 'BONUS_PERIOD', 'BONUS_LOG')"
)


def compute_expected_nightly_totals(folder):
    simulator = _NightlyRunSimulator(folder)
    first_night_totals = simulator.run(1)
    simulator.pass_a_day()
    return first_night_totals + simulator.run(2)


class _NightlyRunSimulator:
    def __init__(self, folder):
        self.do = connect(folder, "TABLE").execute
        self.sql = {name: query.sql for name, query in discover_queries().items()}
        self.now, self.last_run = NOW, LAST_RUN
        self.do("CREATE TABLE all_changes AS FROM change_record")
        self.do(
            f"CREATE TABLE hub_records AS FROM crm_record WHERE object_type IN {HUB_TYPES}"
        )

    def pass_a_day(self):
        self.now, self.last_run = self.now + timedelta(days=1), self.now
        for table, updates_table, key in (
            ("f_cafe_ord", "order_update", ORDER_ID),
            (MERGE_QUEUE_TABLE, "merge_request_update", "merge_seq"),
        ):
            self.do(
                f"""
                CREATE OR REPLACE TABLE {table} AS SELECT * EXCLUDE (update_seq)
                FROM (FROM {table} UNION ALL BY NAME FROM {updates_table})
                QUALIFY 1 = row_number() OVER (
                    PARTITION BY {key} ORDER BY update_dttm DESC, version DESC, update_seq DESC)"""
            )
        self.do("""
            CREATE OR REPLACE TABLE change_record AS
            FROM next_change_record ANTI JOIN all_changes USING (change_seq);
            INSERT INTO all_changes BY NAME FROM change_record""")

    def run(self, night):
        self.merge()
        self.correct()
        self.compute("cafe_sync_job")
        self.sync("cafe_sync_job", "CAFE", "status")
        self.compute("dead_cafe_purge_job")
        self.do(
            "DELETE FROM crm_record WHERE id IN (SELECT id FROM dead_cafe_purge_job WHERE deleted)"
        )
        self.push_sales("changed")
        self.backfill()
        self.compute("discount_sync_job", "merge_status_sync_job")
        self.sync("discount_sync_job", "DISCOUNT", "amount")
        # Discounts remaining in the sync error table have no amount and will never be accepted.
        self.do("DELETE FROM sync_error WHERE entity = 'DISCOUNT'")
        self.sync("merge_status_sync_job", "MERGE", "status")
        self.sync_hub_records()
        return self.totals(night)

    def compute(self, *query_names, fresh="changed"):
        replacements = {
            "BETWEEN '2025-02-15' AND '2025-04-30'": "IS DISTINCT FROM DATE 'infinity'",
            "'2025-05-01 06:00'": f"'{self.now}'",
            "'2025-04-30 06:00'": f"'{self.now}'",
            "'2025-03-01 05:00'": f"'{self.last_run - timedelta(hours=1)}'",
            "'2025-04-24'": f"'{self.now.date() - timedelta(days=7)}'",
            "fresh AS (FROM changed)": f"fresh AS (FROM {fresh})",
        }
        for name in query_names:
            sql = self.sql[name]
            for old, new in replacements.items():
                sql = sql.replace(old, new)
            self.do(f"CREATE OR REPLACE TABLE {name} AS {sql}")

    def update(self, table, source, join_key, *columns):
        assignments = ", ".join(f"{column} = r.{column}" for column in columns)
        self.do(
            f"UPDATE {table} t SET {assignments} FROM {source} r WHERE t.{join_key} = r.{join_key}"
        )

    def sync(self, source, object_type, *columns):
        identity_columns = (
            f"'{object_type}' AS object_type, external_id"
            if object_type
            else "object_type"
        )
        self.update(
            "crm_record", f"(SELECT *, old_id AS id FROM {source})", "id", *columns
        )
        self.do(f"""INSERT INTO crm_record BY NAME
                    SELECT uuid()::VARCHAR AS id, {identity_columns}, {", ".join(columns)}
                    FROM {source} WHERE old_id IS NULL""")

    def merge(self):
        self.compute("merge_request_intake_job")
        self.do(
            f"""INSERT INTO {MERGE_QUEUE_TABLE} BY NAME SELECT * EXCLUDE (change_seq, accepted, reply)
                    FROM merge_request_intake_job WHERE accepted"""
        )
        self.compute("customer_merge_job", "merge_member_pointers")
        self.compute("merge_repoint_orders", "merge_repoint_lines")
        self.update(
            MERGE_QUEUE_TABLE,
            "customer_merge_job",
            "merge_seq",
            "status",
            *AUDIT_COLUMNS,
        )
        members_table = "dim_catering_membership"
        self.update(
            members_table,
            "merge_member_pointers",
            MEMBER,
            f"{MEMBER}_xref",
            *AUDIT_COLUMNS,
        )
        self.update("f_cafe_ord", "merge_repoint_orders", ORDER_ID, MEMBER)
        self.update(
            "f_cafe_ord_line_item",
            "merge_repoint_lines",
            LINE_ID,
            MEMBER,
            *AUDIT_COLUMNS,
        )

    def correct(self):
        self.compute("corrected_orders", "corrected_order_lines")
        self.update("f_cafe_ord", "corrected_orders", ORDER_ID, MEMBER, *AUDIT_COLUMNS)
        self.update(
            "f_cafe_ord_line_item",
            "corrected_order_lines",
            LINE_ID,
            MEMBER,
            *AUDIT_COLUMNS,
        )

    def push_sales(self, fresh):
        self.compute("catering_sales_sync_job", "union_with_replays", fresh=fresh)
        self.sync("catering_sales_sync_job", "SALE", "ccd_account_number", "amount")
        self.do(
            """
            DELETE FROM sync_error WHERE entity = 'SALE';
            INSERT INTO sync_error BY NAME
            SELECT 'SALE' AS entity, * EXCLUDE (origin, in_ledger) FROM union_with_replays
            WHERE NOT EXISTS (
                FROM crm_record WHERE object_type = 'CAFE' AND external_id = store_nbr::VARCHAR)"""
        )

    def backfill(self):
        self.push_sales("resolved")
        self.do(
            """
            DELETE FROM change_record;
            INSERT INTO change_record BY NAME
            SELECT row_number() OVER () AS change_seq, 'ACCOUNT_BY_ORDER' AS kind, store_nbr,
                   transaction_dt::VARCHAR AS business_dt, cust_acct AS ccd_account_number,
                   cafe_ord_dw_id
            FROM union_with_replays LEFT JOIN f_cafe_ord ON cafe_ord_dw_id::VARCHAR = record_key"""
        )
        self.correct()

    def sync_hub_records(self):
        """Rebuild the hub records from their initial state by replaying all changes in one run."""
        self.do(f"""
            CREATE OR REPLACE TABLE change_record AS FROM all_changes;
            DELETE FROM crm_record WHERE object_type IN {HUB_TYPES};
            INSERT INTO crm_record FROM hub_records""")
        self.compute("client_sync_job", "client_address_sync", "activity_sync_job")
        self.compute("bonus_period_update_job", "bonus_log_purge_job")
        self.do("""
            DELETE FROM crm_record
            WHERE object_type = 'ADDRESS'
                  AND NOT EXISTS (FROM client_address_sync WHERE old_id = id)
               OR id IN (SELECT crm_id FROM bonus_log_purge_job WHERE success)""")
        self.sync("client_sync_job", None, "ccd_account_number")
        self.sync("client_address_sync", "ADDRESS", "name")
        self.sync("activity_sync_job", None, "ccd_account_number")
        self.update("crm_record", "bonus_period_update_job", "id", "amount")

    def totals(self, night):
        return self.do(f"""
            SELECT {night}, table_name, status, count(*), coalesce(sum(version), 0),
                   coalesce(sum(customer), 0), coalesce(sum(amount), 0),
                   IF(table_name IN ('SALE', 'DISCOUNT', 'MERGE'), TIMESTAMP '{self.now}', NULL)
            FROM (SELECT object_type AS table_name, status, NULL AS version,
                         ccd_account_number AS customer, amount FROM crm_record
                  UNION ALL
                  SELECT 'f_cafe_ord', NULL, version, {MEMBER}, tot_txn_usd_amt FROM f_cafe_ord
                  UNION ALL
                  SELECT 'f_cafe_ord_line_item', NULL, version, {MEMBER}, disc_loc_amt
                  FROM f_cafe_ord_line_item
                  UNION ALL
                  SELECT 'dim_catering_membership', NULL, version, {MEMBER}_xref, NULL
                  FROM dim_catering_membership
                  UNION ALL
                  SELECT '{MERGE_QUEUE_TABLE}', status, version, NULL, NULL FROM {MERGE_QUEUE_TABLE})
            GROUP BY table_name, status""").fetchall()
