"""The customer merge queue: request intake, run outcomes and published statuses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from salesops.functions.dates import timestamp_ntz_lit, midnight_before
from salesops.functions.money import TOTAL_TYPE
from salesops.operators.keyed import aggregate_by_key, aggregate_for_skew_join
from salesops.operators.ordering import in_order
from salesops.plans import changes as feed
from salesops.plans import lookups
from salesops.sources.scratch import materialize, materialize_with_metrics

IS_PENDING = "status IN ('NEW', 'INWORK', 'FAIL1')"
RETRY_DAYS = 7
SUCCESS = "Success"


def requests_in(changes: DataFrame) -> DataFrame:
    """Return the change feed's deduplicated merge requests, using the queue's column names."""
    return feed.select_changes_by_kind(
        changes,
        "MERGE",
        "external_id AS merge_seq",
        "merged_account_number AS old_catering_cust_nbr",
        "ccd_account_number AS new_catering_cust_nbr",
    )


def intake(requests: DataFrame, queue: DataFrame, now: datetime) -> DataFrame:
    """Mark requests `accepted` if their `merge_seq` is non-empty, not queued and first in the feed."""
    occurrences = requests.selectExpr(
        "merge_seq", "change_seq", "false AS queued"
    ).unionByName(
        queue.selectExpr("merge_seq", "true AS queued"), allowMissingColumns=True
    )
    key_stats = aggregate_for_skew_join(
        occurrences,
        ["merge_seq"],
        "min(change_seq) AS first",
        "bool_or(queued) AS queued",
    )
    reply = expr(f"""
        CASE WHEN merge_seq IS NULL OR merge_seq = '' THEN 'The request has no name'
             WHEN queued THEN 'A request of this name is in the queue already'
             WHEN first < change_seq THEN 'An earlier change has the same request name'
             ELSE '{SUCCESS}' END""")
    is_accepted = expr(f"reply = '{SUCCESS}'")
    return (
        requests.join(key_stats, "merge_seq", "left")
        .withColumn("reply", reply)
        .select(
            *requests.columns,
            is_accepted.alias("accepted"),
            when(is_accepted, "NEW").alias("status"),
            when(is_accepted, expr("0L")).alias("version"),
            when(is_accepted, timestamp_ntz_lit(now)).alias("insert_dttm"),
            when(is_accepted, timestamp_ntz_lit(now)).alias("update_dttm"),
            "reply",
        )
    )


def resolve_members(queue: DataFrame, members: DataFrame) -> DataFrame:
    """Return pending requests with their `state` and, if ready, the members' `old_id` and `new_id`.

    A request is `ambiguous` if either customer number matches multiple members,
    `unknown_customer` if either matches none, and `ready` otherwise. The ids are the members'
    own ids, not their xref pointers.
    """
    requests = queue.where(IS_PENDING)
    cust_nbrs_expr = "explode(array(old_catering_cust_nbr, new_catering_cust_nbr)) AS catering_cust_nbr"
    members_by_nbr = lookups.aggregate_members_by(
        members, "catering_cust_nbr", requests.selectExpr("*", cust_nbrs_expr)
    )
    for side in ("old", "new"):
        join_key = f"{side}_catering_cust_nbr"
        matches = members_by_nbr.selectExpr(
            f"catering_cust_nbr AS {join_key}",
            f"holders AS {side}_holders",
            f"holder_id AS {side}",
        )
        requests = requests.join(matches, join_key, "left")
    return requests.selectExpr(
        *queue.columns,
        """CASE WHEN old_holders > 1 OR new_holders > 1 THEN 'ambiguous'
                WHEN old IS NULL OR new IS NULL THEN 'unknown_customer'
                ELSE 'ready' END AS state""",
        "IF(state = 'ready', old, NULL) AS old_id",
        "IF(state = 'ready', new, NULL) AS new_id",
    )


def evaluate_requests(queue: DataFrame, members: DataFrame) -> DataFrame:
    """Return pending requests with their run `outcome` and processing order (`step`).

    Requests are sorted lexicographically by `merge_seq`. The first `ambiguous` one stops the run
    and all later ones are `held`. Earlier ones are `applied`, or `failed` if a customer is unknown.
    """
    requests, metrics = materialize_with_metrics(
        in_order(resolve_members(queue, members), "step", "merge_seq"),
        step="min(IF(state = 'ambiguous', step, NULL))",
    )
    outcome = (
        when(col("step") > lit(metrics["step"]), "held")
        .when(expr("state = 'ambiguous'"), "ambiguous")
        .when(expr("state = 'ready'"), "applied")
        .otherwise("failed")
    )
    return requests.withColumn("outcome", outcome).drop("state")


def apply_run_outcomes(requests: DataFrame, now: datetime, load_id: int) -> DataFrame:
    """Update the status, version and audit columns of the output of `evaluate_requests`.

    A first failure is always retried (FAIL1). A repeated failure becomes permanent (FAIL2) once
    the request is a week old. Unattempted requests stay claimed (INWORK), or keep FAIL1.
    """
    is_attempted = expr("outcome IN ('applied', 'failed')")
    is_recent = col("insert_dttm") > timestamp_ntz_lit(
        midnight_before(now.date(), RETRY_DAYS)
    )
    status = (
        when(~is_attempted, expr("IF(status = 'NEW', 'INWORK', status)"))
        .when(expr("outcome = 'applied'"), "LOADED")
        .when(expr("status <> 'FAIL1'") | is_recent, "FAIL1")
        .otherwise("FAIL2")
    )
    audit_values = {
        "version": expr("version + 1"),
        "update_dttm": timestamp_ntz_lit(now),
        "load_dw_id": load_id,
    }
    audit_updates = {
        name: when(is_attempted, value).otherwise(col(name))
        for name, value in audit_values.items()
    }
    return requests.withColumns({"status": status, **audit_updates}).drop(
        "step", "old_id", "new_id"
    )


def get_published_statuses(queue: DataFrame) -> DataFrame:
    """Return each request's status as shown in the CRM, with the attempt count for retries."""
    return queue.selectExpr(
        "merge_seq",
        f"""CASE status WHEN 'LOADED' THEN '{SUCCESS}'
                        WHEN 'FAIL1' THEN concat('FAIL1-', version)
                        ELSE status END AS status""",
    )


def preview_merge_impact(
    queue: DataFrame, members: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the members, orders and amount each pending request would reassign if run alone.

    A merge reassigns the orders of all members whose xref points to its old or new member, except
    the new member's own. Orders are pre-aggregated by member and then by xref, so requests join
    only to totals.
    """
    requests = resolve_members(queue, members)
    totals = materialize(_totals_by_member(members, orders))
    for side in ("old", "new"):
        side_totals = totals.selectExpr(f"id AS {side}_id", f"struct(*) AS at_{side}")
        requests = requests.join(side_totals, f"{side}_id", "left")

    def build_reassigned_sql(metric: str) -> str:
        return f"""IF(state <> 'ready', NULL,
            coalesce(at_old.{metric}, 0)
            + coalesce(IF(old_id <> new_id, at_new.{metric}, 0), 0)
            - coalesce(IF(at_new.pointer IN (old_id, new_id), at_new.own_{metric}, 0), 0))"""

    return requests.selectExpr(
        "merge_seq",
        "state",
        "IF(state <> 'ready', NULL, coalesce(at_old.members, 0)) AS member_count",
        f"{build_reassigned_sql('orders')} AS order_count",
        f"CAST({build_reassigned_sql('amount')} AS {TOTAL_TYPE}) AS total_amt",
    )


def _totals_by_member(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each `id`'s own totals and xref `pointer`, plus totals of the members referencing it."""
    order_totals = aggregate_by_key(
        orders,
        ["catering_member_dw_id"],
        "count(*) AS orders",
        "sum(tot_txn_usd_amt) AS amount",
    )
    unpivoted = members.join(order_totals, "catering_member_dw_id", "left").selectExpr(
        "stack(2, catering_member_dw_id, true, catering_member_dw_id_xref, false) AS (id, is_own)",
        "catering_member_dw_id_xref AS pointer",
        "orders",
        "amount",
    )
    return aggregate_by_key(
        unpivoted,
        ["id"],
        "count_if(NOT is_own) AS members",
        *(
            f"sum({name}) FILTER (WHERE NOT is_own) AS {name}"
            for name in ("orders", "amount")
        ),
        *(
            f"sum({name}) FILTER (WHERE is_own) AS own_{name}"
            for name in ("orders", "amount")
        ),
        "max(pointer) FILTER (WHERE is_own) AS pointer",
    )
