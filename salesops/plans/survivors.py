"""Resolve customer identities from past merges and merge requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesops.functions.money import total
from salesops.operators.chains import follow_to_end
from salesops.operators.components import connected_components
from salesops.operators.keyed import aggregate_for_skew_join
from salesops.operators.skew import hide_partitioning
from salesops.plans import lookups
from salesops.plans.merge_queue import IS_PENDING
from salesops.plans.sales import IS_PLACEHOLDER
from salesops.sources.scratch import materialize
from salesops.sources.tables import MEMBER_ID, MEMBER_XREF_ID


def resolve_survivors(members: DataFrame) -> DataFrame:
    """Resolve each member's cross-reference chain to its surviving member.

    `state` is `resolved` if the chain ends at a self-referencing member, in which case
    `survivor_dw_id`, `survivor_cust_nbr` and `hops` are populated. It is `broken` if the chain
    reaches a null or unknown reference, and `cycle` if it never terminates.
    """
    edges = members.selectExpr(
        f"{MEMBER_ID} AS node",
        f"nullif({MEMBER_XREF_ID}, {MEMBER_ID}) AS next",
        f"IF({MEMBER_XREF_ID} = {MEMBER_ID}, {MEMBER_ID}, NULL) AS survivor_dw_id",
        f"IF({MEMBER_XREF_ID} = {MEMBER_ID}, catering_cust_nbr, NULL) AS survivor_cust_nbr",
    )
    return follow_to_end(edges, mostly_short=True).selectExpr(
        f"node AS {MEMBER_ID}",
        """CASE WHEN in_cycle THEN 'cycle'
                WHEN survivor_dw_id IS NULL THEN 'broken'
                ELSE 'resolved' END AS state""",
        "survivor_dw_id",
        "IF(survivor_dw_id IS NULL, NULL, hops) AS hops",
        "survivor_cust_nbr",
    )


def aggregate_sales_by_survivor(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate sales by surviving customer. A member with no survivor forms its own group."""
    sales_by_account = (
        hide_partitioning(sales.where(f"NOT {IS_PLACEHOLDER}"))
        .groupBy(MEMBER_ID, "cust_acct")
        .agg(
            expr("count(*) AS sales"),
            expr("sum(tot_txn_usd_amt) AS amount"),
            expr("min(business_day) AS first_day"),
            expr("max(business_day) AS last_day"),
        )
    )
    customer_keys = (
        expr(f"coalesce(survivor_dw_id, {MEMBER_ID}) AS customer_dw_id"),
        expr(
            "IF(survivor_dw_id IS NULL, cust_acct, survivor_cust_nbr) AS catering_cust_nbr"
        ),
    )
    return (
        sales_by_account.join(_get_merged_members(members), MEMBER_ID, "left")
        .groupBy(*customer_keys)
        .agg(
            expr("count(*) AS account_count"),
            expr("sum(sales) AS sale_count"),
            total("amount").alias("total_amt"),
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
        )
    )


def find_stale_records(crm_records: DataFrame, members: DataFrame) -> DataFrame:
    """Return CRM records that still reference a merged customer, with the survivor's number."""
    unique_numbers = lookups.aggregate_members_by(members, "catering_cust_nbr").where(
        "holders = 1"
    )
    account_lookup = unique_numbers.selectExpr(
        "catering_cust_nbr AS ccd_account_number", f"holder_id AS {MEMBER_ID}"
    )
    return (
        crm_records.where("object_type IN ('SALE', 'TASK', 'EVENT', 'ACCOUNT', 'LEAD')")
        .join(
            account_lookup.join(_get_merged_members(members), MEMBER_ID),
            "ccd_account_number",
        )
        .select("id", "object_type", "ccd_account_number", "survivor_cust_nbr", "hops")
    )


def group_connected_customers(merge_queue: DataFrame) -> DataFrame:
    """Group customer numbers into connected components, using merge requests of any status."""
    number_cols = "old_catering_cust_nbr, new_catering_cust_nbr"
    # `least` and `greatest` skip nulls, so a request with only one number becomes a self-loop.
    edges = merge_queue.selectExpr(
        f"least({number_cols}) AS a", f"greatest({number_cols}) AS b", "status"
    )
    edges = edges.where("a IS NOT NULL")
    pending_counts = edges.where(IS_PENDING).groupBy(expr("a AS node")).count()
    components = materialize(
        connected_components(edges.drop("status")).join(pending_counts, "node", "left")
    )
    component_stats = aggregate_for_skew_join(
        components,
        ["leader"],
        "min(node) AS group_nbr",
        "count(*) AS group_size",
        "coalesce(sum(count), 0) AS waiting_requests",
    )
    return components.join(component_stats, "leader").selectExpr(
        "node AS catering_cust_nbr", "group_nbr", "group_size", "waiting_requests"
    )


def _get_merged_members(members: DataFrame) -> DataFrame:
    return resolve_survivors(members).where("hops > 0")
