"""Warehouse consistency checks and reconciliation against the CRM."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from salesops.functions.money import total
from salesops.operators.keyed import (
    distinct_keys,
    aggregate_by_key,
    aggregate_for_skew_join,
)
from salesops.operators.skew import detect_hot_keys, join_one_to_many
from salesops.sources.readers import Dimensions
from salesops.sources.scratch import materialize
from salesops.sources.tables import MEMBER_ID, ORDER_KEY

_COMMON_ISSUE_CASES = """WHEN records IS NULL THEN 'missing_in_crm'
                    WHEN in_warehouse IS NULL THEN 'not_in_warehouse'
                    WHEN records > 1 THEN 'repeated_in_crm'
                    WHEN NOT warehouse_amount <=> crm_amount THEN 'amount'"""

# Allowed parent types for each type of CRM child record.
_PARENT_TYPES = {
    "SALE": ("CAFE",),
    "ADDRESS": ("ACCOUNT", "LEAD"),
    "BONUS_LOG": ("BONUS_PERIOD",),
}


def find_sale_mismatches(sales: DataFrame, crm_sales: DataFrame) -> DataFrame:
    """Find sales that differ between the warehouse and the CRM, with the first `issue` found."""
    warehouse_df = sales.selectExpr(
        "CAST(cafe_ord_dw_id AS STRING) AS sale_number",
        "true AS in_warehouse",
        "tot_txn_usd_amt AS warehouse_amount",
        "cust_acct",
        "CAST(pos_orig_close_dttm AS DATE) AS closed_on",
    )
    # The max() values are compared only when a sale has a single CRM record.
    crm_df = (
        crm_sales.where("external_id IS NOT NULL")
        .groupBy(expr("external_id AS sale_number"))
        .agg(
            expr("count(*) AS records"),
            expr("sum(amount) AS crm_amount"),
            expr("max(ccd_account_number) AS crm_customer"),
            expr("max(close_date) AS crm_date"),
        )
    )
    comparison = warehouse_df.join(crm_df, "sale_number", "full").selectExpr(
        "sale_number",
        f"""CASE {_COMMON_ISSUE_CASES}
                 WHEN NOT cust_acct <=> crm_customer THEN 'customer'
                 WHEN NOT closed_on <=> crm_date THEN 'date' END AS issue""",
        "coalesce(records, 0) AS crm_records",
        "warehouse_amount",
        "crm_amount",
    )
    return comparison.where("issue IS NOT NULL")


def find_discount_mismatches(
    discounts: DataFrame, crm_discounts: DataFrame
) -> DataFrame:
    """Find discounts that differ between the warehouse's `discounts.as_payloads` and the CRM."""
    warehouse_df = discounts.selectExpr(
        "record_key", "true AS in_warehouse", "amount AS warehouse_amount"
    )
    crm_df = aggregate_by_key(
        crm_discounts.where("external_id IS NOT NULL"),
        ["external_id AS record_key"],
        "count(*) AS records",
        "sum(amount) AS crm_amount",
    )
    comparison = warehouse_df.join(crm_df, "record_key", "full").selectExpr(
        "record_key AS discount_key",
        f"CASE {_COMMON_ISSUE_CASES} END AS issue",
        "coalesce(records, 0) AS crm_records",
        "warehouse_amount",
        "crm_amount",
    )
    return comparison.where("issue IS NOT NULL")


def find_resent_sales(sales: DataFrame) -> DataFrame:
    """Find sales that duplicate the day, cafe and POS order number of a sale with a lower order id.

    Each duplicate has its own order id, so the CRM counts it as a separate sale.
    """
    keyed_sales = sales.where("pos_ord_nbr IS NOT NULL").selectExpr(
        *ORDER_KEY,
        "cafe_ord_dw_id",
        "business_day",
        "store_nbr",
        "tot_txn_usd_amt AS total_amt",
    )
    keyed_sales = materialize(keyed_sales)
    originals = aggregate_for_skew_join(
        keyed_sales,
        ORDER_KEY,
        "count(*) AS copies",
        "min(cafe_ord_dw_id) AS original_dw_id",
        "min_by(total_amt, cafe_ord_dw_id) AS original_amt",
    )
    duplicates = keyed_sales.join(originals.where("copies > 1"), ORDER_KEY)
    return duplicates.where("cafe_ord_dw_id > original_dw_id").drop(*ORDER_KEY)


def find_orphaned_records(
    crm_records: DataFrame, cafes_to_purge: DataFrame
) -> DataFrame:
    """Find CRM records whose parent is missing, has an invalid type or is in `cafes_to_purge`."""
    parent_types = [parent for parents in _PARENT_TYPES.values() for parent in parents]
    purge_keys = distinct_keys(
        cafes_to_purge, "CAST(cafe_nbr AS STRING) AS external_id", "true AS is_dead"
    )
    parents = (
        crm_records.where(col("object_type").isin(parent_types))
        .join(purge_keys, "external_id", "left")
        .selectExpr("id AS parent_id", "object_type AS parent_type", "is_dead")
    )
    is_valid_parent = " OR ".join(
        f"object_type = '{child}' AND parent_type = '{parent}'"
        for child, allowed_parents in _PARENT_TYPES.items()
        for parent in allowed_parents
    )
    issue_expr = f"""CASE WHEN parent_id IS NULL THEN 'no_parent'
                     WHEN ({is_valid_parent}) IS NOT TRUE THEN 'unknown_parent'
                     WHEN parent_type = 'CAFE' AND is_dead THEN 'parent_to_be_purged' END"""
    return (
        crm_records.where(col("object_type").isin(*_PARENT_TYPES))
        .join(parents, "parent_id", "left")
        .selectExpr("id", "object_type", "parent_id", f"{issue_expr} AS issue")
        .where("issue IS NOT NULL")
    )


def compute_daily_control_totals(sales: DataFrame, crm_sales: DataFrame) -> DataFrame:
    """Compute both systems' sales totals by close date, and the CRM's cumulative count shortfall."""
    warehouse_df = sales.selectExpr(
        "CAST(pos_orig_close_dttm AS DATE)", "tot_txn_usd_amt", "false"
    )
    crm_df = crm_sales.selectExpr("close_date", "amount", "true")
    combined = warehouse_df.union(crm_df).toDF("sale_day", "amount", "in_crm")
    by_day = combined.where("sale_day IS NOT NULL").groupBy("sale_day")
    totals = by_day.agg(
        expr("count_if(NOT in_crm) AS warehouse_count"),
        expr("count_if(in_crm) AS crm_count"),
        total("IF(in_crm, NULL, amount)").alias("warehouse_amount"),
        total("IF(in_crm, amount, NULL)").alias("crm_amount"),
    )
    # The unpartitioned window is safe: it has one row per calendar day, regardless of sales volume.
    shortfall_expr = "sum(warehouse_count - crm_count) OVER (ORDER BY sale_day)"
    return totals.selectExpr("*", f"{shortfall_expr} AS running_shortfall")


def find_order_line_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find order ids with no header, no lines, or lines that do not match the header.

    Lines are pre-aggregated on the compared columns, leaving about one row per order to join.
    """
    order_id = "cafe_ord_dw_id"
    compare_columns = [*ORDER_KEY, MEMBER_ID]
    lines = lines.where(f"{order_id} IS NOT NULL")
    line_counts = aggregate_by_key(
        lines, [order_id, *compare_columns], "count(*) AS lines"
    )
    headers = orders.selectExpr(
        order_id, f"struct({', '.join(compare_columns)}) AS header"
    )
    joined = join_one_to_many(
        headers, line_counts, [order_id], "full", detect_hot_keys(lines, [order_id])
    )

    def build_mismatch_count_sql(columns: list[str]) -> str:
        matches_header = " AND ".join(
            f"{column} <=> header.{column}" for column in columns
        )
        return f"coalesce(sum(IF(header IS NULL OR ({matches_header}), 0, lines)), 0)"

    return aggregate_by_key(
        joined,
        [order_id],
        "bool_or(header IS NOT NULL) AS has_order",
        "coalesce(sum(lines), 0) AS line_count",
        f"{build_mismatch_count_sql(ORDER_KEY)} AS key_mismatches",
        f"{build_mismatch_count_sql([MEMBER_ID])} AS member_mismatches",
    ).where("NOT has_order OR line_count = 0 OR key_mismatches + member_mismatches > 0")


def find_duplicate_keys(
    orders: DataFrame, dims: Dimensions, crm_records: DataFrame
) -> DataFrame:
    """Find natural keys that appear in more than one row."""
    key_specs = {
        "customer_number": (dims.members, ["catering_cust_nbr"]),
        "hub_id": (dims.members, ["hub_cust_id"]),
        "cafe_number": (dims.cafes, ["cafe_nbr"]),
        "order_key": (orders, ORDER_KEY),
        "crm_external_id": (crm_records, ["object_type", "external_id"]),
    }

    def count_duplicates(key_kind: str, df: DataFrame, columns: list[str]) -> DataFrame:
        string_casts = ", ".join(f"CAST({column} AS STRING)" for column in columns)
        counts = df.dropna(subset=columns).groupBy(*columns).count().where("count > 1")
        return counts.selectExpr(
            f"'{key_kind}' AS key_kind",
            f"concat_ws('|', {string_casts}) AS key_text",
            "count AS row_count",
        )

    return reduce(
        DataFrame.union,
        (count_duplicates(key_kind, *spec) for key_kind, spec in key_specs.items()),
    )
