"""The definition of a catering sale, and the extracts built on it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from salesops.functions.dates import DateRange, changed_since, timestamp_ntz_lit
from salesops.functions.money import total
from salesops.operators.skew import salted_join
from salesops.plans import lookups
from salesops.sources.readers import Dimensions
from salesops.sources.tables import MEMBER_ID, ORDER_ID

IN_CATERING_SEGMENT = "bus_segment_dw_id = 3"

# Sales with no customer identified at the POS are assigned to the member with this number.
PLACEHOLDER_NBR = -1
IS_PLACEHOLDER = f"(cust_acct <=> {PLACEHOLDER_NBR})"

# The only source system whose orders have a usable ordering hub id.
HUB_SOURCE = "CATERING_3_0"

# Mapping from warehouse columns to the fields of the sale record sent to the CRM.
SALE_RECORD_COLUMNS = (
    "store_nbr",
    "tot_txn_usd_amt AS total_amt",
    "grs_usd_amt AS pretax_sales_amt",
    "net_loc_amt",
    "net_tot_usd_amt AS pos_net_amt",
    "tax_usd_amt AS tax_amt",
    "srvc_chg_usd_amt AS delivery_amt",
    "tip_usd_amt AS gratuity_amt",
    "tot_txn_loc_amt AS loc_total_amt",
    "grs_loc_amt AS loc_pretax_sales_amt",
    "net_tot_loc_amt AS loc_pos_net_amt",
    "tax_loc_amt AS loc_tax_amt",
    "srvc_chg_loc_amt AS loc_delivery_amt",
    "tip_loc_amt AS loc_gratuity_amt",
    "pick_dlvry",
    "pos_ord_comments AS other_info",
    "cust_acct",
    "pos_catering_cust_nbr AS pos_cust_acct",
    "pos_on_acct_nbr",
    "CAST(CAST(pos_orig_close_dttm AS DATE) AS STRING) AS transaction_dt",
    "pos_emp_server_id AS emp_nbr",
    "cafe_ord_dw_id AS transaction_num",
    "src_desc",
    "pos_ord_nbr AS pos_ord_num",
    "pos_loyalty_card_nbr AS loy_card_nbr",
    "src_sys_ord_nbr",
)
_BIGINT_FIELDS = (
    "store_nbr",
    "cust_acct",
    "pos_cust_acct",
    "emp_nbr",
    "transaction_num",
    "pos_ord_num",
)


def _field_ddl(field: str) -> str:
    if field.endswith("_amt"):
        return f"{field} DECIMAL(18,2)"
    return f"{field} BIGINT" if field in _BIGINT_FIELDS else f"{field} STRING"


SALE_RECORD_SCHEMA = ", ".join(
    _field_ddl(column.split()[-1]) for column in SALE_RECORD_COLUMNS
)


def get_catering_sales(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Return valid catering pickups and deliveries with a matching day, source, cafe and member.

    Keeps the order's columns and adds `business_day`, `destination_code`, `pick_dlvry`,
    `src_desc`, the cafe's `store_nbr`, region, market and country, and the member's own number
    as `cust_acct`. The code tables are joined first to filter out other orders before a shuffle.
    """
    destinations = (
        lookups.destinations(dims.lookup).where("is_catering").drop("is_catering")
    )
    valid_statuses = lookups.statuses(dims.lookup).where("is_valid")
    cafes = dims.cafes.selectExpr(
        "cafe_dw_id",
        "cafe_nbr AS store_nbr",
        "region_name",
        "market_name",
        "country_dw_id",
    )
    members = dims.members.selectExpr(
        "catering_member_dw_id", "catering_cust_nbr AS cust_acct"
    )
    sales = (
        orders.where(IN_CATERING_SEGMENT)
        .join(destinations, "ord_dest_dw_id")
        .join(valid_statuses, "std_ord_status_dw_id", "left_semi")
        .join(lookups.days(dims.lookup), lookups.day_join_keys(orders))
        .join(lookups.source_systems(dims.lookup), "ord_src_sys_dw_id")
    )
    sales = salted_join(
        sales, cafes, ["cafe_dw_id"], ORDER_ID, "inner", orders, [[MEMBER_ID]]
    )
    return salted_join(sales, members, [MEMBER_ID], ORDER_ID, probe=orders)


def build_sale_records(sales: DataFrame) -> DataFrame:
    """Build the 26-field CRM record for each sale. `transaction_dt` is the close date."""
    return sales.selectExpr(*SALE_RECORD_COLUMNS)


def get_changed_sales(
    orders: DataFrame,
    dims: Dimensions,
    last_run: datetime | None,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Return catering sales changed since the last run, optionally filtered by business day."""
    changed_orders = orders.where(changed_since("update_dttm", last_run))
    return get_catering_sales(
        lookups.filter_business_days(changed_orders, dims.lookup, date_range), dims
    )


def get_sales_by_ids(
    orders: DataFrame, dims: Dimensions, order_ids: DataFrame
) -> DataFrame:
    """Return catering sales whose `cafe_ord_dw_id` is in `order_ids`, ignoring duplicate ids."""
    distinct_ids = order_ids.select("cafe_ord_dw_id").distinct()
    return get_catering_sales(
        orders.join(distinct_ids, "cafe_ord_dw_id", "left_semi"), dims
    )


def count_loaded_sales(
    orders: DataFrame,
    dims: Dimensions,
    since: datetime,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Count catering sales first loaded at or after `since`. No lookback overlap is applied."""
    loaded_orders = orders.where(col("insert_dttm") >= timestamp_ntz_lit(since))
    sales = get_catering_sales(
        lookups.filter_business_days(loaded_orders, dims.lookup, date_range), dims
    )
    return sales.selectExpr("count(*) AS sale_count")


def get_excluded_orders(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Return catering segment orders that do not qualify as sales, with all exclusion `reasons`."""
    dimensions = {
        "day": lookups.days(dims.lookup).select("day_dw_id"),
        "cafe": dims.cafes.select("cafe_dw_id"),
        "member": dims.members.select("catering_member_dw_id"),
        "source": lookups.source_systems(dims.lookup).select("ord_src_sys_dw_id"),
        "destination": lookups.destinations(dims.lookup).select(
            "ord_dest_dw_id", "is_catering"
        ),
        "status": lookups.statuses(dims.lookup),
    }
    joined = orders.where(IN_CATERING_SEGMENT)
    for name, dim_df in dimensions.items():
        flagged_dim = dim_df.selectExpr("*", f"true AS has_{name}")
        join_keys = dim_df.columns[:1]
        if name in ("cafe", "member"):
            joined = salted_join(
                joined, flagged_dim, join_keys, ORDER_ID, "left", orders, [[MEMBER_ID]]
            )
        else:
            joined = joined.join(flagged_dim, join_keys, "left")
    exclusion_rules = {f"unknown_{name}": f"has_{name} IS NULL" for name in dimensions}
    exclusion_rules |= {
        "other_destination": "NOT is_catering",
        "not_valid": "NOT is_valid",
    }
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in exclusion_rules.items()
    )
    return joined.where(" OR ".join(exclusion_rules.values())).selectExpr(
        "cafe_ord_dw_id",
        f"array_compact(array({reason_exprs})) AS reasons",
        "tot_txn_usd_amt AS total_amt",
    )


def build_monthly_rollup(sales: DataFrame) -> DataFrame:
    """Compute monthly totals at the cafe, market, region and chain levels.

    Sales are pre-aggregated by cafe, so the grouping sets expand those totals rather than every sale.
    """
    hierarchy = ["region_name", "market_name", "cafe_dw_id"]
    cafe_totals = sales.groupBy(
        trunc("business_day", "month").alias("sale_month"), *hierarchy
    ).agg(
        expr("count(*) AS sale_count"),
        expr(
            f"count_if(destination_code = '{lookups.DELIVERY_CODE}') AS delivery_count"
        ),
        expr(f"count_if({IS_PLACEHOLDER}) AS placeholder_count"),
        total("tot_txn_usd_amt").alias("total_amt"),
    )
    grouping_sets = [
        ["sale_month", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    rollup_level = expr("""
        CASE WHEN grouping(region_name) = 1 THEN 'chain'
             WHEN grouping(market_name) = 1 THEN 'region'
             WHEN grouping(cafe_dw_id) = 1 THEN 'market'
             ELSE 'cafe' END AS rollup_level""")
    count_columns = ["sale_count", "delivery_count", "placeholder_count"]
    rolled_up = cafe_totals.groupingSets(grouping_sets, "sale_month", *hierarchy).agg(
        rollup_level,
        *(F.sum(c).alias(c) for c in count_columns),
        total("total_amt").alias("total_amt"),
    )
    return rolled_up.select(
        "sale_month", "rollup_level", *hierarchy, *count_columns, "total_amt"
    )
