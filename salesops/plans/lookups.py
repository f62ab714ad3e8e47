"""Calendar and code dimensions stored in the shared lookup table, and lookups by natural key."""

from pyspark.sql import DataFrame

from salesops.functions.dates import DateRange
from salesops.functions.text import is_in_sql
from salesops.operators.keyed import aggregate_for_skew_join
from salesops.operators.sizes import broadcast_if_small, prune_by_keys

PICKUP_CODE = "8"
DELIVERY_CODE = "64"


def _select_dimension(lookup: DataFrame, dim_name: str, *columns: str) -> DataFrame:
    """Select one dimension, broadcast if small, as a shuffle on its few keys would be badly skewed."""
    return (
        broadcast_if_small(lookup)
        .where(f"dim_name = '{dim_name}'")
        .selectExpr(*columns)
    )


def days(lookup: DataFrame) -> DataFrame:
    return _select_dimension(
        lookup, "day", "dw_id AS day_dw_id", "day_date AS business_day"
    )


def filter_business_days(
    facts: DataFrame, lookup: DataFrame, date_range: DateRange | None
) -> DataFrame:
    """Filter orders or lines to the business days in `date_range`. None disables the filter.

    The collected day ids, bounded by the calendar's size, are pushed down to enable file skipping.
    """
    if date_range is None:
        return facts
    day_id_rows = (
        lookup.where("dim_name = 'day'")
        .where(date_range.holds("day_date"))
        .select("dw_id")
        .collect()
    )
    facts = facts.where(is_in_sql("day_dw_id", sorted(row[0] for row in day_id_rows)))
    return (
        facts.where(date_range.holds("business_day"))
        if "business_day" in facts.columns
        else facts
    )


def day_join_keys(facts: DataFrame) -> list[str]:
    """Return the keys for joining `facts` to `days`.

    If facts are partitioned by business day, joining on it too lets a day filter prune partitions.
    """
    return [
        column for column in ("day_dw_id", "business_day") if column in facts.columns
    ]


def destinations(lookup: DataFrame) -> DataFrame:
    return _select_dimension(
        lookup,
        "ord_dest",
        "dw_id AS ord_dest_dw_id",
        "code AS destination_code",
        "label AS pick_dlvry",
        f"coalesce(code IN ('{PICKUP_CODE}', '{DELIVERY_CODE}'), false) AS is_catering",
    )


def statuses(lookup: DataFrame) -> DataFrame:
    columns = "dw_id AS std_ord_status_dw_id", "label <=> 'Valid' AS is_valid"
    return _select_dimension(lookup, "ord_status", *columns)


def source_systems(lookup: DataFrame) -> DataFrame:
    return _select_dimension(
        lookup, "ord_src_sys", "dw_id AS ord_src_sys_dw_id", "label AS src_desc"
    )


def countries(lookup: DataFrame) -> DataFrame:
    return _select_dimension(
        lookup, "country", "dw_id AS country_dw_id", "label AS country_name"
    )


def discount_items(lookup: DataFrame) -> DataFrame:
    discounts = lookup.where("label = 'DISCOUNT'")
    return _select_dimension(
        discounts, "line_item", "dw_id AS std_line_dw_id", "code AS discount_code"
    )


def tracked_discount_codes(lookup: DataFrame) -> DataFrame:
    """Return the discount codes tracked by the CRM. May contain duplicates."""
    return _select_dimension(lookup, "tracked_discount", "code AS discount_code")


def activity_types(lookup: DataFrame) -> DataFrame:
    """Return the call types that create a CRM task or event, with their `object_type`."""
    activities = lookup.where("label IN ('TASK', 'EVENT')")
    return _select_dimension(
        activities, "call_type", "code AS call_type", "label AS object_type"
    ).distinct()


def field_map(lookup: DataFrame, dim_name: str) -> DataFrame:
    """Return the mapping from an export's fields to their source columns."""
    fields = lookup.where(f"dim_name = '{dim_name}'")
    return fields.selectExpr("dw_id", "code AS field", "label AS column")


def aggregate_members_by(
    members: DataFrame, key: str, required_keys: DataFrame | None = None
) -> DataFrame:
    """Return the member count (`holders`) and the maximum member id and customer number per `key`.

    Customer numbers and hub ids are not unique, so callers decide how to handle multiple matches.
    Values missing from the `key` column of `required_keys` may be pruned.
    """
    if required_keys is not None:
        members = prune_by_keys(members, required_keys, [key])
    return aggregate_for_skew_join(
        members.where(f"{key} IS NOT NULL"),
        [key],
        "count(*) AS holders",
        "max(catering_member_dw_id) AS holder_id",
        "max(catering_cust_nbr) AS holder_nbr",
    )
