"""Filter warehouse cafes by live or dead status and build their CRM records."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesops.functions.dates import changed_in_last_days
from salesops.operators.skew import hide_partitioning
from salesops.plans import lookups
from salesops.plans.staff import build_coordinator_rosters

# The match is case-sensitive, and a cafe with a null status is neither live nor dead.
_IS_DEAD = "contains(cafe_status, 'Dead')"

# Columns of the cafe record sent to the CRM.
CAFE_RECORD_COLUMNS = (
    "cafe_dw_id",
    "cafe_nbr",
    "cafe_name",
    "cafe_email",
    "CAST(opened_date AS STRING) AS opened_date",
    "CAST(closed_date AS STRING) AS closed_date",
    "cafe_status",
    "corporate_flag AS company",
    "franchise",
    "address",
    "city",
    "state_code",
    "postal_code",
    "country_name",
    "phone_nbr",
    "region_name",
    "market_name",
    "district_mgrname",
    "cafe_manager",
    "catering_coordinators",
    "price_tier_code",
    "district_mgremail",
)


def filter_live_cafes(cafes: DataFrame) -> DataFrame:
    """Return cafes with a positive `cafe_nbr` that are not marked dead, including closed ones."""
    return cafes.where(f"cafe_nbr > 0 AND NOT {_IS_DEAD}")


def filter_recently_dead_cafes(cafes: DataFrame, today: date) -> DataFrame:
    """Return dead cafes with a positive `cafe_nbr` that were updated in the last week."""
    dead_cafes = cafes.where(f"cafe_nbr > 0 AND {_IS_DEAD}")
    return dead_cafes.where(changed_in_last_days("update_dttm", today))


def build_cafe_records(
    cafes: DataFrame, lookup: DataFrame, staff_spans: DataFrame, now: datetime
) -> DataFrame:
    """Build the 22-field CRM record for each cafe."""
    return with_cafe_details(cafes, lookup, staff_spans, now).selectExpr(
        *CAFE_RECORD_COLUMNS
    )


def with_cafe_details(
    cafes: DataFrame, lookup: DataFrame, staff_spans: DataFrame, now: datetime
) -> DataFrame:
    """Add each cafe's country and its coordinators as of `now`, if any."""
    cafes_with_country = cafes.join(lookups.countries(lookup), "country_dw_id", "left")
    return with_coordinators(
        cafes_with_country, "CAST(cafe_nbr AS STRING)", staff_spans, now
    )


def with_coordinators(
    cafes: DataFrame, cafe_nbr_expr: str, staff_spans: DataFrame, now: datetime
) -> DataFrame:
    """Add `catering_coordinators`, using the SQL expression `cafe_nbr_expr` as the join key.

    Join keys are compared as strings, so department '001234' does not match cafe 1234.
    """
    cafe_keys = cafes.selectExpr(f"{cafe_nbr_expr} AS dept_cafe")
    rosters = hide_partitioning(build_coordinator_rosters(staff_spans, now, cafe_keys))
    return cafes.join(rosters, expr(f"dept_cafe = {cafe_nbr_expr}"), "left").drop(
        "dept_cafe"
    )
