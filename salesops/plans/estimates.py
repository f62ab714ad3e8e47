"""Single-pass approximate metrics using fixed-size sketches, which avoid large shuffles."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    hll_sketch_agg,
    percentile_approx,
    trunc,
)

from salesops.functions.dates import seconds_between
from salesops.operators.keyed import aggregate_by_key
from salesops.plans import lookups
from salesops.plans.sales import IS_PLACEHOLDER
from salesops.sources.scratch import materialize
from salesops.sources.tables import MEMBER_ID

# 2^14 registers give a standard error of 0.8% in distinct counts.
_DISTINCT_SKETCH_BITS = 14
# Quantiles have a relative rank error of at most 1/5,000.
_QUANTILE_ACCURACY = 5000
# Frequent item counts have an error below 0.03% of the total row count.
_TRACKED_ITEMS = 10_000
# Pre-merge sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_active_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct non-placeholder customers by region and month, by region, and chain-wide.

    The higher rollup levels merge the monthly sketches, so sales are scanned only once.
    """
    sale_month = trunc("business_day", "month").alias("sale_month")
    monthly_sketches = (
        sales.where(f"NOT {IS_PLACEHOLDER}")
        .groupBy("region_name", sale_month)
        .agg(
            expr("count(*) AS sales"),
            hll_sketch_agg(MEMBER_ID, _DISTINCT_SKETCH_BITS).alias("customers"),
        )
    )
    rollup_level = expr("""
        CASE WHEN grouping(region_name) = 1 THEN 'chain'
             WHEN grouping(sale_month) = 1 THEN 'region'
             ELSE 'region_month' END AS rollup_level""")
    rollup_df = monthly_sketches.rollup("region_name", "sale_month").agg(
        rollup_level,
        expr("sum(sales) AS sale_count"),
        expr("hll_sketch_estimate(hll_union_agg(customers)) AS customer_estimate"),
    )
    return rollup_df.select(
        "rollup_level", "region_name", "sale_month", "sale_count", "customer_estimate"
    )


def estimate_load_lag_quantiles(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in seconds from order close to load, per source system."""
    quantiles = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}
    lag_seconds = seconds_between("pos_orig_close_dttm", "insert_dttm").cast("double")
    stats_by_source = (
        orders.where("pos_orig_close_dttm IS NOT NULL")
        .join(lookups.source_systems(lookup), "ord_src_sys_dw_id", "left")
        .withColumn("lag", lag_seconds)
        .groupBy("src_desc")
        .agg(
            expr("count(*) AS order_count"),
            expr("count_if(lag > 3600) AS over_one_hour"),
            percentile_approx(
                "lag", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("lags"),
        )
    )
    quantile_exprs = (f"lags[{i}] AS {name}" for i, name in enumerate(quantiles))
    return stats_by_source.selectExpr(
        "src_desc", "order_count", "over_one_hour", *quantile_exprs
    )


def find_heavy_hitter_members(
    order_lines: DataFrame, members: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return members whose estimated share of order lines is at least `min_share`."""
    partial_sketches = aggregate_by_key(
        order_lines.where(f"{MEMBER_ID} IS NOT NULL").select(MEMBER_ID),
        [f"spark_partition_id() % {_MERGE_GROUPS}"],
        f"approx_top_k_accumulate({MEMBER_ID}, {_TRACKED_ITEMS}) AS sketch",
        "count(*) AS lines",
    )
    combine_expr = f"approx_top_k_combine(sketch, {_TRACKED_ITEMS})"
    # Group by a constant: without a grouping key, an empty task would combine zero sketches and fail.
    top_k_df = aggregate_by_key(
        partial_sketches,
        ["true"],
        f"approx_top_k_estimate({combine_expr}, {2 * ceil(1 / min_share)}) AS top",
        "sum(lines) AS total_lines",
    )
    heavy_hitters = top_k_df.selectExpr(
        f"inline(top) AS ({MEMBER_ID}, line_estimate)", "total_lines"
    )
    heavy_hitters = heavy_hitters.where(f"line_estimate >= {min_share} * total_lines")
    # The sketch returns at most a few hundred members, which bounds the size of both broadcasts.
    heavy_hitters = materialize(heavy_hitters)
    matched_members = members.join(broadcast(heavy_hitters), MEMBER_ID, "left_semi")
    return heavy_hitters.join(broadcast(matched_members), MEMBER_ID, "left").select(
        MEMBER_ID, "catering_cust_nbr", "line_estimate", "total_lines"
    )
