"""Suggest customers for placeholder sales based on the purchase history of known customers.

Each match key on a sale, from the loyalty card (most specific) to the cafe (least specific),
yields its most frequent member as a candidate. The highest-scoring candidate is suggested.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesops.functions.text import digest
from salesops.operators.keyed import aggregate_for_skew_join
from salesops.operators.skew import hide_partitioning
from salesops.plans.placeholders import placeholder_sales, with_hub_holders
from salesops.plans.sales import IS_PLACEHOLDER, get_catering_sales
from salesops.sources.readers import Dimensions
from salesops.sources.scratch import materialize_with_metrics
from salesops.sources.tables import MEMBER_ID

MATCH_KEYS = (
    ("pos_loyalty_card_nbr",),
    ("pos_on_acct_nbr", "cafe_dw_id"),
    ("cafe_dw_id",),
)
_STRING_MATCH_COLUMNS = ("pos_loyalty_card_nbr", "pos_on_acct_nbr")


def suggest_customers(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Return each placeholder sale's `suggested_member_dw_id` and `score`, null if unmatched.

    `hub_member_dw_id`, the only member with the sale's hub id, is included for comparison only.
    """
    candidates = fit_best_candidates(
        get_catering_sales(orders, dims).where(f"NOT {IS_PLACEHOLDER}")
    )
    match_keys = _build_match_keys(
        placeholder_sales(orders, dims), "cafe_ord_dw_id", "pos_cust_acct_id"
    )
    sale_candidates = match_keys.join(candidates, ["kind", "clue"], "left")
    best_matches = aggregate_for_skew_join(
        sale_candidates,
        ["cafe_ord_dw_id", "pos_cust_acct_id"],
        "max_by(nominee, struct(score, -kind)) AS suggested_member_dw_id",
        "max(score) AS score",
    )
    return with_hub_holders(best_matches, dims.members).selectExpr(
        "cafe_ord_dw_id",
        "suggested_member_dw_id",
        "score",
        "IF(holders = 1, holder_id, NULL) AS hub_member_dw_id",
    )


def fit_best_candidates(known_sales: DataFrame) -> DataFrame:
    """Return the most frequent member (`nominee`) and a `score` per match key (`kind`, `clue`).

    The score is the probability that the key's next sale belongs to that member under a Dirichlet
    process: member sales / (total sales + a). The concentration a is estimated per key type from
    how often two sales with the same key have the same customer, which is 1 / (1 + a). It is
    near 0 for loyalty cards and large for cafes.
    """
    match_keys = _build_match_keys(hide_partitioning(known_sales), MEMBER_ID)
    member_counts = match_keys.groupBy("kind", "clue", MEMBER_ID).agg(
        expr("CAST(count(*) AS DOUBLE) AS n")
    )
    key_stats = member_counts.groupBy("kind", "clue").agg(
        expr(f"min_by({MEMBER_ID}, struct(-n, {MEMBER_ID})) AS nominee"),
        expr("max(n) AS own"),
        expr("sum(n) AS sales"),
        expr("sum(n * (n - 1)) AS agreeing"),
    )
    metric_exprs = {
        f"a{kind}": f"""(sum(IF(kind = {kind}, sales - 1, 0)) + 2)
                        / (sum(IF(kind = {kind}, agreeing / sales, 0)) + 1) - 1"""
        for kind in range(len(MATCH_KEYS))
    }
    key_stats, concentrations = materialize_with_metrics(key_stats, **metric_exprs)
    # Round to keep scores deterministic, since floating-point sums vary slightly with task order.
    concentrations_sql = ", ".join(
        f"{concentrations[name] or 1:.4g}D" for name in metric_exprs
    )
    return key_stats.selectExpr(
        "kind",
        "clue",
        "nominee",
        f"own / (sales + array({concentrations_sql})[kind]) AS score",
    )


def _build_match_keys(sales: DataFrame, *columns: str) -> DataFrame:
    """Emit a row per sale and populated key type (`kind`), with the key's hash as `clue`."""
    blank_as_null = {
        name: expr(f"nullif({name}, '')") for name in _STRING_MATCH_COLUMNS
    }
    explode_expr = (
        f"posexplode(array({', '.join(map(digest, MATCH_KEYS))})) AS (kind, clue)"
    )
    return (
        sales.withColumns(blank_as_null)
        .selectExpr(*columns, explode_expr)
        .where("clue IS NOT NULL")
    )
