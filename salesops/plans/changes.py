"""Process the change request feed. Polls overlap, so the feed can contain exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, from_json, inline, lit, when

from salesops.functions.dates import parse_date
from salesops.functions.text import to_json_sql
from salesops.operators.keyed import deduplicate_with_counts, aggregate_for_skew_join
from salesops.operators.sizes import prune_by_keys
from salesops.sources.tables import CHANGES

KIND_ACCOUNT_BY_POS = "ACCOUNT_BY_POS"
KIND_ACCOUNT_BY_ORDER = "ACCOUNT_BY_ORDER"

# For each kind of change, the SQL condition under which its target key is missing.
_MISSING_KEY_CONDITIONS = {
    "CLIENT": "crm_id IS NULL AND ccd_account_number IS NULL",
    "ACTIVITY": "external_id IS NULL",
    "MERGE": "external_id IS NULL",
    "BONUS_PERIOD": "crm_id IS NULL",
    "BONUS_LOG": "crm_id IS NULL",
    "DESTINATION": "store_nbr IS NULL OR pos_ord_nbr IS NULL",
    KIND_ACCOUNT_BY_POS: "store_nbr IS NULL OR pos_ord_nbr IS NULL",
    KIND_ACCOUNT_BY_ORDER: "store_nbr IS NULL OR cafe_ord_dw_id IS NULL",
}


def select_changes_by_kind(changes: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return deduplicated changes of one kind, with `change_seq` and the SQL `columns`."""
    selected_df = changes.where(f"kind = '{kind}'").selectExpr("change_seq", *columns)
    return deduplicate_with_counts(selected_df, "change_seq").drop("copies")


def serialize_payload(fields: Sequence[str]) -> Column:
    """Serialize a change as the JSON `payload` stored in the ledger for replay."""
    return expr(f"{to_json_sql(['change_seq', *fields])} AS payload")


def parse_ledger_payloads(ledger: DataFrame, kind: str) -> DataFrame:
    """Parse the ledger's pending changes of one kind back into the change feed schema."""
    entries = ledger.where(f"entity = '{kind}' AND payload IS NOT NULL")
    changes = entries.select(inline(array(from_json("payload", CHANGES.schema))))
    return changes.where("change_seq IS NOT NULL").withColumn("kind", lit(kind))


def with_recency_flags(
    changes: DataFrame,
    keys: list[str],
    rank_expr: str,
    previous_responses: DataFrame | None,
) -> DataFrame:
    """Flag whether each change is the latest for its `keys` (`is_latest`) or superseded.

    `is_overtaken` is true if `previous_responses` contains a success for the same keys with an
    equal or higher `rank_expr`.
    """
    ranks = changes.selectExpr(
        *keys, f"{rank_expr} AS asked", f"IF(false, {rank_expr}, NULL) AS done"
    )
    if previous_responses is not None:
        successful_responses = prune_by_keys(
            previous_responses.where("success"), changes, keys
        )
        ranks = ranks.unionByName(
            successful_responses.selectExpr(*keys, f"{rank_expr} AS done"), True
        )
    max_ranks = aggregate_for_skew_join(
        ranks, keys, "max(asked) AS asked", "max(done) AS done"
    )
    return changes.join(max_ranks, keys, "left").selectExpr(
        *changes.columns,
        f"{rank_expr} <=> asked AS is_latest",
        f"coalesce({rank_expr} <= done, false) AS is_overtaken",
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes, adding a `copies` count and a rejection `reason` (null if valid)."""
    is_key_missing = " OR ".join(
        f"kind = '{kind}' AND ({condition})"
        for kind, condition in _MISSING_KEY_CONDITIONS.items()
    )
    is_date_invalid = expr("kind = 'DESTINATION' AND order_date IS NULL") | (
        col("kind").isin(KIND_ACCOUNT_BY_POS, KIND_ACCOUNT_BY_ORDER)
        & parse_date("business_dt").isNull()
    )
    rejection_reason = (
        when(~col("kind").isin(*_MISSING_KEY_CONDITIONS), "unknown_kind")
        .when(expr(is_key_missing), "missing_key")
        .when(is_date_invalid, "bad_date")
    )
    return deduplicate_with_counts(changes, "change_seq").withColumn(
        "reason", rejection_reason
    )
