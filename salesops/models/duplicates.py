"""Suggest duplicate CRM customers using match rates learned from completed merges.

Customers that share a blocking key, such as a name or street, become candidate pairs. Each pair
is scored by the historical merge rate of pairs with the same match pattern.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_if, desc, explode, expr

from salesops.functions.text import digest
from salesops.operators.keyed import distinct_keys, aggregate_for_skew_join
from salesops.operators.ordering import number_rows
from salesops.sources.scratch import materialize

PAIR_KEY = ["cust_nbr_a", "cust_nbr_b"]

# Fields that duplicate records tend to share. Each blocking key type has its own bit flag.
_NAME_BLOCKING_KEYS = {1: ("first", "last"), 2: ("left(first, 1)", "last")}
_STREET_BLOCKING_KEYS = {4: ("street",), 8: ("first", "street"), 16: ("last", "street")}
# Same first name, with last names that differ by one inserted or deleted character.
_TYPO_KEY_FLAG = 32
# Partial names match when the other part changed or is missing. Only rare values score well.
_PARTIAL_NAME_BLOCKING_KEYS = {64: ("first",), 128: ("last",)}

# Block sizes are bucketed on a log2 scale.
_BLOCK_SIZE_LEVELS = 64
_PRIOR_PAIRS = 20


def suggest_duplicates(
    crm_clients: DataFrame,
    crm_addresses: DataFrame,
    merge_queue: DataFrame,
    max_pairs_per_customer: float = 0.5,
) -> DataFrame:
    """Return the top duplicate pairs, up to `max_pairs_per_customer` times the customer count.

    Each pair has a `score` between 0 and 1 and an `already_merged` flag.
    """
    customers = crm_clients.where("ccd_account_number IS NOT NULL").selectExpr(
        "id AS parent_id",
        "ccd_account_number AS customer",
        f"{_normalize_sql('first_name')} AS first",
        f"{_normalize_sql('last_name')} AS last",
    )
    # Rebalance: clients are concentrated in a few CRM files, and each expands to many blocking keys.
    customers = materialize(customers.hint("rebalance"))
    cust_nbr_columns = "old_catering_cust_nbr, new_catering_cust_nbr"
    merged_pairs = distinct_keys(
        merge_queue.where("status = 'LOADED'"),
        f"least({cust_nbr_columns}) AS cust_nbr_a",
        f"greatest({cust_nbr_columns}) AS cust_nbr_b",
        "true AS already_merged",
    )
    candidates = _generate_candidate_pairs(
        _find_shared_blocking_keys(customers, crm_addresses)
    )
    candidates = materialize(
        candidates.join(merged_pairs, PAIR_KEY, "left").fillna(False)
    )
    pattern_scores, pair_count = _fit_pattern_scores(candidates)
    scored_pairs = candidates.join(broadcast(pattern_scores), "pattern")
    scored_pairs = scored_pairs.select(*PAIR_KEY, "score", "already_merged")

    max_pairs = int(
        customers.select("customer").distinct().count() * max_pairs_per_customer
    )
    if pair_count <= max_pairs:
        return scored_pairs
    ranked_pairs = number_rows(
        scored_pairs, "rank", desc("score"), "already_merged", *PAIR_KEY
    )
    return ranked_pairs.where(f"rank <= {max_pairs}").drop("rank")


def _normalize_sql(column: str) -> str:
    return rf"nullif(lower(regexp_replace({column}, r'(?U)^\s+|\s+\z', '')), '')"


def _find_shared_blocking_keys(
    customers: DataFrame, crm_addresses: DataFrame
) -> DataFrame:
    """Return one row per customer and shared blocking key, with the block's size and anchors."""
    streets = crm_addresses.selectExpr(
        "parent_id", f"{_normalize_sql('name')} AS street"
    )
    blocking_keys = (
        _build_blocking_keys(
            customers, _NAME_BLOCKING_KEYS | _PARTIAL_NAME_BLOCKING_KEYS
        )
        .union(
            _build_blocking_keys(
                customers.join(streets, "parent_id"), _STREET_BLOCKING_KEYS
            )
        )
        .union(_build_typo_blocking_keys(customers))
    )
    blocking_keys = materialize(blocking_keys.distinct())
    anchors_expr = "array(min(customer), max(customer)) AS anchors"
    blocks = aggregate_for_skew_join(
        blocking_keys, ["kind", "clue"], "count(*) AS holders", anchors_expr
    )
    return blocking_keys.join(blocks.where("holders > 1"), ["kind", "clue"])


def _build_blocking_keys(
    df: DataFrame, key_specs: dict[int, tuple[str, ...]]
) -> DataFrame:
    """Emit a row per key type (`kind`) whose fields are all non-null, with their hash as `clue`."""
    stack_args = ", ".join(
        f"{kind}, {digest([str(kind), *fields])}" for kind, fields in key_specs.items()
    )
    stacked_df = df.selectExpr(
        "customer", f"stack({len(key_specs)}, {stack_args}) AS (kind, clue)"
    )
    return stacked_df.where("clue IS NOT NULL")


def _build_typo_blocking_keys(customers: DataFrame) -> DataFrame:
    """Key customers by full name and by any existing name one last-name deletion away from it."""
    deletions_expr = (
        "transform(sequence(1, length(last)), place -> overlay(last, '', place, 1))"
    )
    key_specs = {_TYPO_KEY_FLAG: ("first", "last")}
    exact_keys = _build_blocking_keys(customers, key_specs)
    deletion_keys = _build_blocking_keys(
        customers.withColumn("last", explode(expr(deletions_expr))), key_specs
    )
    matched_keys = deletion_keys.join(
        distinct_keys(exact_keys, "clue"), "clue", "left_semi"
    )
    return exact_keys.unionByName(matched_keys)


def _generate_candidate_pairs(blocking_keys: DataFrame) -> DataFrame:
    """Return candidate pairs with a `pattern` encoding shared key types and smallest block size.

    Each customer in a block is paired with its two anchors, the lowest and highest customer
    numbers. This connects the whole block while the pair count grows only linearly with its size.
    True duplicates within a large block are found through another key that forms a smaller block.
    """
    edges = blocking_keys.withColumn("partner", explode("anchors")).where(
        "customer <> partner"
    )
    pair_exprs = [
        "least(customer, partner) AS cust_nbr_a",
        "greatest(customer, partner) AS cust_nbr_b",
    ]
    size_level_expr = "CAST(log2(min(holders) - 1) AS INT)"
    return aggregate_for_skew_join(
        edges,
        pair_exprs,
        f"bit_or(kind) * {_BLOCK_SIZE_LEVELS} + {size_level_expr} AS pattern",
    )


def _fit_pattern_scores(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Return a `score` for each match pattern (at most 16,384) and the candidate pair count.

    Only some duplicates have been merged so far. Assuming every pair in the best pattern is a
    duplicate estimates that fraction, which scales each smoothed merge rate to a probability
    (Elkan and Noto, "Learning classifiers from only positive and unlabeled data", 2008).
    """
    pattern_counts = (
        candidates.groupBy("pattern")
        .agg(count("*"), count_if("already_merged"))
        .collect()
    )
    pair_count = sum(num_pairs for _, num_pairs, _ in pattern_counts)
    prior_rate = (sum(num_merged for _, _, num_merged in pattern_counts) + 1) / (
        pair_count + 2
    )
    merge_rates = [
        (num_merged + _PRIOR_PAIRS * prior_rate) / (num_pairs + _PRIOR_PAIRS)
        for _, num_pairs, num_merged in pattern_counts
    ]
    max_rate = max(merge_rates, default=1)
    scores = {
        "pattern": pa.array([pattern for pattern, _, _ in pattern_counts], pa.int32()),
        "score": pa.array([rate / max_rate for rate in merge_rates], pa.float64()),
    }
    return candidates.sparkSession.createDataFrame(pa.table(scores)), pair_count
