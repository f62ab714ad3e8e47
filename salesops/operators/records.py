"""Insert, update and upsert for CRM-style tables with an `id`, `object_type` and external key.

Each operator returns only the records it writes, with all target columns plus `action`. Changes
must have one row per key. Their columns overwrite the target's, even with nulls; all other
columns are preserved.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from salesops.functions.dates import timestamp_ntz_lit
from salesops.operators.sieve import prefilter_by_keys
from salesops.operators.sizes import prune_by_keys
from salesops.operators.skew import detect_hot_keys, join_one_to_many


def new_id(key_columns: Sequence[str]) -> Column:
    """Build a record id from an object type prefix and a 128-bit hash of `key_columns`.

    The id is deterministic, so task retries and reruns do not create duplicate records.
    """
    hash_expr = f"sha2(to_json(struct({', '.join(key_columns)})), 256)"
    return expr(f"concat(left(object_type, 3), '-', left({hash_expr}, 32))")


def update(target: DataFrame, changes: DataFrame, now: datetime) -> DataFrame:
    """Return the `target` records that match a change on `id`, with that change applied."""
    preserved_columns = [
        column for column in target.columns if column not in changes.columns
    ]
    updated_df = target.selectExpr("id", *preserved_columns).join(changes, "id")
    return _to_target_schema(target, updated_df, now, "'updated'")


def insert(target: DataFrame, changes: DataFrame, now: datetime) -> DataFrame:
    """Create a record for each change, which must supply an `id` (e.g. from `new_id` or the CRM).

    A record already created by a previous run is overwritten rather than duplicated.
    """
    preserved_columns = [
        column for column in target.columns if column not in changes.columns
    ]
    existing_df = prune_by_keys(
        target.selectExpr("id", *preserved_columns), changes, ["id"]
    )
    return _to_target_schema(
        target, changes.join(existing_df, "id", "left"), now, "'created'"
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    now: datetime,
    keep_if_null: Sequence[str] = (),
) -> DataFrame:
    """Update all records matching a change on `object_type` and `key`, or insert if none match.

    A null in a `keep_if_null` column preserves the existing value. An inserted record uses the
    change's `returned_id` as its id, if present.
    """
    join_keys = ["object_type", key]
    preserved_columns = [
        column for column in target.columns if column not in changes.columns
    ]
    fallback_exprs = (f"{column} AS _old_{column}" for column in keep_if_null)
    existing_df = target.where(f"{key} IS NOT NULL").selectExpr(
        *join_keys, *preserved_columns, *fallback_exprs
    )
    existing_df = prefilter_by_keys(existing_df, changes.select(key)).candidates
    column_exprs = {
        column: coalesce(column, f"_old_{column}") for column in keep_if_null
    }
    returned_id_columns = ["returned_id"] if "returned_id" in changes.columns else []
    column_exprs |= {
        "id": coalesce("id", *returned_id_columns, new_id(join_keys)),
        "_is_new": expr("id IS NULL"),
    }
    joined_df = join_one_to_many(
        changes, existing_df, join_keys, "left", detect_hot_keys(existing_df, join_keys)
    )
    upserted_df = joined_df.withColumns(column_exprs)
    return _to_target_schema(
        target, upserted_df, now, "IF(_is_new, 'inserted', 'updated')"
    )


def apply_upserts(target: DataFrame, upserts: DataFrame) -> DataFrame:
    """Merge `upserts` into `target`, returning all records with `action` and `old_id` (null if new)."""
    unchanged_df = target.join(upserts, "id", "left_anti").withColumn(
        "action", lit("kept")
    )
    old_id_expr = "CASE WHEN action IN ('kept', 'updated') THEN id END AS old_id"
    return unchanged_df.unionByName(upserts).selectExpr("*", old_id_expr)


def _to_target_schema(
    target: DataFrame, df: DataFrame, now: datetime, action_expr: str
) -> DataFrame:
    """Set `last_modified_date` and `action`, and match the target schema, padding with nulls."""
    timestamped_df = df.withColumns(
        {"last_modified_date": timestamp_ntz_lit(now), "action": expr(action_expr)}
    )
    return timestamped_df.to(
        StructType([*target.schema, StructField("action", StringType())])
    )
