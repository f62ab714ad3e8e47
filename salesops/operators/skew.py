"""Skew handling that prevents hot keys from causing straggler tasks.

`detect_hot_keys` finds the keys that need special handling. Fact table joins salt them. Windows
and the nullable side of outer joins, which Spark cannot split, process them separately. All
other joins rely on adaptive query execution (AQE) to split skew, helped by `hide_partitioning`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, lit, pmod, sequence, when

from salesops.functions.text import is_in_sql
from salesops.operators.sizes import estimate_size_bytes, spark_broadcasts

# A hot key has at least this many rows and at least this fraction of an average task's rows.
HOT_KEY_ROWS = 5000
HOT_TASK_SHARE = 0.5
PROBE_SHARE = 0.01
# A table below this size fits easily in one task, regardless of skew.
PROBE_FROM_BYTES = 16 * 1024 * 1024
# Any key outside this many most frequent keys accounts for under 0.1% of the rows.
MOST_HOT_KEYS = 1000

_MORE_THAN_ANY_SHUFFLE = 1 << 24
# Salt buckets are hashed to tasks, so using several per task evens out collisions.
_PARTS_PER_TASK = 4
_MOST_FINDINGS = 256

_findings: dict[tuple, list[int]] = {}


def hide_partitioning(rows: DataFrame) -> DataFrame:
    """Return `rows` with their output partitioning hidden from the next join or aggregate.

    AQE splits a skewed join only if both sides come directly from the join's own shuffle and
    nothing downstream relies on that shuffle. A `coalesce` prevents both kinds of reuse, and with
    such a high partition count it neither merges partitions nor moves data.
    """
    return rows.coalesce(_MORE_THAN_ANY_SHUFFLE)


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], and_later: Sequence[Sequence[str]] = ()
) -> Column | None:
    """Return a non-null predicate for keys that would overload a task, or None if there are none.

    Key counts are estimated from a sample. They affect only how rows are processed, never the
    result. Hot keys are cached while the table is unchanged, and the same scan also fills the
    cache for the additional key sets in `and_later`.
    """
    size_bytes = estimate_size_bytes(rows)
    if size_bytes < PROBE_FROM_BYTES:
        return None
    table_fingerprint = (rows.semanticHash(), size_bytes, num_salt_buckets(rows))
    hash_expr = _key_hash_sql(rows, keys)
    hot_hashes = _findings.get((table_fingerprint, hash_expr))
    if hot_hashes is None:
        if len(_findings) > _MOST_FINDINGS:
            _findings.clear()
        hot_hashes_by_expr = _probe(
            rows,
            sorted(
                {
                    hash_expr,
                    *(_key_hash_sql(rows, other_keys) for other_keys in and_later),
                }
            ),
        )
        _findings.update(
            {
                (table_fingerprint, expr): hashes
                for expr, hashes in hot_hashes_by_expr.items()
            }
        )
        hot_hashes = hot_hashes_by_expr[hash_expr]
    return F.expr(is_in_sql(hash_expr, hot_hashes)) if hot_hashes else None


def _key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes `keys`, cast so that the hash is the same on both sides of a join."""
    cast_exprs = (
        f"CAST({key} AS {rows.schema[key].dataType.simpleString()})" for key in keys
    )
    return f"xxhash64({', '.join(cast_exprs)})"


def _probe(rows: DataFrame, digests: list[str]) -> dict[str, list[int]]:
    """Find the hot values of each expression in `digests` from a single sample.

    An extra constant key provides the sample's total row count.
    """
    sample_df = rows.sample(PROBE_SHARE, seed=0).selectExpr(
        f"posexplode(array({', '.join(digests)}, 0L)) AS (which, digest)"
    )
    key_counts = (
        sample_df.groupBy("which", "digest")
        .count()
        .where(f"count >= {HOT_KEY_ROWS * PROBE_SHARE}")
    )
    top_keys = key_counts.orderBy(desc("count")).head(len(digests) * MOST_HOT_KEYS + 1)
    num_tasks = num_salt_buckets(rows) / _PARTS_PER_TASK
    min_count = (
        top_keys[0]["count"] * max(HOT_TASK_SHARE / num_tasks, 1 / MOST_HOT_KEYS)
        if top_keys
        else 0
    )
    return {
        hash_expr: [
            row.digest
            for row in top_keys
            if row.which == i and row["count"] >= min_count
        ]
        for i, hash_expr in enumerate(digests)
    }


def num_salt_buckets(rows: DataFrame) -> int:
    """Return the number of salt buckets to spread a hot key across."""
    return _PARTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    probe: DataFrame | None = None,
    and_later: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Inner or left join `rows` to `lookup_df` (one row per key), salting hot keys.

    Rows with a hot key are salted by `row_id`, and the matching lookup row is replicated to each
    bucket. Hot keys are detected in `probe`, such as the source table of `rows`. Salting is
    skipped if `lookup_df` is small enough for Spark to broadcast.
    """
    probe = rows if probe is None else probe
    is_hot = (
        None if spark_broadcasts(lookup_df) else detect_hot_keys(probe, keys, and_later)
    )
    if is_hot is None:
        return rows.join(lookup_df, list(keys), how)
    num_buckets = when(is_hot, num_salt_buckets(rows)).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(row_id), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_one_to_many(
    unique_df: DataFrame,
    many_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Left or full join `unique_df` (one row per key) to `many_df`, isolating hot keys.

    `is_hot` is the result of `detect_hot_keys` on `many_df`. Its hot rows are not shuffled;
    instead, the matching `unique_df` rows (at most `MOST_HOT_KEYS`) are broadcast.
    """
    join_keys = list(keys)
    if is_hot is None:
        return unique_df.join(many_df, join_keys, how)
    hot_df = broadcast(unique_df.where(is_hot)).join(
        many_df.where(is_hot), join_keys, "right" if how == "full" else "inner"
    )
    return (
        unique_df.where(~is_hot)
        .join(many_df.where(~is_hot), join_keys, how)
        .unionByName(hot_df)
    )
