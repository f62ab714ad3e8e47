"""Join optimizations based on estimated table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

_MEBIBYTE = 1024 * 1024
LARGE_FROM_BYTES = 64 * _MEBIBYTE
BROADCAST_AT_MOST_BYTES = 32 * _MEBIBYTE
NARROW_FROM_RATIO = 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate, based on file sizes. Runs no job and ignores filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spark_broadcasts(df: DataFrame) -> bool:
    """Return whether `df` is within the session's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def should_prefilter(df: DataFrame) -> bool:
    """Return whether `df` is large enough to benefit from `sieve.prefilter_by_keys` before a join."""
    return estimate_size_bytes(df) >= LARGE_FROM_BYTES or not spark_broadcasts(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise let Spark pick the join strategy."""
    return broadcast(df) if estimate_size_bytes(df) <= BROADCAST_AT_MOST_BYTES else df


def prune_by_keys(
    large_df: DataFrame, key_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most `large_df` rows whose `keys` are not in `key_df` if cheap; otherwise keep them all.

    An aggregate or the nullable side of an outer join is shuffled in full, even to look up a few
    keys. When `key_df` is small, as in a micro-batch, its key hashes are broadcast to filter the
    scan first. The keys must have the same types on both sides.
    """
    large_df_bytes = estimate_size_bytes(large_df)
    if large_df_bytes < LARGE_FROM_BYTES:
        return large_df
    key_df_bytes = estimate_size_bytes(key_df)
    if (
        key_df_bytes > BROADCAST_AT_MOST_BYTES
        or key_df_bytes * NARROW_FROM_RATIO > large_df_bytes
    ):
        return large_df
    key_hashes = key_df.select(xxhash64(*keys).alias("_wanted")).distinct()
    return large_df.join(
        broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
    )
