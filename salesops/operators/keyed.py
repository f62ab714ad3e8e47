"""Aggregation and deduplication operators that return one row per key.

Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesops.operators.skew import hide_partitioning


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str | Column
) -> DataFrame:
    """Group by `keys` and compute `agg_exprs`. Strings are parsed as SQL expressions."""
    agg_columns = (
        F.expr(expr) if isinstance(expr, str) else expr for expr in agg_exprs
    )
    return df.groupBy(*map(F.expr, keys)).agg(*agg_columns)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str | Column
) -> DataFrame:
    """Run `aggregate_by_key` and hide the partitioning so a later skewed join can be split."""
    return hide_partitioning(aggregate_by_key(df, keys, *agg_exprs))


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct values of the SQL expressions `keys`, for use in a skewed join."""
    return hide_partitioning(df.selectExpr(*keys).distinct())


def latest_by_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return each key's highest row by `order_by`. Nulls sort lowest; null keys group together."""
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    latest_expr = (
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS _winner"
    )
    return aggregate_by_key(df, keys, latest_expr).selectExpr(*keys, "_winner.*")


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` and add a `copies` count. Rows that share a key must be identical."""
    deduplicated_df = aggregate_by_key(
        df, [key], "first(struct(*)) AS _row", "count(*) AS copies"
    )
    return deduplicated_df.selectExpr("_row.*", "copies")
