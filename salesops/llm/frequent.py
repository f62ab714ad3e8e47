"""Collect the most frequent rows from a DataFrame of counts."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from salesops.operators.keyed import aggregate_by_key
from salesops.sources.scratch import discard, materialize_with_metrics


def most_frequent(counts_df: DataFrame, count_col: str, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` rows with the highest positive `count_col`, in whole histogram bins.

    Each log-scale bin spans counts within about 2% of each other. A sort with a limit would gather
    `max_rows` rows from every task, whereas this collects a small histogram and then filters.
    """
    materialized_df, metrics = materialize_with_metrics(
        counts_df.where(f"{count_col} > 0"), total="count(*)"
    )
    top_df = materialized_df
    if metrics["total"] > max_rows:
        bin_expr = f"int(32 * log2({count_col}))"
        histogram = sorted(
            aggregate_by_key(materialized_df, [bin_expr], "count(*)").collect(),
            reverse=True,
        )
        running_totals = accumulate(size for _, size in histogram)
        cutoff_bin = next(
            row[0] for row, total in zip(histogram, running_totals) if total > max_rows
        )
        top_df = materialized_df.where(f"{bin_expr} > {cutoff_bin}")
    table = top_df.toArrow().combine_chunks()
    discard(materialized_df)
    return table
