"""Shuffle sparse matrix entries in packed form, with many entries per Spark row.

An entry is an id and a 64-bit value. A corpus has roughly one entry per word, so using one row per
entry would cost several times the size of the data. Instead, each task hash-partitions its entries
into buckets and emits one packed row per bucket. The bucket count scales with the data so that
bucket size stays bounded.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesops.llm.arrays import Ragged, mix64, run_start_mask
from salesops.llm.frequent import most_frequent
from salesops.llm.tasks import Batches, map_batches, map_groups, num_shuffle_partitions
from salesops.operators.keyed import aggregate_by_key

PACKETS = "bucket long, id_steps binary, entry_values binary"
BUCKET_ENTRIES = 512 * 1024

PROBE_SHARE = 0.01
HOT_IN_PROBE = 20
MOST_HOT_VALUES = 1_000_000

Entries = tuple[np.ndarray, np.ndarray]
"""Parallel arrays of entry ids and values."""


def bucket_count(spark: SparkSession, entries: int) -> int:
    """Return a multiple of the shuffle partition count that keeps each bucket small."""
    num_partitions = num_shuffle_partitions(spark)
    return num_partitions * (entries // (num_partitions * BUCKET_ENTRIES) + 1)


def pack_entries(
    ids: np.ndarray, values: np.ndarray, keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition entries by `keys` and pack each bucket into a row with the `PACKETS` schema."""
    bucket_ids = (mix64(keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, ids = bucket_ids[order], ids[order]
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(bucket_starts, len(ids))
    # Delta-encode the ids: adjacent ids are close, so the deltas compress well in the shuffle.
    id_deltas = np.diff(ids, prepend=0)
    id_deltas[bucket_starts] = ids[bucket_starts]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int64),
            "id_steps": Ragged(id_deltas, offsets).to_bytes(),
            "entry_values": Ragged(values[order], offsets).to_bytes(),
        }
    )


def map_buckets(
    packed_df: DataFrame,
    func: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle by bucket and apply `func` to the ids and values of one or more complete buckets."""

    def unpack_and_apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        id_deltas = Ragged.of_bytes(batch["id_steps"], np.int64)
        prefix_sums = np.concatenate([[0], np.cumsum(id_deltas.values)])
        ids = prefix_sums[1:] - np.repeat(
            prefix_sums[id_deltas.offsets[:-1]], id_deltas.sizes
        )
        return func(ids, Ragged.of_bytes(batch["entry_values"], np.uint64).values)

    return map_groups(
        packed_df,
        ["bucket"],
        unpack_and_apply,
        schema,
        limit=8 * BUCKET_ENTRIES,
        in_turn=True,
    )


class SkewedValues:
    """Hot values, detected by sampling, that have too many entries to fit in one bucket.

    Their entries are partitioned by id instead. The set of hot values affects only partitioning,
    never results. For each value, `holders` is its count in the sample and `first_ids` is the id of
    one of its sampled entries.
    """

    def __init__(
        self, df: DataFrame, extract_entries: Callable[[Batches], Iterator[Entries]]
    ):
        def count_values(batches: Batches) -> Batches:
            for ids, values in extract_entries(batches):
                values, first_indices, counts = np.unique(
                    values, return_index=True, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "value": values.view(np.int64),
                        "id": ids[first_indices],
                        "n": counts,
                    }
                )

        sample_df = df.sample(PROBE_SHARE, seed=0)
        partial_counts_df = map_batches(
            sample_df, count_values, "value long, id long, n long"
        )
        totals_df = aggregate_by_key(
            partial_counts_df, ["value"], "sum(n) AS holders", "min(id) AS first_id"
        )
        hot_df = totals_df.where(f"holders >= {HOT_IN_PROBE}")
        table = most_frequent(hot_df, "holders", MOST_HOT_VALUES).sort_by("value")
        self.holders = table["holders"].to_numpy()
        self.first_ids = table["first_id"].to_numpy()
        self._values = np.append(table["value"].to_numpy(), -1).view(np.uint64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hot `values` and their lookup indices. Values must be below 2**63."""
        indices = np.searchsorted(self._values, values)
        is_hot = self._values[indices] == values
        return is_hot, indices[is_hot]
