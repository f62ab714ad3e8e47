"""Near-duplicate embedding detection using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) by distance in nearly the same order (Amato
and Savino, "Approximate similarity search in metric spaces using inverted files", 2008). Each
vector's signature is the ordered list of its nearest pivots, and the vector is added to the
inverted lists of the first few. Two vectors in the same list are a candidate pair if their
signatures share enough pivots. Candidates are verified by exact cosine similarity, so false
negatives are possible but false positives are not.

Pivots are selected from a bounded sample. Every vector is indexed.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from salesops.llm.arrays import Ragged, matrix_to_ragged, chunk_slices, concat_ranges
from salesops.llm.overlaps import OverlapCounter
from salesops.llm.tasks import Batches, map_batches
from salesops.llm.tiles import PairPredicate, link_similar_items
from salesops.operators.keyed import aggregate_by_key
from salesops.sources.scratch import materialize, stored_alone

_MAX_CHUNK_ELEMENTS = 1024 * 1024


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. The defaults suit cosine thresholds of about 0.9 and above.

    `described` is the number of pivots in a vector's signature. The vector is added to the inverted
    lists of the first `posted` pivots; increase this for lower thresholds. Candidate pairs must
    share at least `least_shared` signature pivots. The number of pivots grows with the square root
    of the largest label's size, up to `most_pivots`, which also caps the pivot sample size.
    """

    described: int = 24
    posted: int = 8
    least_shared: int = 5
    most_pivots: int = 16384


@stored_alone
def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link `embedding`s with the same `label` and a cosine similarity of at least `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the minimum id in the vector's connected component)
    and `kept`, which is true for the vector with that id. Similarity is computed in double precision.

    A vector has no links if its label is null, if it is null, empty or all zeros, or if it contains
    a null or non-finite value. Vectors of different lengths are never linked, and identical ones
    always are. Rows are deduplicated by id, keeping the first by label and vector. Rows with a null
    id are dropped.
    """
    is_valid = (
        "label IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    )
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    df = vectors.where("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        "string(label) AS label",
        f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>) AS vector",
    )
    df = aggregate_by_key(
        df, ["vec_id"], f"min(IF({is_valid}, struct(label, vector), NULL)) AS point"
    )
    df = materialize(df.withColumn("digest", expr("unhex(sha2(to_json(point), 256))")))
    valid_df = df.where("point IS NOT NULL")
    agg_exprs = "min(vec_id) AS id", "count(*) AS copies", "first(point) AS point"
    distinct_df = aggregate_by_key(valid_df, ["digest"], *agg_exprs).select(
        "digest", "id", "copies", "point.*"
    )
    distinct_df = materialize(distinct_df)

    pivots = _select_pivots(distinct_df, threshold, index)
    posting_keys = f"transform(slice(pivots, 1, {index.posted}), p -> xxhash64(label, size(vector), p))"
    items_df = _with_nearest_pivots(distinct_df, pivots, index.described)
    items_df = items_df.selectExpr(
        "*", f"{posting_keys} AS groups", "8L * size(vector) AS load"
    )
    predicate_factory = partial(
        _build_pair_predicate,
        threshold=threshold,
        least_shared=min(index.least_shared, len(pivots)),
    )
    linked_df = link_similar_items(
        materialize(items_df), predicate_factory, count_links=True
    )
    components_df = valid_df.join(
        distinct_df.join(linked_df, "id", "left"), "digest"
    ).selectExpr(
        "vec_id",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(component, id) AS component",
    )
    return df.join(components_df, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component, vec_id) = vec_id AS kept",
    )


def _to_matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or padded to one width and scaled so squares cannot overflow."""
    vectors = Ragged.of_lists(column)
    matrix = np.zeros((len(column), max(vectors.sizes.max(), width or 0)))
    matrix[vectors.rows(), concat_ranges(vectors.sizes * 0, vectors.sizes)] = (
        vectors.values
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)[:, :width]


def _select_pivots(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample unit-length pivots that are separated by more than twice the threshold angle.

    Otherwise a dense cluster would supply many pivots, which its members would rank arbitrarily.
    """
    label_counts_df = aggregate_by_key(distinct_df, ["label"], "count(*) AS size")
    max_label_count, total_count = label_counts_df.agg(
        F.max("size"), F.sum("size")
    ).first()
    if not total_count:
        return np.ones((1, 1))
    sample_size = min(
        math.ceil(2 * index.posted * math.sqrt(max_label_count)), index.most_pivots
    )
    # Pre-filter so the final top-k task does not receive `sample_size` rows from every partition.
    sample_key = xxhash64("id") / 2.0**64 + 0.5
    sampled_rows = (
        distinct_df.where(sample_key <= 2 * sample_size / total_count)
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    sampled_rows = sampled_rows.select("id", "vector").toArrow()
    sample = _to_matrix(sampled_rows.sort_by("id")["vector"].combine_chunks())
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    max_similarity = 2 * threshold**2 - 1
    num_pivots = 1
    for candidate in sample[1:]:
        if (sample[:num_pivots] @ candidate).max() < max_similarity:
            sample[num_pivots] = candidate
            num_pivots += 1
    return sample[:num_pivots]


def _with_nearest_pivots(
    distinct_df: DataFrame, pivots: np.ndarray, k: int
) -> DataFrame:
    """Add a `pivots` column with the indices of each vector's `k` nearest pivots, nearest first."""
    pivots_bc = distinct_df.sparkSession.sparkContext.broadcast(pivots)
    (num_pivots, width), k = pivots.shape, min(k, len(pivots))

    def add_signatures(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_slices(
                np.full(len(batch), num_pivots), _MAX_CHUNK_ELEMENTS
            ):
                distances = (
                    -_to_matrix(batch["vector"][chunk], width) @ pivots_bc.value.T
                )
                nearest = np.argpartition(distances, k - 1)[:, :k]
                order = np.argsort(np.take_along_axis(distances, nearest, 1))
                nearest = np.take_along_axis(nearest, order, 1).astype(np.int32)
                yield batch[chunk].append_column(
                    "pivots", matrix_to_ragged(nearest).to_lists()
                )

    vectors_df = distinct_df.drop("digest")
    return map_batches(
        vectors_df, add_signatures, f"{vectors_df.schema.toDDL()}, pivots array<int>"
    )


def _build_pair_predicate(
    batch: pa.RecordBatch, tiles: np.ndarray, threshold: float, least_shared: int
) -> PairPredicate:
    pivot_overlaps = OverlapCounter(Ragged.of_lists(batch["pivots"]), tiles)
    labels = batch["label"].dictionary_encode().indices.to_numpy()
    vectors = _to_matrix(batch["vector"])
    norms = np.linalg.norm(vectors, axis=1)

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = pivot_overlaps.between(left, right) >= least_shared
        is_match &= labels[left] == labels[right]
        candidates = np.flatnonzero(is_match)
        for chunk in chunk_slices(
            np.full(len(candidates), vectors.shape[1]), _MAX_CHUNK_ELEMENTS
        ):
            left_idx = left[candidates[chunk]]
            right_idx = right[candidates[chunk]]
            dot_products = np.einsum("ij,ij->i", vectors[left_idx], vectors[right_idx])
            is_match[candidates[chunk]] = (
                dot_products / (norms[left_idx] * norms[right_idx]) >= threshold
            )
        return is_match

    return is_near_duplicate
