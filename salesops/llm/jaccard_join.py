"""Exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

The matrix has one row per document and one column per n-gram, so multiplying it by its transpose
gives the pairwise overlaps. Bounds derived from the row sizes determine which blocks of the product
can contain a link, and only those are computed:

1. Partition the matrix by column. Drop columns with a single entry, which contribute to no overlap,
   and rank the rest by document frequency, rarest first.
2. Repartition by row and apply prefix filtering: two linked rows must share one of their first few
   columns (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007), so rows that
   lost too many columns are pruned. Deduplicate rows with the same size and remaining columns. This
   covers exact duplicates, and pages that differ from a template only by words unique to them.
3. Group rows by prefix column, merging the groups of columns that have the same anchor row.
4. Multiply each group's rows in tiles, over all their columns.

Pruning introduces no false negatives. N-grams are identified by 58-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesops.llm.arrays import (
    Ragged,
    concat_ranges,
    run_start_mask,
    hash_shingles,
    hash_words,
)
from salesops.llm.columns import stash_columns, restore_columns
from salesops.llm.entries import (
    PACKETS,
    Entries,
    SkewedValues,
    bucket_count,
    map_buckets,
    pack_entries,
)
from salesops.llm.overlaps import OverlapCounter, threshold_to_fraction
from salesops.llm.tasks import (
    Batches,
    map_batches,
    total_text_bytes,
    rebatch_by_bytes,
    select_clean_text,
)
from salesops.llm.tiles import PairPredicate, link_similar_items
from salesops.operators.keyed import aggregate_for_skew_join
from salesops.sources.scratch import materialize, stored_alone

# An entry's value packs a 5-bit rank above the n-gram hash. Rank 0 means "not counted yet",
# counted columns rank below hot columns, and the highest rank marks a row-size entry. Ranks only
# define the column order, and any order produces the same links.
_HASH_BITS = 58
_FIRST_HOT_RANK, _SIZE_RANK = 16, 31
_AVG_BYTES_PER_WORD = 6
_TEXT_CHUNK_BYTES = 2 * 1024 * 1024


@stored_alone
def similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Link documents whose `width`-word n-gram sets have a Jaccard similarity >= `threshold`.

    Returns `doc_id`, `n_shingles` (the number of distinct n-grams), `component_id` (the minimum id
    in the document's connected component) and, if `count_links` is set, `n_links`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words has one n-gram. A null or blank text has no n-grams and no links. The threshold
    is inclusive. Rows with the same id are assumed to be duplicates and count once, and rows with
    a null id are dropped.
    """
    share = threshold_to_fraction(threshold)
    texts_df = select_clean_text(docs).where("doc_id IS NOT NULL")
    matrix_df = materialize(_build_shared_shingle_rows(texts_df, width, share))
    candidates_df = matrix_df.where("digest IS NOT NULL")
    # Rows with the same digest overlap in exactly their non-singleton columns.
    overlap = "length(columns) DIV 8"
    meets_threshold = f"{overlap} * {share.denominator} >= (2 * n_shingles - {overlap}) * {share.numerator}"
    agg_exprs = (
        "min(doc_id) AS id",
        "count(*) AS copies",
        f"bool_and({meets_threshold}) AS is_tight",
    )
    digest_groups_df = materialize(
        aggregate_for_skew_join(candidates_df, ["digest"], *agg_exprs)
    )
    distinct_df = candidates_df.withColumnRenamed("doc_id", "id").join(
        digest_groups_df.drop("digest"), "id"
    )
    items_df = distinct_df.join(
        _assign_candidate_groups(distinct_df, share), "id"
    ).selectExpr(
        "id", "groups", "copies", "length(columns) AS load", "n_shingles", "columns"
    )
    linked_df = link_similar_items(
        materialize(items_df), partial(_build_pair_predicate, share=share), count_links
    )
    components_df = candidates_df.join(
        digest_groups_df.join(linked_df, "id", "left"), "digest"
    ).selectExpr(
        "doc_id",
        "coalesce(component, IF(is_tight, id, NULL)) AS component",
        "IF(is_tight, copies - 1, 0) + coalesce(links, 0) AS links",
    )
    output_exprs = ["coalesce(component, doc_id) AS component_id"]
    output_exprs += ["coalesce(links, 0) AS n_links"] * count_links
    return matrix_df.join(components_df, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", *output_exprs
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the minimum id in each component from `similar_documents`.

    Documents with no links and rows with a null id are kept. Rows with the same id are kept or
    dropped together.
    """
    components_df = similar_documents(docs, width, threshold, count_links=False)
    duplicates_df = components_df.where("doc_id <> component_id").select("doc_id")
    return restore_columns(
        stash_columns(docs, doc_id=col("doc_id")).join(
            duplicates_df, "doc_id", "left_anti"
        )
    )


def _shingle_entries(batches: Batches, width: int) -> Iterator[Entries]:
    """Yield one entry per distinct n-gram in each text, plus one with the text's n-gram count."""
    for batch in rebatch_by_bytes(batches, _TEXT_CHUNK_BYTES):
        hashes, offsets = hash_shingles(hash_words(batch["text"]), width)
        shingle_sets = Ragged(hashes >> (64 - _HASH_BITS), offsets).distinct()
        size_entries = shingle_sets.sizes.astype(np.uint64) | np.uint64(
            _SIZE_RANK << _HASH_BITS
        )
        ids = np.repeat(batch["doc_id"].to_numpy(), shingle_sets.sizes + 1)
        yield ids, np.insert(
            shingle_sets.values, shingle_sets.offsets[1:], size_entries
        )


def _rank_by_frequency(
    hashes: np.ndarray, counts: np.ndarray, base_rank: int
) -> np.ndarray:
    """Tag each hash with a rank based on the log2 of its count. Row-size entries are unchanged."""
    ranks = base_rank + np.minimum(np.log2(counts), _FIRST_HOT_RANK - 2).astype(
        np.uint64
    )
    return hashes | ranks << _HASH_BITS


def _build_shared_shingle_rows(
    texts_df: DataFrame, width: int, share: Fraction
) -> DataFrame:
    """Return each document's shingle count and, unless it is pruned, its shared matrix columns."""
    spark = texts_df.sparkSession
    extract_entries = partial(_shingle_entries, width=width)
    num_buckets = bucket_count(spark, total_text_bytes(texts_df) // _AVG_BYTES_PER_WORD)
    hot_values_bc = spark.sparkContext.broadcast(
        SkewedValues(texts_df, extract_entries)
    )

    def partition_by_shingle(batches: Batches) -> Batches:
        for ids, values in extract_entries(batches):
            is_hot, hot_indices = hot_values_bc.value.find(values)
            values[is_hot] = _rank_by_frequency(
                values[is_hot],
                hot_values_bc.value.holders[hot_indices],
                _FIRST_HOT_RANK,
            )
            partition_keys = np.where(
                values >> _HASH_BITS == 0, values, ids.view(np.uint64)
            )
            yield pack_entries(ids, values, partition_keys, num_buckets)

    def rank_and_partition_by_doc(
        ids: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        _, column_indices, counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        counts = counts[column_indices]
        is_ranked = values >> _HASH_BITS > 0
        keep_idx = np.flatnonzero(is_ranked | (counts > 1))
        keep_idx = keep_idx[np.argsort(ids[keep_idx])]
        values = np.where(
            is_ranked[keep_idx],
            values[keep_idx],
            _rank_by_frequency(values[keep_idx], counts[keep_idx], 1),
        )
        return pack_entries(ids[keep_idx], values, ids[keep_idx], num_buckets)

    ranked_df = map_buckets(
        map_batches(texts_df, partition_by_shingle, PACKETS),
        rank_and_partition_by_doc,
        PACKETS,
    )
    schema = "doc_id long, n_shingles long, columns binary, leading array<long>"
    matrix_df = map_buckets(
        ranked_df, partial(_aggregate_by_document, share=share), schema
    )
    digest_expr = "concat(unhex(sha2(columns, 256)), binary(string(n_shingles)))"
    return matrix_df.selectExpr(
        "*", f"IF(size(leading) > 0, {digest_expr}, NULL) AS digest"
    )


def _aggregate_by_document(
    ids: np.ndarray, values: np.ndarray, share: Fraction
) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")
    doc_starts = np.flatnonzero(run_start_mask(ids[order]))
    entries = Ragged(values[order], np.append(doc_starts, len(ids))).distinct()
    sizes = (entries.values[entries.offsets[1:] - 1] & (1 << _HASH_BITS) - 1).astype(
        np.int64
    )
    columns = entries.where(entries.values >> _HASH_BITS != _SIZE_RANK)
    min_overlap = -(-sizes * share.numerator // share.denominator)
    prefix_lengths = np.repeat(columns.sizes - min_overlap + 1, columns.sizes)
    positions = concat_ranges(np.zeros_like(sizes), columns.sizes)
    signed_columns = Ragged(columns.values.view(np.int64), columns.offsets)
    return pa.record_batch(
        {
            "doc_id": ids[order[doc_starts]],
            "n_shingles": sizes,
            "columns": columns.where(prefix_lengths > 0).to_bytes(),
            "leading": signed_columns.where(positions < prefix_lengths).to_lists(),
        }
    )


def _assign_candidate_groups(df: DataFrame, share: Fraction) -> DataFrame:
    """Return the candidate `groups` of each row that shares a prefix column with another row.

    Matching a row of equal or greater size requires a larger overlap, so the first common column
    must fall within a shorter indexing prefix. A column that is in no row's indexing prefix
    generates no candidates.
    """
    overlap_numerator = 2 * share.numerator
    overlap_denominator = share.numerator + share.denominator
    prefix_df = df.selectExpr(
        "id",
        f"size(leading) + ({share.numerator} * n_shingles - 1) DIV {share.denominator}"
        f" - ({overlap_numerator} * n_shingles - 1) DIV {overlap_denominator} AS early",
        "posexplode(leading) AS (place, column)",
    )
    anchors_df = aggregate_for_skew_join(
        prefix_df,
        ["column"],
        "min(IF(place < early, id, NULL)) AS anchor",
        "count(*) AS holders",
    )
    anchored_df = prefix_df.join(
        anchors_df.where("holders > 1 AND anchor IS NOT NULL"), "column"
    )
    return aggregate_for_skew_join(anchored_df, ["id"], "collect_set(anchor) AS groups")


def _build_pair_predicate(
    batch: pa.RecordBatch, tiles: np.ndarray, share: Fraction
) -> PairPredicate:
    overlaps = OverlapCounter(Ragged.of_bytes(batch["columns"], np.uint64), tiles)
    return partial(overlaps.jaccard_reaches, share, batch["n_shingles"].to_numpy())
