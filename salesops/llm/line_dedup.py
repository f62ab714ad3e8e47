"""Exact and near-duplicate line removal across a corpus, using MinHash LSH.

Exact duplicates are collapsed first, so boilerplate costs no more than any other line. Each
distinct line gets a MinHash signature of its character shingles, split into bands. Lines that
collide in a band are candidate pairs, verified by the exact Jaccard similarity of their shingles.
A distributed union-find then builds connected components, and the first line of each is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    expr,
    get,
    inline,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from salesops.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    hash_shingles,
)
from salesops.llm.columns import stash_columns, let, with_column_once, restore_columns
from salesops.llm.entries import (
    BUCKET_ENTRIES,
    PACKETS,
    Entries,
    SkewedValues,
    bucket_count,
    map_buckets,
    pack_entries,
)
from salesops.llm.overlaps import OverlapCounter, threshold_to_fraction
from salesops.llm.tasks import Batches, map_batches, rebatch_by_bytes, select_clean_text
from salesops.llm.tiles import PairPredicate, link_similar_items
from salesops.operators.keyed import aggregate_by_key, aggregate_for_skew_join
from salesops.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    stored_alone,
)

_BLANK_LINE_PATTERN = r"\A[\x20\x09-\x0D]*\z"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ANCHOR_FLAG = np.uint64(1 << 63)
_TEXT_CHUNK_BYTES = 96 * 1024


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    Lines are trimmed and ASCII-lowercased before comparison. A line shorter than one shingle
    matches only its exact duplicates.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 20
    hashes_in_band: int = 7

    def recall(self, jaccard: float) -> float:
        """Return the LSH recall at this similarity: by default 99.1% at 0.8, and 99.96% at 0.85."""
        return 1 - (1 - jaccard**self.hashes_in_band) ** self.bands


@stored_alone
def surviving_lines(
    docs: DataFrame, likeness: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return `doc_id` and 0-based `line_number` of the first line in each near-duplicate cluster.

    Lines are ordered by `doc_id`, then line number. Blank lines and rows with a null id are ignored.
    """
    texts = select_clean_text(docs).where("doc_id IS NOT NULL")
    lines, metrics = materialize_with_metrics(
        _distinct_lines(texts, likeness), lines="count(*)"
    )
    candidates = materialize(_find_candidates(lines, metrics["lines"] * likeness.bands))
    positions = materialize(lines.drop("bands"))
    discard(lines)
    items = materialize(_with_line_text(positions.join(candidates, "id"), texts))
    components = link_similar_items(
        items, partial(_build_pair_predicate, likeness=likeness), count_links=False
    )
    members = components.join(
        items.selectExpr("id", "struct(doc_id, line_number) AS place"), "id"
    )
    representatives = aggregate_for_skew_join(
        members, ["component"], "min_by(id, place) AS id"
    )
    duplicates = components.join(representatives, "id", "left_anti")
    return positions.join(duplicates, "id", "left_anti").drop("id")


def drop_duplicate_lines(
    docs: DataFrame, likeness: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Keep only the `surviving_lines` in each `text`, and add `n_lines` and `n_removed`.

    Text is split on line feeds. Blank lines are always kept, so a text with no removed lines is
    unchanged. A null text stays null and has zero lines. Rows with a null id are left unchanged.
    Rows that share an id are treated as copies of one row and keep the same line numbers.
    """
    survivors = surviving_lines(docs, likeness)
    survivors_by_doc = aggregate_for_skew_join(
        survivors, ["doc_id"], "collect_list(line_number) AS kept"
    )
    df = stash_columns(docs, doc_id=col("doc_id"), text=col("text")).join(
        survivors_by_doc, "doc_id", "left"
    )

    def rebuild_text(lines: Column) -> Column:
        is_exempt = col("doc_id").isNull()
        exempt_indices = transform(
            lines, lambda line, i: when(is_exempt | line.rlike(_BLANK_LINE_PATTERN), i)
        )
        merged_indices = array_union(exempt_indices, coalesce("kept", array()))
        kept_indices = sort_array(F.filter(merged_indices, lambda i: i < size(lines)))
        return let(
            transform(kept_indices, lambda i: get(lines, i)),
            lambda kept_lines: struct(
                array_join(kept_lines, "\n").alias("text"),
                array_size(lines).alias("n_lines"),
                (array_size(lines) - array_size(kept_lines)).alias("n_removed"),
            ),
        )

    df = with_column_once(df, "after", let(split("text", "\n"), rebuild_text))
    count_columns = {
        name: expr(f"coalesce(after.{name}, 0L)") for name in ("n_lines", "n_removed")
    }
    return restore_columns(df, text=col("after.text"), **count_columns)


def _normalize_lines(lines: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim_whitespace(lines))


def _to_code_points(lines: pa.Array) -> Ragged:
    utf32_bytes = Ragged.of_bytes(lines).values.tobytes().decode().encode("utf-32-le")
    lengths = pc.utf8_length(lines).to_numpy()
    return Ragged(np.frombuffer(utf32_bytes, np.uint32) + 1, sizes_to_offsets(lengths))


def _fast_shingle_hashes(lines: pa.Array, width: int) -> Ragged:
    """Compute fast 32-bit shingle hashes per line. Some repeat, which does not affect MinHash."""
    code_points, offsets = _to_code_points(pc.utf8_rpad(lines, width))
    hashes = code_points.copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes[:-shift] ^= code_points[shift:]
    for _ in range(2):
        hashes *= _HASH_MULTIPLIER
        hashes ^= np.right_shift(hashes, 15, out=code_points)
    # A line's trailing windows overlap the next line, so overwrite them with its first hash.
    for from_end in range(1, width):
        hashes[offsets[1:] - from_end] = hashes[offsets[:-1]]
    return Ragged(hashes, offsets)


def _band_keys(lines: pa.Array, likeness: LineSimilarityConfig) -> Ragged:
    """Compute one LSH key per band of each line's MinHash signature."""
    hashes, offsets = _fast_shingle_hashes(lines, likeness.shingle_chars)
    num_hashes = likeness.bands * likeness.hashes_in_band
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = mix64(np.arange(1, num_hashes + 1)).astype(np.uint32) | 1
    permuted = np.empty_like(hashes)
    signatures = np.empty((num_hashes, len(lines)), np.uint32)
    for multiplier, min_hashes in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), offsets[:-1], out=min_hashes
        )
    keys = np.arange(1, likeness.bands + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    for min_hashes in signatures.reshape(
        likeness.hashes_in_band, likeness.bands, len(lines)
    ):
        keys = mix64(keys + min_hashes)
    return Ragged(keys.T.ravel(), np.arange(len(lines) + 1) * likeness.bands)


def _distinct_lines(texts: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Return each distinct line's `id`, first position and band keys. Ids are non-deterministic."""

    def hash_lines(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _TEXT_CHUNK_BYTES):
            line_lists = pc.split_pattern(batch["text"], "\n")
            lines = _normalize_lines(line_lists.flatten())
            non_empty = np.flatnonzero(pc.binary_length(lines).to_numpy())
            lines = lines.take(non_empty)
            doc_indices = line_lists.value_parent_indices().to_numpy()[non_empty]
            digests = map(
                xxh3_128_digest, lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "digest": pa.array(list(digests), pa.binary()),
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "line_number": (
                        non_empty - line_lists.offsets.to_numpy()[doc_indices]
                    ).astype(np.int32),
                    "bands": _band_keys(lines, likeness).to_bytes(),
                }
            )

    hashed = map_batches(
        texts, hash_lines, "digest binary, doc_id long, line_number int, bands binary"
    )
    first_occurrences = aggregate_by_key(
        hashed, ["digest"], "min(struct(doc_id, line_number, bands)) AS first"
    )
    return first_occurrences.selectExpr(
        "monotonically_increasing_id() AS id", "first.*"
    )


def _band_entries(batches: Batches) -> Iterator[Entries]:
    for batch in rebatch_by_bytes(batches, 8 * BUCKET_ENTRIES, "bands"):
        keys = Ragged.of_bytes(batch["bands"], np.uint64)
        yield np.repeat(batch["id"].to_numpy(), keys.sizes), keys.values & ~_ANCHOR_FLAG


def _find_candidates(lines: DataFrame, num_entries: int) -> DataFrame:
    """Return the lines that share a band key, with `groups` holding one anchor id per shared key.

    The anchor is the smallest line id, so keys shared by the same lines collapse into one group.
    For a hot key, the anchor comes from the sample and replaces the key in its entries.
    """
    spark = lines.sparkSession
    line_bands = lines.select("id", "bands")
    num_buckets = bucket_count(spark, num_entries)
    hot_keys = spark.sparkContext.broadcast(SkewedValues(line_bands, _band_entries))

    def bucket_by_band(batches: Batches) -> Batches:
        for ids, keys in _band_entries(batches):
            is_hot, hot_indices = hot_keys.value.find(keys)
            keys[is_hot] = (
                hot_keys.value.first_ids[hot_indices].view(np.uint64) | _ANCHOR_FLAG
            )
            yield pack_entries(
                ids, keys, np.where(is_hot, ids.view(np.uint64), keys), num_buckets
            )

    def assign_anchors(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys)
        ids, keys = ids[order], keys[order]
        group_starts = np.flatnonzero(run_start_mask(keys))
        is_hot = keys >= _ANCHOR_FLAG
        group_sizes = np.diff(group_starts, append=len(ids))
        anchors = np.repeat(np.minimum.reduceat(ids, group_starts), group_sizes)
        anchors[is_hot] = keys[is_hot] - _ANCHOR_FLAG
        is_shared = is_hot | np.repeat(group_sizes > 1, group_sizes)
        return pa.record_batch({"id": ids[is_shared], "anchor": anchors[is_shared]})

    packets = map_batches(line_bands, bucket_by_band, PACKETS)
    members = map_buckets(packets, assign_anchors, "id long, anchor long")
    return aggregate_for_skew_join(members, ["id"], "collect_set(anchor) AS groups")


def _with_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    by_doc = aggregate_for_skew_join(
        candidates, ["doc_id"], "collect_list(struct(id, line_number, groups)) AS all"
    )
    candidate_lines = let(
        split("text", "\n"),
        lambda lines: transform(
            "all",
            lambda candidate: candidate.withField(
                "line", get(lines, candidate["line_number"])
            ),
        ),
    )
    lines = (
        texts.join(by_doc, "doc_id")
        .select("doc_id", inline(candidate_lines))
        .where("line <> ''")
    )
    return lines.selectExpr("*", "1L AS copies", "8L * octet_length(line) AS load")


def _build_pair_predicate(
    batch: pa.RecordBatch, tiles: np.ndarray, likeness: LineSimilarityConfig
) -> PairPredicate:
    shingles = hash_shingles(
        _to_code_points(_normalize_lines(batch["line"])), likeness.shingle_chars
    ).distinct()
    threshold = threshold_to_fraction(likeness.threshold)
    return partial(
        OverlapCounter(shingles, tiles).jaccard_reaches, threshold, shingles.sizes
    )
