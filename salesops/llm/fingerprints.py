"""Document fingerprints: bottom-k sketches of word shingles, using only Spark built-in functions.

A fingerprint is the sorted array of a text's `k` smallest distinct shingle hashes (Broder, "On the
resemblance and containment of documents", 1997). All estimators here rely on it containing every
hash of the text up to its last element. A sketch with fewer than `k` elements contains all the
hashes, so estimates are exact. Fingerprints that are compared or merged must have the same `k`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from salesops.llm.columns import let

SKETCH_SIZE = 128
_MAX_HASH = (1 << 63) - 1


def fingerprint(text: Column, k: int = SKETCH_SIZE, width: int = 5) -> Column:
    """Return the bottom-k sketch of `width`-word shingles, lowercased and split on whitespace.

    A text with fewer words has one shingle. A null or blank text has an empty fingerprint.
    """

    def bottom_k_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, width)))
        max_hashes = when(size(words) > 0, k).otherwise(0)
        return F.slice(sort_array(array_distinct(hashes)), 1, max_hashes)

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
    return let(words, bottom_k_hashes)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and estimated `n_shingles` for every row, regardless of id."""
    sketches_df = docs.select(
        "doc_id", fingerprint(col("text"), k, width).alias("fingerprint")
    )
    return sketches_df.withColumn(
        "n_shingles", estimate_distinct_shingles(col("fingerprint"), k)
    )


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the fingerprint of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_fingerprints(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge fingerprints into one `fingerprint` per key, such as a book or a site.

    Null keys form a group, and a null fingerprint is treated as empty. Spark also applies the limit
    of `k` hashes in each task before the shuffle, so a hot key shuffles little data.
    """
    exploded_hash = explode_outer("fingerprint").alias("hash")
    hashes_df = df.select(struct(*keys).alias("key"), exploded_hash)
    row_num = row_number().over(
        Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
    )
    bottom_k_df = (
        hashes_df.distinct().withColumn("place", row_num).where(col("place") <= k)
    )
    sketch = sort_array(collect_list("hash")).alias("fingerprint")
    return bottom_k_df.groupBy("key").agg(sketch).select("key.*", "fingerprint")


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    hash_space_fraction = get(sketch, k - 1).cast("double") / 2.0**64 + 0.5
    return coalesce((k - 1) / hash_space_fraction, array_size(sketch).cast("double"))


def estimate_jaccard(
    left_sketch: Column, right_sketch: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 for two empty texts."""

    def jaccard(left: Column, right: Column) -> Column:
        intersection = array_intersect(left, right)
        union = array_union(left, right)
        return try_divide(array_size(intersection), array_size(union))

    return when(left_sketch == right_sketch, 1.0).otherwise(
        _compare_on_common_range(left_sketch, right_sketch, k, jaccard)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    Returns 1 if `query` is empty, and null if `reference` is so much larger that the range of its
    sketch covers none of the hashes in `query`.
    """

    def containment(left: Column, right: Column) -> Column:
        return try_divide(array_size(array_intersect(left, right)), array_size(left))

    return when(size(query) == 0, 1.0).otherwise(
        _compare_on_common_range(query, reference, k, containment)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _compare_on_common_range(
    left: Column, right: Column, k: int, compare: Callable[[Column, Column], Column]
) -> Column:
    """Compare two sketches over the hash range in which both are complete."""
    upper_bound = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    return let(
        upper_bound,
        lambda bound: compare(
            *(F.filter(sketch, lambda h: h <= bound) for sketch in (left, right))
        ),
    )
