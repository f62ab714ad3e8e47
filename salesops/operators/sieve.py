"""Bloom filter prefiltering that excludes non-matching rows from a join without shuffling them."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
)

from salesops.operators.sizes import should_prefilter

# Maximum number of broadcast rows (a word index and a bitmask each), regardless of key count.
FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


class PrefilterResult(NamedTuple):
    """A disjoint split of a table into possible matches (`candidates`) and the rest (`others`)."""

    candidates: DataFrame
    others: DataFrame


def prefilter_by_keys(df: DataFrame, *key_dfs: DataFrame) -> PrefilterResult:
    """Split `df` at scan time by whether each row may match a row in any of `key_dfs`.

    `key_dfs` must be deterministic and contain only key columns, named as in `df`. The keys are
    loaded into a Bloom filter, so the candidates include every match plus some false positives,
    and an exact join must follow. More keys only increase the false positive rate.
    """
    if not should_prefilter(df):
        return PrefilterResult(df, df.where("false"))
    digests = [
        xxhash64(*(col(key).cast(df.schema[key].dataType) for key in key_df.columns))
        for key_df in key_dfs
    ]
    bitmask_dfs = (
        key_df.select(_word(digest).alias("_word"), _bits(digest).alias("_bits"))
        for key_df, digest in zip(key_dfs, digests)
    )
    bloom_filter = (
        reduce(DataFrame.union, bitmask_dfs).groupBy("_word").agg(bit_or("_bits"))
    )
    joined_df, conditions = df, []
    for i, digest in enumerate(digests):
        word_column = f"_word_{i}"
        bits_column = f"_bits_{i}"
        broadcast_filter = broadcast(bloom_filter.toDF(word_column, bits_column))
        joined_df = joined_df.join(
            broadcast_filter, _word(digest) == col(word_column), "left"
        )
        conditions.append(
            coalesce(bits_column, lit(0)).bitwiseAND(_bits(digest)) == _bits(digest)
        )
    might_match = reduce(or_, conditions)
    return PrefilterResult(
        *(
            joined_df.where(condition).select(*df.columns)
            for condition in (might_match, ~might_match)
        )
    )


def _word(digest: Column) -> Column:
    return digest.bitwiseAND(FILTER_WORDS - 1)


def _bits(digest: Column) -> Column:
    """Return a key's bitmask from the digest's high bits; the low bits select the word."""
    bit_positions = (
        shiftright(digest, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    masks = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
