"""Tests for array helpers, grouped mapping, per-tile overlaps and distributed union-find."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesops.llm.arrays import Ragged, hash_shingles, hash_words
from salesops.llm.frequent import most_frequent
from salesops.llm.overlaps import OverlapCounter
from salesops.llm.tasks import map_groups
from salesops.llm.union_find import find_components
from tests.llm.support import label_connected_components, words_of

fast_settings = settings(max_examples=200, deadline=None, database=None)


@fast_settings
@given(
    st.lists(st.none() | st.text("aAé\x00 \n\x0b", max_size=30), max_size=6),
    st.integers(1, 4),
)
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes = hash_shingles(
        hash_words(pa.array(["cut off", *texts], pa.string())[1:]), width
    )
    shingles = [
        tuple(words[start : start + width])
        for words in filter(None, map(words_of, texts))
        for start in range(max(len(words) - width + 1, 1))
    ]
    shingle_hash_pairs = set(zip(shingles, hashes.values.tolist(), strict=True))
    assert (
        len(shingle_hash_pairs)
        == len(set(shingles))
        == len(set(hashes.values.tolist()))
    )


@fast_settings
@given(
    st.lists(st.lists(st.sets(st.integers(0, 150)), min_size=2, max_size=5), min_size=1)
)
def test_overlaps_equal_set_intersections_within_each_tile(tiled_sets):
    sets = [members for tile in tiled_sets for members in tile]
    tile_ids = np.repeat(np.arange(len(tiled_sets)), list(map(len, tiled_sets)))
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if tile_ids[a] == tile_ids[b]
    ]
    overlaps = OverlapCounter(
        Ragged.of_lists(pa.array(map(list, sets), pa.list_(pa.int64()))), tile_ids
    )
    assert overlaps.between(*np.array(pairs).T).tolist() == [
        len(sets[a] & sets[b]) for a, b in pairs
    ]


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})

    def count_by_key(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        return pa.record_batch({"key": keys, "size": counts})

    df = spark.range(900).selectExpr("bigint(sqrt(id)) AS key")
    actual = map_groups(
        df, ["key"], count_by_key, "key long, size long", limit=40
    ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(30)]


def test_most_frequent_respects_limit_without_splitting_ties(spark):
    counts_df = spark.createDataFrame(
        enumerate([900, 50, 50, 3, 1, 0]), "id long, n long"
    )
    top_ids = [
        sorted(most_frequent(counts_df, "n", limit)["id"].to_pylist())
        for limit in (0, 2, 4, 9)
    ]
    assert top_ids == [[], [0], [0, 1, 2, 3], [0, 1, 2, 3, 4]]


def test_find_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-1000, 1000), 2000)
    edges = [
        *zip(path, path[1:]),
        *((9000, leaf) for leaf in range(5000, 8000)),
        (9999, 9999),
    ]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(600)
    ]
    neighbors = {}
    for a, b in [*edges, *map(reversed, edges)]:
        neighbors.setdefault(a, set()).add(b)
    expected = [
        item
        for item in label_connected_components(neighbors).items()
        if item[0] != item[1]
    ]
    actual = find_components(spark.createDataFrame(edges * 2, "a long, b long"))
    assert sorted(actual.collect()) == sorted(expected)
