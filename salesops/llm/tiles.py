"""Pairwise verification of candidates within a group, without materializing pairs as rows.

Each group is split into blocks of bounded size. A tile compares one block with itself or with one
other block in a single task, so a group of any size is distributed across the cluster. Each tile
emits one row per linked item, with the smallest id in its tile-local component and its link count.

When only connected components are needed, the group's anchor is replicated to every block. Items
connected to the anchor need no cross-block comparison with each other, so a large group of
near-duplicates takes linear time. Counting links cannot skip pairs and is quadratic in group size.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from salesops.llm.arrays import Ragged, chunk_slices, concat_ranges, run_start_mask
from salesops.llm.overlaps import OverlapCounter
from salesops.llm.tasks import map_groups
from salesops.llm.union_find import find_components, union_pairs
from salesops.operators.keyed import aggregate_for_skew_join
from salesops.sources.scratch import materialize, materialize_with_metrics

BLOCK_ITEMS = 512
BLOCK_BYTES = 2 * 1024 * 1024
_PAIRS_AT_ONCE = 128 * 1024

_TILE = ["group", "left_block", "right_block"]
_BOTH, _LEFT, _RIGHT = range(3)

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes left and right row indices and returns a boolean mask of the pairs to link."""

PairPredicateFactory = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]
"""Builds the predicate for a batch of items, given each item's tile id."""


def link_similar_items(
    items: DataFrame, judge: PairPredicateFactory, count_links: bool
) -> DataFrame:
    """Link pairs of items that share a group and satisfy the predicate built by `judge`.

    `items` must have a unique `id`, a `groups` array, `load` (the item's size in bytes in a task),
    `copies` (the number of records it represents), and any columns the predicate reads. It is
    scanned several times. A group's anchor is the item whose id equals the group id, if any.

    Returns one row per linked item with its `id`, `component` (the smallest id in its connected
    component) and `links` (the sum of its neighbours' `copies`, or null unless `count_links`).
    """
    earlier_groups = "filter(groups, other -> other < group)" if count_links else "NULL"
    members = items.withColumn("group", explode("groups"))
    members = members.withColumn(
        "earlier", expr(earlier_groups).cast("array<long>")
    ).drop("groups")
    large_groups, metrics = materialize_with_metrics(
        _count_blocks(members, "blocks").where("blocks > 1"), groups="count(*)"
    )
    members = members.join(large_groups, "group", "left").fillna(1, "blocks")
    members = members.withColumn("block", expr("pmod(xxhash64(id), blocks)"))

    is_anchor = "false" if count_links else "id = group"
    assigned_blocks = expr(
        f"explode(IF({is_anchor}, sequence(0, blocks - 1), array(block)))"
    )
    diagonal_tiles = members.withColumn("left_block", assigned_blocks).selectExpr(
        "*", "left_block AS right_block", f"{_BOTH} AS side", "true AS open"
    )
    matches = _compare_tiles(diagonal_tiles, judge, count_links)
    if metrics["groups"]:
        cross_tiles = _build_cross_tiles(members.where("blocks > 1"), matches)
        matches = matches.unionByName(_compare_tiles(cross_tiles, judge, count_links))

    link_counts = aggregate_for_skew_join(
        matches, ["id"], f"IF({count_links}, sum(links), NULL) AS links"
    )
    components = find_components(matches.selectExpr("id AS a", "root AS b")).toDF(
        "id", "component"
    )
    return link_counts.join(components, "id", "left").selectExpr(
        "id", "coalesce(component, id) AS component", "links"
    )


def _count_blocks(members: DataFrame, name: str) -> DataFrame:
    num_blocks = f"ceil(greatest(count(*) / {BLOCK_ITEMS}, sum(load) / {BLOCK_BYTES}))"
    return aggregate_for_skew_join(
        members, ["group"], f"least({num_blocks}, count(*)) AS {name}"
    )


def _build_cross_tiles(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Build tiles that compare items not yet connected to the anchor with their entire group."""
    anchored = (
        matches.where("anchored").selectExpr("group", "id", "false AS open").distinct()
    )
    members = materialize(
        members.join(anchored, ["group", "id"], "left").fillna(True, "open")
    )
    members = members.join(_count_blocks(members.where("open"), "open_blocks"), "group")
    left = members.where("open").selectExpr(
        "*",
        "pmod(xxhash64(id), open_blocks) AS left_block",
        "explode(sequence(0, blocks - 1)) AS right_block",
        f"{_LEFT} AS side",
    )
    right = members.selectExpr(
        "*",
        "explode(sequence(0, open_blocks - 1)) AS left_block",
        "block AS right_block",
        f"{_RIGHT} AS side",
    )
    return left.unionByName(right)


def _compare_tiles(
    tiles: DataFrame, judge: PairPredicateFactory, count_links: bool
) -> DataFrame:
    compare = partial(_compare_batch, judge=judge, count_links=count_links)
    schema = "group long, id long, root long, links long, anchored boolean"
    return materialize(map_groups(tiles, _TILE, compare, schema, order=["side", "id"]))


def _compare_batch(
    batch: pa.RecordBatch, judge: PairPredicateFactory, count_links: bool
) -> pa.RecordBatch:
    group, ids, side, block, copies, is_open = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("group", "id", "side", "block", "copies", "open")
    )
    indices = np.arange(len(batch))
    tile_ids = np.cumsum(run_start_mask(*(batch[key].to_numpy() for key in _TILE))) - 1
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    right_starts = (
        tile_ends
        - np.bincount(tile_ids[side == _RIGHT], minlength=len(indices))[tile_ids]
    )
    candidate_starts = np.choose(side, [indices + 1, right_starts, tile_ends])
    candidate_counts = tile_ends - candidate_starts

    predicate = judge(batch, tile_ids)
    earlier_overlap = (
        OverlapCounter(Ragged.of_lists(batch["earlier"]), tile_ids)
        if count_links
        else None
    )
    roots = indices
    link_counts = np.zeros(len(indices), np.int64)
    for chunk in chunk_slices(candidate_counts, _PAIRS_AT_ONCE):
        left = np.repeat(indices[chunk], candidate_counts[chunk])
        right = concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
        is_cross_pair = (block[left] != block[right]) & (
            ~is_open[right] | (ids[left] < ids[right])
        )
        pair_mask = is_cross_pair | (side[left] == _BOTH)
        if count_links:
            # Count a pair only in the first group it shares, to avoid double counting.
            pair_mask[pair_mask] = (
                earlier_overlap.between(left[pair_mask], right[pair_mask]) == 0
            )
        pair_mask[pair_mask] = predicate(left[pair_mask], right[pair_mask])
        left, right = left[pair_mask], right[pair_mask]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_pairs(roots, left, right)

    is_anchored = np.isin(roots, roots[ids == group]) & (not count_links)
    columns = {
        "group": group,
        "id": ids,
        "root": ids[roots],
        "links": link_counts,
        "anchored": is_anchored,
    }
    return pa.record_batch(columns).filter(link_counts > 0)
