"""Distributed union-find.

Each iteration first compresses paths by pointing every node at its grandparent. Each task then
runs a local union-find to merge the parents of the nodes in its partition. This is the alternating
algorithm of Kiveris et al., "Connected components in MapReduce and beyond" (2014), so the number
of iterations is polylogarithmic and the edge count never grows. Edges are partitioned by child
rather than by root, so a very large component is spread across all tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesops.llm.tasks import map_groups
from salesops.operators.keyed import aggregate_for_skew_join
from salesops.sources.scratch import discard, materialize, materialize_with_metrics

_EDGE_BATCH_BYTES = 16 * 1024 * 1024


def find_components(links: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges (`a`, `b`) in `links`.

    Returns each `node` with its `component`, the smallest node it is connected to. The smallest
    node of each component is omitted.
    """
    parent_edges = links.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    forest, changed = materialize(parent_edges), True
    while changed:
        grandparents = aggregate_for_skew_join(
            forest, ["node"], "min(parent) AS above"
        ).toDF("parent", "above")
        compressed = forest.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(above, parent) AS parent", "above IS NOT NULL AS moved"
        )
        schema = "node long, parent long, moved boolean"
        merged = map_groups(
            compressed, ["node"], _union_parents, schema, limit=_EDGE_BATCH_BYTES
        )
        merged, metrics = materialize_with_metrics(merged, moved="count_if(moved)")
        discard(forest)
        forest, changed = merged, metrics["moved"]
    return forest.selectExpr("node", "parent AS component")


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) pair and return updated roots, the smallest item of each set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _union_parents(links: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.stack([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, (children, parents) = np.unique(endpoints, return_inverse=True)
    roots = union_pairs(np.arange(len(nodes)), children, parents)
    parent_changed = np.zeros(len(nodes), bool)
    was_compressed = links["moved"].to_numpy(zero_copy_only=False)
    parent_changed[children[was_compressed | (roots[children] != parents)]] = True
    forest = pa.record_batch(
        {"node": nodes, "parent": nodes[roots], "moved": parent_changed}
    )
    return forest.filter(nodes != nodes[roots])
