"""Connected components by randomized contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from itertools import count

from pyspark.sql import DataFrame

from salesops.operators.keyed import aggregate_for_skew_join
from salesops.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the integer nodes of the undirected `edges` (`a`, `b`) with their component.

    Returns `node` and `leader`, the component's representative node. Each iteration contracts
    every node into the neighbour with the lowest hash, using a new seed. This shrinks the graph by
    a constant factor regardless of topology, so long chains take a logarithmic number of
    iterations, and the edge count never grows.
    """
    leader_mappings = []
    for seed in count():
        leaders = materialize(_choose_leaders(edges, seed))
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, leaders)
        edges = edges.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = materialize_with_metrics(
            edges.distinct(), left_over="count(*)"
        )
        if not metrics["left_over"]:
            break
    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = _relabel_nodes(leaders, "leader", labels)
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour (itself included), then apply pointer jumping."""
    min_endpoint_expr = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS first"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint_expr)
    leaders = aggregate_for_skew_join(
        candidates, ["node"], f"min_by(first, xxhash64({seed}, first)) AS leader"
    )
    return _relabel_nodes(_relabel_nodes(leaders, "leader", leaders), "leader", leaders)


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmapped nodes unchanged."""
    joined_df = df.join(
        leaders.selectExpr(f"node AS {column}", "leader AS _new"), column, "left"
    )
    other_columns = (name for name in df.columns if name != column)
    return joined_df.selectExpr(*other_columns, f"coalesce(_new, {column}) AS {column}")
