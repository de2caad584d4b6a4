"""Connected components using only DataFrame operations, for nodes of any orderable type.

Each node is contracted into its neighbour with the lowest random rank, which shrinks any graph, even a chain, by a
constant fraction per iteration (Bögeholz, Brand and Todor, "In-database Connected Component Analysis", 2020).
No task ever holds a whole component: leader selection aggregates before the shuffle, and relabelling salts high-degree
nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.operators.skew import broadcast_or_salted_join, checkpoint_for_iteration


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, size: int | None
) -> DataFrame:
    joined = broadcast_or_salted_join(
        df, labels.toDF(column, "_label"), [column], "left", size
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its ``component``, identified by a representative node.

    Edges are undirected and deduplicated. Self-loops and edges with a null endpoint are ignored.
    """
    edges, size = checkpoint_for_iteration(_deduplicate_edges(edges))
    levels = []
    while size:
        seed = len(levels)
        leader_expr = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) as leader"
        candidates = edges.selectExpr("explode(array(a, b)) as node", leader_expr)
        best_leader = F.expr(f"min_by(leader, xxhash64({seed}, leader)) as component")
        levels.append(
            level := checkpoint_for_iteration(
                candidates.groupBy("node").agg(best_leader)
            )
        )
        edges, size = checkpoint_for_iteration(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", *level), "b", *level)
            )
        )
    if not levels:
        return edges.toDF("node", "component")

    labels, size = levels.pop()
    for leaders, _ in reversed(levels):
        labels, size = checkpoint_for_iteration(
            _relabel_nodes(leaders, "component", labels, size)
        )
    return labels


def with_component(df: DataFrame, node_column: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    return _relabel_nodes(
        df.withColumn("component", F.col(node_column)), "component", labels, None
    )
