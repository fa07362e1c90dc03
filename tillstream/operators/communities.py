"""Community detection by greedy modularity maximization, with each iteration's merges applied in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.graphs import symmetrize_edges, compose_labels, relabel_edges
from tillstream.operators.joins import lookup_join
from tillstream.sources.scratch import Snapshot


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign a community `label` to each `node`. Edges must have a `weight` and are treated as undirected.

    Each node starts in its own community. In each iteration, communities merge into the neighbour with
    the highest modularity gain (Newman, "Fast algorithm for detecting community structure in networks",
    2004), and the graph is contracted. Modularity increases with every iteration, and the algorithm
    stops when an iteration produces no merges.
    """

    def aggregate_edges(edges_df: DataFrame) -> Snapshot:
        aggregated = edges_df.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        return Snapshot(aggregated, "graph", total=F.sum("weight"))

    graph = aggregate_edges(symmetrize_edges(edges))
    merges = []
    while True:
        proposals = Snapshot(
            _propose_merges(graph.rows, graph.figures["total"]), "proposals"
        )
        merges.append(
            Snapshot(
                _accept_merges(proposals.rows),
                "merges",
                merging=F.expr("count_if(node != label)"),
            )
        )
        proposals.discard()
        if not merges[-1].figures["merging"]:
            return compose_labels([step.rows for step in merges])
        previous = graph
        graph = aggregate_edges(relabel_edges(graph.rows, merges[-1].rows))
        previous.discard()


def _propose_merges(graph: DataFrame, total_weight: int | None) -> DataFrame:
    """Return each `node` with its `degree`, its best merge `target` (if any) and `room`.

    `room` is the total degree of other nodes that can merge into the same target before the modularity
    gain drops to zero.
    """
    degrees = graph.groupBy("src").agg(F.sum("weight").alias("degree"))
    edges = lookup_join(graph, degrees, ["src"])
    edges = lookup_join(edges, degrees.toDF("dst", "other_degree"), ["dst"])
    headroom = F.col("weight") / F.col("degree") * F.lit(total_weight) - F.col(
        "other_degree"
    )
    # Merge only into a neighbour with a higher (degree, id), so that two nodes cannot swap labels.
    is_candidate = "room > 0 AND array(other_degree, dst) > array(degree, src)"
    return (
        edges.withColumn("room", headroom)
        .groupBy(F.col("src").alias("node"), "degree")
        .agg(
            F.expr(f"max(if({is_candidate}, struct(room, dst AS target), NULL))").alias(
                "best"
            )
        )
        .select("node", "degree", "best.*")
    )


def _accept_merges(proposals: DataFrame) -> DataFrame:
    """Resolve merge proposals and return each node's new `label`.

    A merge is accepted if the target is not moving itself and the gain stays positive given all other
    proposals for that target. Merges into a hub, such as an account that everyone pays, can each
    increase modularity individually but decrease it when combined.
    """
    totals = proposals.groupBy("target").agg(F.sum("degree").alias("crowd"))
    evaluated = lookup_join(proposals, totals, ["target"], "left").withColumn(
        "moves", F.expr("crowd - degree < room")
    )
    moving_nodes = evaluated.filter("moves").selectExpr(
        "node AS target", "true AS leaves"
    )
    return lookup_join(evaluated, moving_nodes, ["target"], "left").selectExpr(
        "node", "if(moves AND leaves IS NULL, target, node) AS label"
    )
