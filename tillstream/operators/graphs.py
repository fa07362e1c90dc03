"""Iterative graph contraction on (`src`, `dst`) edge lists with 64-bit node ids.

Each iteration is checkpointed to scratch storage. This truncates the lineage, limits recomputation after
an executor failure to one iteration, and provides the counts for the convergence check without an extra pass.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import union_by_name
from tillstream.operators.joins import lookup_join
from tillstream.sources.scratch import Snapshot


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    return union_by_name(
        [edges, edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})]
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge endpoint with the `label` of the matching `node`."""
    for endpoint in ("src", "dst"):
        labelled = lookup_join(edges, labels.toDF(endpoint, "label"), [endpoint])
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def compose_labels(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive label mappings to get the final `label` of each `node` in the first.

    Later mappings are smaller, so they are joined first and the largest is joined only once.
    """
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup_join(mapping, labels.toDF("label", "onward"), ["label"], "left")
        labels = joined.selectExpr("node", "coalesce(onward, label) AS label")
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated `node` a `label`, the id of a representative node in its component.

    Each node merges into the node with the lowest hash among itself and its neighbours, using a new hash
    per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    The graph is expected to shrink by a constant factor per iteration, so even a long chain converges
    in a logarithmic number of iterations.
    """

    def simplify_graph(edges_df: DataFrame) -> Snapshot:
        normalized = edges_df.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        return Snapshot(normalized.distinct(), "edges")

    graph, merges = simplify_graph(edges), []
    for step in itertools.count():
        leader = (
            f"if(xxhash64({step}, src) < xxhash64({step}, dst), src, dst) AS leader"
        )
        candidates = graph.rows.selectExpr("explode(array(src, dst)) AS node", leader)
        merges.append(
            candidates.groupBy("node").agg(
                F.expr(f"min_by(leader, xxhash64({step}, leader)) AS label")
            )
        )
        graph = simplify_graph(relabel_edges(graph.rows, merges[-1]))
        if not graph.count:
            return compose_labels(merges)
