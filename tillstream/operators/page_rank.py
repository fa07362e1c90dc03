"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import union_by_name
from tillstream.operators.joins import lookup_join
from tillstream.sources.scratch import Snapshot

EDGES_PER_TASK = 1_000_000


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each `node`'s `score` after a fixed number of iterations over edges (src, dst, weight > 0).

    The edges are partitioned once and persisted, so each iteration shuffles only scores. A node with
    more than `edges_per_task` outgoing edges is salted, and its score is replicated to every salt value.
    """
    transitions = Snapshot(_shares(edges, damping, edges_per_task), "shares")
    by_node = transitions.rows.groupBy(F.col("dst").alias("node"))
    num_salts = F.max("parts").alias("parts")
    inflow = F.expr("sum(share * score) AS received")
    total = F.sum("received")
    exploded_salt = F.expr("explode(sequence(0, parts - 1)) AS part")

    state = Snapshot(
        by_node.agg(F.lit(0.0).alias("received"), num_salts), "rank", total=total
    )
    partitioned_edges = transitions.rows.repartition(
        1 + transitions.count // edges_per_task, "src", "part"
    )
    links = partitioned_edges.sortWithinPartitions("src", "part").persist()
    try:
        for _ in range(iterations):
            source_scores = _compute_scores(state).select(
                F.expr("node AS src"), "score", exploded_salt
            )
            contributions = links.join(
                source_scores, ["src", "part"]
            ).withColumnRenamed("dst", "node")
            previous, state = state, Snapshot(
                contributions.groupBy("node").agg(inflow, num_salts),
                "rank",
                total=total,
            )
            previous.discard()
    finally:
        links.unpersist()
    return _compute_scores(state).drop("parts")


def _shares(edges: DataFrame, damping: float, edges_per_task: int) -> DataFrame:
    """Compute each edge's damped transition probability (`share`) and salt (`part`).

    Every source also gets a zero-weight self-loop. This keeps nodes with no incoming edges in the
    result and propagates each node's salt count (`parts`) between iterations.
    """
    source_stats = edges.groupBy("src").agg(
        F.sum("weight").alias("sent"),
        F.ceil(F.count("*") / edges_per_task).alias("parts"),
    )
    share = F.col("weight").cast("double") / F.col("sent").cast("double") * damping
    links = lookup_join(edges, source_stats, ["src"]).select(
        "src",
        "dst",
        share.alias("share"),
        F.pmod(F.xxhash64("dst"), "parts").alias("part"),
    )
    return union_by_name(
        [
            links,
            source_stats.selectExpr(
                "src", "src AS dst", "0D AS share", "0L AS part", "parts"
            ),
        ]
    )


def _compute_scores(state: Snapshot) -> DataFrame:
    """Score each node as its incoming contributions plus a uniform share of teleport and dangling-node mass."""
    base_score = (1 - (state.figures["total"] or 0.0)) / max(state.count, 1)
    return state.rows.selectExpr(
        "node", f"received + {base_score!r}D AS score", "parts"
    )
