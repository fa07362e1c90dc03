"""Earliest-arrival search in a temporal graph where each edge is valid on a single day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.operators.joins import broadcast_if_small, lookup_join
from tillstream.sources.scratch import Snapshot, materialize

_STEPS_BEFORE_SHORTCUTS = 12


def earliest_arrivals(
    sources: DataFrame, edges: DataFrame, plain_steps: int = _STEPS_BEFORE_SHORTCUTS
) -> DataFrame:
    """Return the earliest `day` on which each `node` is reachable from `sources` (node, day).

    An edge (src, dst, day) can be traversed if `src` was reached on or before its day. Each iteration
    expands the frontier of nodes whose arrival day just improved, until the frontier is empty.

    A search that exceeds `plain_steps` iterations indicates a long chain. It then also uses shortcut
    edges, doubling their length while they improve arrivals (pointer jumping). Each shortcut represents
    a real path, so it speeds up convergence without changing the result.
    """
    hops = materialize(
        edges.selectExpr("src", "dst", "day AS departs", "day AS arrives").distinct(),
        "hops",
    )
    arrivals = _relax_arrivals([sources.withColumn("by_edge", F.col("day"))])
    iteration, one_hop, shortcuts = 0, None, None
    while arrivals.figures["improved"]:
        frontier = broadcast_if_small(
            arrivals.rows.filter("improved"), arrivals.figures["improved"]
        )
        candidates = [
            arrivals.rows.selectExpr("node", "day", "day AS known"),
            _traverse_paths(hops, frontier).withColumn("by_edge", F.col("day")),
        ]
        if iteration >= plain_steps:
            if one_hop is None:
                one_hop = materialize(_select_hop_per_departure(hops), "shortcuts")
            prev_shortcuts = shortcuts
            shortcuts = Snapshot(
                _double_shortcuts(
                    prev_shortcuts.rows if arrivals.figures["helped"] else one_hop
                ),
                "shortcuts",
            )
            if prev_shortcuts:
                prev_shortcuts.discard()
            candidates.append(_traverse_paths(shortcuts.rows, arrivals.rows))
        prev_arrivals = arrivals
        arrivals = _relax_arrivals(candidates)
        iteration = iteration + 1
        prev_arrivals.discard()
    return arrivals.rows.select("node", "day")


def _traverse_paths(paths: DataFrame, arrivals: DataFrame) -> DataFrame:
    traversable = lookup_join(
        paths, arrivals.selectExpr("node AS src", "day"), ["src"]
    ).filter("departs >= day")
    return traversable.selectExpr("dst AS node", "arrives AS day")


def _relax_arrivals(candidates: list[DataFrame]) -> Snapshot:
    """Select each node's earliest day, flagging whether it improves on `known` and whether that needed a shortcut."""
    candidates_df = union_by_name(candidates)
    known_day_sql = "min(known)" if "known" in candidates_df.columns else "NULL"
    earliest = candidates_df.groupBy("node").agg(
        F.expr("min(day) AS day"),
        F.expr(f"NOT min(day) <=> {known_day_sql} AS improved"),
        F.expr(f"NOT min(day) <=> least({known_day_sql}, min(by_edge)) AS helped"),
    )
    return Snapshot(
        earliest,
        "reached",
        improved=F.count_if("improved"),
        helped=F.count_if("helped"),
    )


def _select_hop_per_departure(hops: DataFrame) -> DataFrame:
    """For each node and departure day, select the hop with the earliest onward departure (`continues`).

    Hops with no onward departure are dropped. The window sorts one row per day for each node,
    regardless of its degree.
    """
    departures = hops.selectExpr("src AS dst", "departs AS arrives", "departs")
    by_day = union_by_name([departures, hops.select("dst", "arrives")]).groupBy(
        "dst", "arrives"
    )
    next_departure = F.min("departs").over(
        Window.partitionBy("dst").orderBy(F.desc("arrives"))
    )
    onward = by_day.agg(F.min("departs").alias("departs")).select(
        "dst", "arrives", next_departure.alias("continues")
    )
    connecting_hops = lookup_join(
        hops, filter_not_null(onward, "continues"), ["dst", "arrives"]
    )
    earliest_hop = F.min(F.struct("continues", "dst", "arrives")).alias("hop")
    return (
        connecting_hops.groupBy("src", "departs")
        .agg(earliest_hop)
        .select("src", "departs", "hop.*")
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Double each shortcut's length by joining it to the shortcut that continues from its destination."""
    first_leg = shortcuts.selectExpr(
        "src", "departs", "dst AS via", "continues AS via_day"
    )
    second_leg = shortcuts.withColumnsRenamed({"src": "via", "departs": "via_day"})
    return lookup_join(first_leg, second_leg, ["via", "via_day"]).drop("via", "via_day")
