"""Community detection using the Louvain method (Blondel et al., 2008) with parallel moves."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.graph import renamed
from tripflow.operators.joins import computed_once, join_skewed, estimate_memory_size
from tripflow.workspace import materialize, materialize_measured, passing_tables

# If all nodes moved at once, neighbours would swap communities indefinitely. A node may always join a
# larger community, but only this percentage of nodes may join a smaller one in the same sweep.
_DOWNWARD_MOVE_PERCENT = 30
# Parallel moves can conflict, so a single sweep without improvement does not imply convergence.
_MAX_STALLED_SWEEPS = 2


def louvain(graph: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Return each ``node`` with its ``community``, given distinct weighted edges in both directions.

    Nodes move to the neighbouring community with the highest modularity gain. When modularity stops
    improving, or the total estimated gain is below ``min_gain``, each community is contracted into a
    single node and the process repeats.
    """
    with passing_tables() as keep_only:
        graph = materialize(graph, "graph")
        members = graph.selectExpr("src as node", "src as community").distinct()
        while moves := _run_local_moving(graph, min_gain):
            members = materialize(renamed(members, "community", *moves), "members")
            contracted = renamed(renamed(graph, "src", *moves), "dst", *moves)
            graph = materialize(
                contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
                "graph",
            )
            keep_only(members, graph)
    return members


def _run_local_moving(
    graph: DataFrame, min_gain: float
) -> tuple[DataFrame, int] | None:
    """Return the best node-to-community mapping found (``old``, ``new``) and its estimated size in bytes.

    Return None if the graph has no edge weight or the best modularity score is below ``min_gain``.
    """
    degrees = graph.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    state = degrees.withColumn("community", F.col("node"))
    state, metrics = materialize_measured(
        state, "nodes", total=F.sum("degree"), size=estimate_memory_size(state)
    )
    total, size = metrics["total"], metrics["size"]
    if not total:
        return None
    best = state
    best_quality = -math.inf
    best_sweep = 0
    with passing_tables() as keep_only:
        for sweep in itertools.count():
            next_state = _sweep(graph, state, size, total, sweep)
            state, sweep_metrics = materialize_measured(
                next_state, "sweep", fit=F.sum("fit"), gain=F.sum("gain")
            )
            if (quality := round(sweep_metrics["fit"] / total, 9)) > best_quality:
                best, best_quality, best_sweep = state, quality, sweep
            keep_only(state, best)
            if (
                sweep_metrics["gain"] / total < min_gain
                or sweep - best_sweep >= _MAX_STALLED_SWEEPS
            ):
                return (
                    (best.selectExpr("node as old", "previous as new"), size)
                    if best_quality >= min_gain
                    else None
                )


def _sweep(
    graph: DataFrame, state: DataFrame, state_size: int, total: float, sweep: int
) -> DataFrame:
    """Run one round of moves. ``fit`` is a node's contribution to the modularity of its ``previous`` community."""
    targets = state.selectExpr("node as dst", "community as target")
    neighbour_edges = join_skewed(
        graph.filter("src != dst"), targets, ["dst"], state_size
    )
    current_communities = state.selectExpr(
        "node", "community as target", "0L as weight"
    )
    community_degrees = state.groupBy(F.col("community").alias("target")).agg(
        F.sum("degree").alias("size")
    )
    candidates = (
        neighbour_edges.selectExpr("src as node", "target", "weight")
        .unionByName(current_communities)
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
        .transform(computed_once, state_size)
        .transform(join_skewed, community_degrees, ["target"], state_size)
        .transform(
            join_skewed,
            state.select("node", "community", "degree"),
            ["node"],
            state_size,
        )
        .withColumn("stays", F.col("target") == F.col("community"))
        .withColumn(
            "score",
            F.col("weight")
            - F.col("degree") / total * F.expr("size - if(stays, degree, 0)"),
        )
    )
    best_moves = candidates.groupBy("node", "community", "degree").agg(
        F.expr("max(struct(score, stays, size, target)) as best"),
        F.expr("max(if(stays, score, null)) as fit"),
        F.expr("max(if(stays, size, null)) as own_size"),
    )
    is_target_larger = (
        "best.size > own_size or (best.size = own_size and best.target > community)"
    )
    is_sampled = f"pmod(xxhash64({sweep}, node), 100) < {_DOWNWARD_MOVE_PERCENT}"
    return best_moves.selectExpr(
        "node",
        "degree",
        "fit",
        "best.score - fit as gain",
        "community as previous",
        f"if({is_target_larger} or {is_sampled}, best.target, community) as community",
    )
