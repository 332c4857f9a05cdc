"""Graph algorithms built from joins and aggregations. Each pass is materialized to truncate the lineage."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import (
    join_lookup,
    with_join_hint,
    join_skewed,
    estimate_memory_size,
)
from tripflow.workspace import materialize, materialize_measured, passing_tables

_STEPS_PER_CHECK = 4
# Plain iteration always converges but extrapolation may not help, so limit the number of attempts.
_EXTRAPOLATIONS = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``src``, ``dst``) in both directions, preserving its other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) as (src, dst)", *other_cols)


def renamed(rows: DataFrame, column: str, mapping: DataFrame, size: int) -> DataFrame:
    """Remap ``column`` using a ``mapping`` (``old``, ``new``) of ``size`` bytes. Unmapped values are unchanged."""
    joined = join_skewed(
        rows,
        mapping.selectExpr(f"old as {column}", "new as _new"),
        [column],
        size,
        "left",
    )
    return joined.withColumn(column, F.expr(f"coalesce(_new, {column})")).drop("_new")


def label_groups_by_min_member(
    members: DataFrame, member_col: str, group_col: str, name: str, size: str
) -> DataFrame:
    """Replace ``group_col`` with the group's smallest member as ``name``, and add its member count as ``size``."""
    groups = members.groupBy(group_col).agg(
        F.min(member_col).alias(name), F.count("*").alias(size)
    )
    return join_lookup(members, groups, group_col).drop(group_col)


def connected_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label shared by all nodes connected through ``edges`` (``src``, ``dst``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the id
    that has the lowest hash among itself and its neighbours, and the resulting self-loops are dropped.
    The graph shrinks by a constant factor per pass, even if it is one long path.
    """
    mappings, sizes = [], []
    with passing_tables() as keep_only:
        while True:
            undirected = edges.filter("src != dst").selectExpr(
                "least(src, dst) as src", "greatest(src, dst) as dst"
            )
            edges, metrics = materialize_measured(
                undirected.distinct(), "links", count=F.count("*")
            )
            keep_only(edges, *mappings)
            if not metrics["count"]:
                break
            mapping = _find_min_neighbours(edges, seed=len(mappings))
            mapping, metrics = materialize_measured(
                mapping, "renaming", size=estimate_memory_size(mapping)
            )
            mappings.append(mapping)
            sizes.append(metrics["size"])
            edges = renamed(
                renamed(edges, "src", mapping, sizes[-1]), "dst", mapping, sizes[-1]
            )

    labelled = nodes.withColumn("component", F.col(node))
    if not mappings:
        return labelled
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = renamed(mappings.pop(), "new", composed_mapping, sizes.pop())
    return renamed(labelled, "component", composed_mapping, sizes.pop())


def mutual_tree_components(choices: DataFrame) -> DataFrame:
    """Add a ``component`` label to a graph in which each node (``src``) points to exactly one other (``dst``).

    Every path must end in a two-node cycle, as it does when each node points along its heaviest
    undirected edge. Pointer jumping doubles the distance to ``ahead`` on each pass, so this needs far
    fewer passes than ``connected_components``.
    """
    paths = choices.selectExpr(
        "src", "dst", "dst as ahead", "least(src, dst) as component", "true as moved"
    )
    with passing_tables() as keep_only:
        while True:
            paths, metrics = materialize_measured(
                paths,
                "walks",
                moved=F.count_if("moved"),
                size=estimate_memory_size(paths),
            )
            keep_only(paths)
            if not metrics["moved"]:
                return paths.select("src", "dst", "component")
            successors = paths.selectExpr(
                "src as ahead", "ahead as beyond", "component as found"
            )
            paths = join_skewed(
                paths, successors, ["ahead"], metrics["size"]
            ).selectExpr(
                "src",
                "dst",
                "beyond as ahead",
                "found as component",
                "found != component as moved",
            )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute weighted PageRank over distinct ``edges`` (``src``, ``dst``, ``weight``).

    Return one row per ``node``, with ``score``, ``out_weight`` and ``in_weight``. The iteration solves
    ``visits = 1 + damping * inflow``, whose normalised solution is PageRank with uniform teleportation from
    dangling nodes. If an iteration changes no node by more than ``e``, each has a relative error of at most
    ``e``, or ``2e`` after normalising. So ``tolerance`` bounds every score's relative error.
    """
    edges = materialize(edges, "links")
    endpoints = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) as (node, out_weight, in_weight)"
    )
    weights = endpoints.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("out_weight", "in_weight"))
    )
    nodes, metrics = materialize_measured(
        weights, "nodes", size=estimate_memory_size(weights)
    )
    if not (size := metrics["size"]):
        return nodes.withColumn("score", F.lit(0.0))

    # Every node also gets a self-loop with a null share, which carries its previous values to the next iteration.
    transitions = edges.withColumnRenamed("src", "node").join(
        with_join_hint(nodes, size), "node"
    )
    transitions = transitions.select(
        "node", "dst", (F.expr("weight / out_weight") * damping).alias("share")
    )
    transitions = materialize(
        transitions.unionByName(
            nodes.selectExpr("node", "node as dst", "double(null) as share")
        ),
        "moves",
    )

    visits = nodes.selectExpr("node", f"{1 / (1 - damping)}D as visits", "0D as change")
    with passing_tables() as keep_only:
        for check_index in itertools.count():
            for _ in range(_STEPS_PER_CHECK):
                visits = _propagate_visits(with_join_hint(visits, size), transitions)
            visits, stats = materialize_measured(
                visits,
                "visits",
                total=F.sum("visits"),
                largest=F.expr("max(abs(change))"),
                decay=F.expr(
                    "try_divide(sum(change * earlier_change), sum(earlier_change * earlier_change))"
                ),
            )
            keep_only(visits)
            if stats["largest"] <= tolerance / 2:
                return nodes.join(
                    visits.select(
                        "node", (F.col("visits") / stats["total"]).alias("score")
                    ),
                    "node",
                )
            if check_index < _EXTRAPOLATIONS:
                # Changes decay geometrically between loosely connected clusters, so extrapolate with the series sum.
                decay = min(max(stats["decay"], -damping), damping)
                visits = visits.withColumn(
                    "visits", F.col("visits") + F.col("change") * (decay / (1 - decay))
                )


def _propagate_visits(visits: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        transitions.join(visits, "node")
        .groupBy("dst")
        .agg(
            F.expr("1 + coalesce(sum(visits * share), 0) as visits"),
            F.expr("max(if(share is null, visits, null)) as previous"),
            F.expr("max(if(share is null, change, null)) as earlier_change"),
        )
        .selectExpr(
            "dst as node", "visits", "visits - previous as change", "earlier_change"
        )
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return F.expr(
            f"struct(xxhash64({seed}, {node_col}) as draw, {node_col} as name)"
        )

    min_hash_node = F.min(F.least(hash_sort_key("src"), hash_sort_key("dst")))["name"]
    return (
        symmetrize_edges(edges)
        .groupBy(F.expr("src as old"))
        .agg(min_hash_node.alias("new"))
    )
