"""Graph reports with stations as nodes and trips as weighted edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.communities import louvain
from tripflow.operators.graph import (
    symmetrize_edges,
    mutual_tree_components,
    label_groups_by_min_member,
    page_rank,
)
from tripflow.operators.ranking import first_per_key


def build_trip_edges(fact: DataFrame) -> DataFrame:
    """Build directed edges (``src``, ``dst``) with the trip count as ``weight``, excluding self-loops."""
    edges = fact.selectExpr("start_station_id as src", "end_station_id as dst").filter(
        "src != dst"
    )
    return edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def flow_rank(fact: DataFrame) -> DataFrame:
    """Compute each station's PageRank score, weighted by trip count."""
    ranks = page_rank(build_trip_edges(fact))
    return ranks.selectExpr(
        "node as station_id",
        "score",
        "out_weight as departures",
        "in_weight as arrivals",
    )


def service_zones(fact: DataFrame) -> DataFrame:
    """Link each station to its highest-weight neighbor and return the connected components as zones."""
    strongest_edges = first_per_key(
        _build_undirected_edges(fact), ["src"], [F.desc("weight"), "dst"]
    )
    components = mutual_tree_components(strongest_edges).toDF(
        "station_id", "partner_id", "component"
    )
    return label_groups_by_min_member(
        components, "station_id", "component", name="zone_id", size="zone_size"
    )


def detect_communities(fact: DataFrame) -> DataFrame:
    """Detect station communities using Louvain modularity optimization on the undirected trip graph."""
    members = louvain(_build_undirected_edges(fact)).withColumnRenamed(
        "node", "station_id"
    )
    return label_groups_by_min_member(
        members, "station_id", "community", name="community_id", size="community_size"
    )


def _build_undirected_edges(fact: DataFrame) -> DataFrame:
    return (
        symmetrize_edges(build_trip_edges(fact))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
