"""Louvain community detection (Blondel, Guillaume, Lambiotte and Lefebvre, 2008)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import row_count
from linkreel.graph import sweeps
from linkreel.graph.edges import (
    compose_labels,
    contract_graph,
    describe_groups,
    to_undirected,
)
from linkreel.inputs import Inputs
from linkreel.operators.discovery import related_edges


def related_communities(spark: SparkSession, location: str) -> DataFrame:
    """Find communities of videos whose related lists point mostly to each other."""
    edges = related_edges(Inputs.open(spark, location).related())
    return describe_groups(detect_communities(edges), "community")


def detect_communities(edges: DataFrame, tolerance: float = 0.003) -> DataFrame:
    """Assign a community ``label`` to each ``node``. The result is deterministic.

    Each level moves nodes between neighbouring communities in sweeps, then contracts every
    community into one node. Early moves are often wrong when community structure is weak, so the
    whole cycle is repeated from the resulting labels. Sweeps, levels and cycles each run until
    convergence, when they no longer improve modularity by more than ``tolerance``.
    """
    base = _Graph.of(to_undirected(edges))
    labels = base.singletons()
    modularity = base.modularity
    while base.edge_count:
        cycle_start_modularity = modularity
        graph = base
        initial_labels = labels
        levels = []
        while True:
            prev_modularity = modularity
            new_labels = _move_nodes(graph, initial_labels, tolerance)
            graph = _Graph.of(contract_graph(graph.edges, graph.edge_count, new_labels))
            if graph.modularity > modularity:
                levels.append(new_labels)
                modularity = graph.modularity
            if modularity <= prev_modularity + tolerance:
                break
            initial_labels = graph.singletons()
        if levels:
            labels, _ = cluster.materialize_with_count(
                compose_labels(levels, base.node_count)
            )
        if modularity <= cycle_start_modularity + tolerance:
            break
    return labels


@dataclass(frozen=True)
class _Graph:
    """A graph with weighted edges in both directions and a ``volume`` (weighted degree) per node.

    ``modularity`` is computed with every node in its own community.
    """

    edges: DataFrame
    edge_count: int
    nodes: DataFrame
    node_count: int
    total_weight: int
    modularity: float

    @classmethod
    def of(cls, edges: DataFrame) -> "_Graph":
        edges, edge_count = cluster.materialize_with_count(edges)
        is_self_loop = F.col("source") == F.col("target")
        nodes, metrics = cluster.checkpoint_with_metrics(
            edges.groupBy(F.col("source").alias("node")).agg(
                F.sum("weight").alias("volume"),
                F.sum(F.when(is_self_loop, F.col("weight")).otherwise(0)).alias(
                    "inside"
                ),
            ),
            node_count=row_count(),
            total_weight=F.sum("volume"),
            modularity=F.sum("inside") / F.sum("volume")
            - F.sum(F.col("volume") ** 2) / F.sum("volume") ** 2,
        )
        return cls(edges, edge_count, nodes.drop("inside"), **metrics)

    def singletons(self) -> DataFrame:
        return self.nodes.select("node", F.col("node").alias("label"))


def _move_nodes(graph: _Graph, labels: DataFrame, tolerance: float) -> DataFrame:
    nodes = graph.nodes.join(labels, "node")
    return sweeps.move_nodes(
        nodes, graph.edges, graph.edge_count, graph.total_weight, tolerance
    )
