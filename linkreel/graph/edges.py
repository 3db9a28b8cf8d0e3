"""Shared helpers for graph jobs. Edges have ``source`` and ``target`` columns.

Every iteration ends in a reliable checkpoint, so a lost executor costs one iteration.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import row_count
from linkreel.operators.skew import Salting, salted_join

# Below this edge count, shuffling in every iteration is faster than planning a cache.
MIN_EDGES_TO_CACHE = 500_000


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges in both directions, with a ``weight`` of 1."""
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    bidirectional = edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse))
    )
    return bidirectional.distinct().withColumn("weight", F.lit(1).cast("long"))


@contextmanager
def edge_joiner(
    edges: DataFrame, edge_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins per-``node`` values to each node's outgoing edges.

    Expects checkpointed edges. A large graph is salted, repartitioned, sorted and cached once, so
    each iteration shuffles only the values.
    """
    salting = Salting.of(edges, ["source"], at_most=edge_count)
    keys = salting.join_keys
    salted_edges = salting.split(edges)
    if edge_count >= MIN_EDGES_TO_CACHE:
        salted_edges = (
            salted_edges.repartition(*keys).sortWithinPartitions(*keys).persist()
        )

    def join_edges(values: DataFrame) -> DataFrame:
        replicated = salting.copy(values.withColumnRenamed("node", "source"))
        return salted_edges.join(replicated, keys).drop("salt")

    try:
        yield join_edges
    finally:
        salted_edges.unpersist()


def contract_graph(edges: DataFrame, edge_count: int, labels: DataFrame) -> DataFrame:
    """Replace each ``node`` with its ``label`` and sum the weights of parallel edges."""

    def relabel(df: DataFrame, endpoint: str, count: int | None) -> DataFrame:
        return (
            salted_join(
                df, labels.toDF(endpoint, "label"), [endpoint], fact_count=count
            )
            .withColumn(endpoint, F.col("label"))
            .groupBy("source", "target")
            .agg(F.sum("weight").alias("weight"))
        )

    return relabel(relabel(edges, "source", edge_count), "target", None)


def compose_labels(levels: list[DataFrame], node_count: int) -> DataFrame:
    """Map each original ``node`` to its final ``label`` through checkpointed contraction levels.

    Each level is joined once, from the smallest back to the largest.
    """
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        next_labels = labels.toDF("label", "later_label")
        labels = salted_join(
            level, next_labels, ["label"], "left", fact_count=node_count
        ).select("node", F.coalesce("later_label", "label").alias("label"))
    return labels


def describe_groups(labels: DataFrame, name: str) -> DataFrame:
    """Return each ``video_id`` with its group's ``<name>_id`` (min member) and ``<name>_size``."""
    labels, count = cluster.checkpoint_with_count(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias(f"{name}_id"), row_count().alias(f"{name}_size")
    )
    joined = salted_join(labels, groups, ["label"], fact_count=count)
    return joined.select(F.col("node").alias("video_id"), f"{name}_id", f"{name}_size")
