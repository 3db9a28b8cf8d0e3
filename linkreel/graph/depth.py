"""Shortest-path distances from shared videos in the related-video graph."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import row_count
from linkreel.graph.edges import get_nodes, edge_joiner
from linkreel.inputs import Inputs
from linkreel.operators.discovery import related_edges, union_all
from linkreel.operators.skew import salted_join

_PASSES_PER_PRUNING = 4
_MAX_DOUBLINGS = 3


def related_crawl_depth(spark: SparkSession, location: str) -> DataFrame:
    """Compute the number of related-video hops from the nearest shared video to each video."""
    inputs = Inputs.open(spark, location)
    shared = inputs.link_videos().select(F.col("video_id").alias("node"))
    depths = compute_distances(related_edges(inputs.related()), shared)
    return depths.toDF("video_id", "depth", "nearest_shared_id")


def compute_distances(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each ``node`` with its nearest ``start`` (smallest on ties) and ``depth`` from it.

    Runs a multi-source breadth-first search. Every few iterations, nodes whose depth is final are
    written out and their incoming edges pruned, so a long tail of small frontiers does not rescan
    the whole graph. Later rounds increasingly shortcut unbranched chains, traversing them in a
    logarithmic number of iterations. Unreachable nodes have a null ``depth`` and ``start``.
    """
    spark = edges.sparkSession
    edges, max_length = cluster.checkpoint_with_count(edges)
    active_edges = edges.withColumn("length", F.lit(1).cast("long"))
    edge_count = max_length
    depth = F.lit(0).cast("long").alias("depth")
    seeds = starts.distinct().select("node", depth, F.col("node").alias("start"))
    state = cluster.checkpoint(seeds.withColumn("is_new", F.lit(True)))
    work_dir = cluster.new_work_dir(spark, "depths")
    for pruning_round in count():
        state, min_depth = _expand_frontier(state, active_edges, edge_count)
        is_final = F.lit(True) if min_depth is None else F.col("depth") <= min_depth
        is_done = is_final & ~F.col("is_new")
        state.filter(is_done).drop("is_new").write.mode("append").parquet(work_dir)
        if min_depth is None:
            break
        settled = state.filter(is_final).select(F.col("node").alias("target"))
        pruned = salted_join(
            active_edges, settled, ["target"], "left_anti", fact_count=edge_count
        )
        active_edges, edge_count = cluster.materialize_iteration(active_edges, pruned)
        state = state.filter(~is_done)
        for _ in range(min(pruning_round, _MAX_DOUBLINGS)):
            shortcut_edges = _shortcut_single_parent_nodes(
                active_edges, edge_count, state
            )
            # Only a shortcut that has traversed a cycle can exceed this length.
            valid_edges = shortcut_edges.filter(F.col("length") <= max_length)
            active_edges, edge_count = cluster.materialize_iteration(
                active_edges, valid_edges
            )
    reached = spark.read.schema(seeds.schema).parquet(work_dir)
    all_nodes = union_all(
        [reached, get_nodes(edges).join(reached, "node", "left_anti")]
    )
    return all_nodes.withColumn("depth", F.col("depth").cast("int"))


def _expand_frontier(
    state: DataFrame, edges: DataFrame, edge_count: int
) -> tuple[DataFrame, int | None]:
    """Advance the search and return the state and minimum frontier depth (None when finished)."""
    depth = (F.col("depth") + F.col("length")).alias("depth")
    with edge_joiner(edges, edge_count) as join_edges:
        for _ in range(_PASSES_PER_PRUNING):
            candidates = join_edges(state.filter("is_new")).select(
                "target", depth, "start", "is_new"
            )
            previous = state.withColumn("is_new", F.lit(False))
            best = F.min(F.struct("depth", "start", "is_new")).alias("best")
            state, metrics = cluster.checkpoint_with_metrics(
                previous.union(candidates)
                .groupBy("node")
                .agg(best)
                .select("node", "best.*"),
                shallowest=F.min(F.when(F.col("is_new"), F.col("depth"))),
            )
            if metrics["shallowest"] is None:
                break
    return state, metrics["shallowest"]


def _shortcut_single_parent_nodes(
    edges: DataFrame, edge_count: int, state: DataFrame
) -> DataFrame:
    """Move the out-edges of each unvisited node with in-degree 1 to its parent, summing lengths."""
    in_edge = F.min(F.struct("source", "length")).alias("way_in")
    single_parent_nodes = (
        edges.groupBy(F.col("target").alias("node"))
        .agg(row_count().alias("ways"), in_edge)
        .filter(F.col("ways") == 1)
        .join(state, "node", "left_anti")
        .select(F.col("node").alias("source"), "way_in")
    )
    return salted_join(
        edges, single_parent_nodes, ["source"], "left", fact_count=edge_count
    ).select(
        F.coalesce("way_in.source", "source").alias("source"),
        "target",
        (F.col("length") + F.coalesce("way_in.length", F.lit(0))).alias("length"),
    )
