"""PageRank on the related-video graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import row_count
from linkreel.graph.edges import get_nodes, edge_joiner
from linkreel.inputs import Inputs
from linkreel.operators import worklists
from linkreel.operators.discovery import related_edges
from linkreel.operators.skew import salted_join
from linkreel.sources.schemas import PRIMARY

_STEPS_PER_CHECKPOINT = 3


def related_pagerank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each video's PageRank and flag whether it is already in the primary store."""
    inputs = Inputs.open(spark, location)
    scores = pagerank(related_edges(inputs.related())).withColumnRenamed(
        "node", "video_id"
    )
    return worklists.flag_stored(scores, inputs.stored(PRIMARY))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute a PageRank ``score`` for each ``node``, given distinct edges. The scores sum to 1.

    Dangling nodes distribute their score over all nodes, which only scales the solution of
    ``mass = 1 + damping * inflow``, so that equation is iterated and normalised at the end. The
    mass grows by less with every step, which bounds the remaining error. Iteration stops when the
    bound falls below ``tolerance`` times the total mass.
    """
    edges, edge_count = cluster.checkpoint_with_count(edges)
    fractions = edges.groupBy("source").agg((damping / row_count()).alias("fraction"))
    weighted = cluster.checkpoint(
        salted_join(edges, fractions, ["source"], fact_count=edge_count)
    )
    initial, total = cluster.checkpoint_with_count(
        get_nodes(edges).withColumn("mass", F.lit(1.0))
    )
    decay = damping**_STEPS_PER_CHECKPOINT
    masses, error_bound = initial, float(total)

    with edge_joiner(weighted, edge_count) as join_edges:
        while error_bound > tolerance * total:
            for _ in range(_STEPS_PER_CHECKPOINT):
                inflow = join_edges(masses).select(
                    "target", F.col("mass") * F.col("fraction")
                )
                masses = (
                    initial.union(inflow)
                    .groupBy("node")
                    .agg(F.sum("mass").alias("mass"))
                )
            masses, metrics = cluster.checkpoint_with_metrics(
                masses, mass=F.sum("mass")
            )
            error_bound = (metrics["mass"] - total) * decay / (1 - decay)
            total = metrics["mass"]
    return masses.select("node", F.try_divide("mass", F.lit(total)).alias("score"))
