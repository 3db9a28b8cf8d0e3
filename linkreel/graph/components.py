"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.graph.edges import compose_labels, contract_graph, describe_groups
from linkreel.inputs import Inputs
from linkreel.operators.discovery import related_edges

# Limit on the number of edges a task buffers in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def related_components(spark: SparkSession, location: str) -> DataFrame:
    """Find the related-video graph's connected components. A crawl cannot cross between them."""
    edges = related_edges(Inputs.open(spark, location).related())
    return describe_groups(connected_components(edges), "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    Each iteration rehashes the nodes, labels each with the lowest-hash node that any task finds it
    connected to, and merges nodes with equal labels. At worst only direct neighbours are compared,
    which still shrinks the graph by a constant factor, so even a long chain needs only a
    logarithmic number of iterations.
    """
    cluster.ship_package(edges.sparkSession)
    graph, edge_count = cluster.checkpoint_with_count(
        edges.withColumn("weight", F.lit(1))
    )
    max_nodes = 2 * edge_count
    levels: list[DataFrame] = []
    while edge_count or not levels:
        levels.append(
            cluster.checkpoint(_assign_min_hash_labels(graph, pass_no=len(levels)))
        )
        contracted = contract_graph(graph, edge_count, levels[-1]).filter(
            F.col("source") != F.col("target")
        )
        graph, edge_count = cluster.materialize_iteration(graph, contracted)
    return compose_labels(levels, max_nodes)


def _assign_min_hash_labels(graph: DataFrame, pass_no: int) -> DataFrame:
    cols = ("source", "target")
    hashed = graph.select(
        *cols, *(F.xxhash64(c, F.lit(pass_no)).alias(f"{c}_lot") for c in cols)
    )
    id_type = graph.schema["source"].dataType.simpleString()
    candidates = hashed.mapInArrow(
        _label_chunks, f"node {id_type}, lot bigint, label {id_type}"
    )
    return candidates.groupBy("node").agg(F.min_by("label", "lot").alias("label"))


def _label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
            yield _label_chunk(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _label_chunk(pa.Table.from_batches(chunk))


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-hash node in its local component; ``lot`` is that hash."""
    source_nodes = edges.select(["source", "source_lot"]).rename_columns(
        ["node", "lot"]
    )
    target_nodes = edges.select(["target", "target_lot"]).rename_columns(
        ["node", "lot"]
    )
    endpoints = pa.concat_tables([source_nodes, target_nodes])
    nodes = (
        endpoints.group_by(["node", "lot"], use_threads=False)
        .aggregate([])
        .sort_by("lot")
    )
    sources, targets = (
        pc.index_in(endpoints["node"], nodes["node"]).to_numpy().reshape(2, -1)
    )

    # Union-find in hash order: each step links roots to lower roots, then compresses paths.
    roots = np.arange(len(nodes))
    while (roots[sources] != roots[targets]).any():
        pairs = roots[sources], roots[targets]
        np.minimum.at(roots, np.maximum(*pairs), np.minimum(*pairs))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    ids = nodes["node"].combine_chunks()
    hashes = nodes["lot"].combine_chunks()
    return pa.record_batch(
        {"node": ids, "lot": hashes.take(roots), "label": ids.take(roots)}
    )
