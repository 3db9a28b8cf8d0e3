"""The local moving phase of the Louvain method, on a graph partitioned into bounded-size blocks.

A graph needs dozens of sweeps over all its edges, so the edges are packed once into numeric arrays
and each shuffle transfers one array per pair of blocks instead of one row per edge. Hubs are
replicated across several blocks, which split their edges. Each array has one row per attribute:

- ``nodes``: numeric id, name hash, volume (0 for a replica) and label
- ``edges``: target, target volume, source index in ``nodes``, weight and own volume
- ``offers`` (candidate labels): node, node volume, label, label volume, weight and own volume
- ``bids`` (scored moves): node, gain (float64 viewed as int64), own volume and label

Own volume is a node's contribution to a label's volume: its volume if it has the label, else 0.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.operators import skew

# Below this edge count, launching another task takes longer than processing the edges.
MIN_EDGES_PER_BLOCK = 200_000

# Each message is (destination block, (array name, array)).
_Messages = Iterator[tuple[int, tuple[str, np.ndarray]]]
_BlockState = dict[str, np.ndarray]


def move_nodes(
    nodes: DataFrame,
    edges: DataFrame,
    edge_count: int,
    total_weight: int,
    tolerance: float,
) -> DataFrame:
    """Move nodes to the neighbouring community with the highest modularity gain.

    Takes each ``node`` with its ``volume`` and ``label``, and returns it with its new ``label``.
    Only half of the nodes may move per sweep, to stop neighbours from repeatedly swapping labels.
    Each sweep also computes its starting modularity, excluding the constant self-loop term.
    """
    spark = nodes.sparkSession
    cluster.ship_package(spark)
    min_blocks = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(edge_count / MIN_EDGES_PER_BLOCK),
    )
    num_blocks = max(min_blocks, math.ceil(edge_count / cluster.ROWS_PER_TASK))
    indexed, node_count = cluster.checkpoint_with_count(
        _assign_node_ids(nodes, num_blocks)
    )
    packed = cluster.checkpoint(_pack_blocks(indexed, edges, edge_count, num_blocks))
    edge_rdd = (
        _unpack_blocks(packed, "edges", 5)
        .partitionBy(num_blocks)
        .persist(StorageLevel.DISK_ONLY)
    )
    state = _unpack_blocks(packed, "nodes", 4).partitionBy(num_blocks)
    modularities = []
    try:
        for iteration in count():
            sweep = _Sweep(
                num_blocks, total_weight, skew.ROWS_PER_SALT, *divmod(iteration, 2)
            )
            state, modularity = sweep.run(state, edge_rdd)
            modularities.append(modularity)
            if (
                len(modularities) > 2
                and modularities[-1] <= modularities[-3] + tolerance
            ):
                return cluster.checkpoint(_named(state, indexed, node_count))
    finally:
        state.unpersist()
        edge_rdd.unpersist()


def _assign_node_ids(nodes: DataFrame, num_blocks: int) -> DataFrame:
    """Assign numeric ids in name order, for tie-breaking, with ``id % num_blocks`` as the block."""
    block = F.pmod(F.xxhash64("node"), F.lit(num_blocks))
    return nodes.sort("node").withColumn(
        "number", F.monotonically_increasing_id() * num_blocks + block
    )


def _pack_blocks(
    indexed: DataFrame, edges: DataFrame, edge_count: int, num_blocks: int
) -> DataFrame:
    """Return one row per ``block`` with its serialised ``nodes`` and their outgoing ``edges``."""
    non_loops = edges.filter(F.col("source") != F.col("target"))
    targets = indexed.select("node", "number", "volume").toDF(
        "target", "to", "to_volume"
    )
    labels = indexed.select("node", "number").toDF("label", "label_number")
    salting = skew.Salting.of(non_loops, ["source"], at_most=edge_count)
    salt = F.lit(0) if salting.hot_keys is None else F.col("salt")
    block = F.pmod(
        F.pmod(F.xxhash64("source"), F.lit(num_blocks)) + salt, F.lit(num_blocks)
    )
    salted = salting.split(
        skew.salted_join(non_loops, targets, ["target"], fact_count=edge_count)
    )
    labelled = skew.salted_join(indexed, labels, ["label"], fact_count=edge_count)
    replicas = salting.copy(labelled.withColumnRenamed("node", "source")).filter(
        salt < num_blocks
    )
    members = replicas.select(
        *(block.alias("block"), "source", "number", F.xxhash64("source").alias("hash")),
        *(
            F.when(salt == 0, F.col("volume")).otherwise(0).alias("volume"),
            "label_number",
        ),
    )
    leaving = salted.select(block.alias("block"), "source", "to", "to_volume", "weight")
    cogrouped = members.groupBy("block").cogroup(leaving.groupBy("block"))
    return cogrouped.applyInArrow(_pack_block, "block long, nodes binary, edges binary")


def _pack_block(members: pa.Table, leaving: pa.Table) -> pa.Table:
    """Serialise a block, adding zero-weight self-loops so each node's own label is a candidate."""
    nodes = np.stack(
        [members[name] for name in ("number", "hash", "volume", "label_number")]
    )
    source_indices = pc.index_in(leaving["source"], members["source"].combine_chunks())
    out_edges = [leaving["to"], leaving["to_volume"], source_indices, leaving["weight"]]
    owned = np.flatnonzero(nodes[2])
    self_loops = [
        nodes[0, owned],
        nodes[2, owned],
        owned,
        np.zeros_like(owned),
        nodes[2, owned],
    ]
    edges = np.hstack(
        [np.stack([*out_edges, np.zeros(len(leaving), np.int64)]), self_loops]
    )
    block = members["block"][:1]
    return pa.table(
        {"block": block, "nodes": [nodes.tobytes()], "edges": [edges.tobytes()]}
    )


def _unpack_blocks(packed: DataFrame, name: str, num_attributes: int) -> RDD:
    return packed.select("block", name).rdd.mapValues(
        lambda content: (
            name,
            np.frombuffer(content, np.int64).reshape(num_attributes, -1),
        )
    )


def _named(state: RDD, indexed: DataFrame, node_count: int) -> DataFrame:
    owned_nodes = _select_arrays(state, "nodes").map(
        lambda nodes: nodes[:, nodes[2] > 0]
    )
    id_lists = owned_nodes.map(lambda nodes: (nodes[0].tolist(), nodes[3].tolist()))
    schema = "number array<long>, label_number array<long>"
    per_block = indexed.sparkSession.createDataFrame(
        id_lists, schema, verifySchema=False
    )
    assignments = per_block.select(F.inline(F.arrays_zip("number", "label_number")))
    names = indexed.select("number", "node")
    labels = names.toDF("label_number", "label")
    labelled = skew.salted_join(
        assignments, labels, ["label_number"], fact_count=node_count
    )
    return labelled.join(names, "number").select("node", "label")


def _select_arrays(messages: RDD, name: str) -> RDD:
    return messages.values().filter(lambda message: message[0] == name).values()


@dataclass(frozen=True)
class _Sweep:
    """A sweep that moves one ``half`` of the nodes, chosen by hashing each node with ``draw``."""

    blocks: int
    total_weight: int
    hub_volume: int
    draw: int
    half: int

    def run(self, state: RDD, edges: RDD) -> tuple[RDD, float]:
        """Return the checkpointed node state after the sweep and the modularity before it."""
        partials = self._apply(self._count_labels, "nodes", state).partitionBy(
            self.blocks
        )
        sizes = self._apply(self._total_labels, "sizes", partials).partitionBy(
            self.blocks
        )
        candidates = self._apply(self._offer, "edges", sizes.union(edges)).partitionBy(
            self.blocks
        )
        moves = self._apply(self._weigh, "offers", candidates).partitionBy(self.blocks)
        new_state = self._apply(self._move, "nodes", moves).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        new_state.checkpoint()
        excess_weight = _select_arrays(new_state, "beyond_chance").map(np.sum).sum()
        moves.cleanShuffleDependencies()
        state.unpersist()
        return new_state, excess_weight / self.total_weight

    def _apply(
        self,
        step: Callable[[int, _BlockState], _Messages],
        required: str,
        messages: RDD,
    ) -> RDD:
        """Run a step on blocks with the required array; emit its messages and remaining state."""

        def process_block(
            group: tuple[int, Iterable[tuple[str, np.ndarray]]],
        ) -> _Messages:
            parts = defaultdict(list)
            for name, array in group[1]:
                parts[name].append(array)
            state = {name: np.hstack(arrays) for name, arrays in parts.items()}
            if required in state:
                yield from step(group[0], state)
            yield from ((group[0], message) for message in state.items())

        groups = messages.groupByKey(self.blocks)
        return groups.flatMap(process_block, preservesPartitioning=self.blocks == 1)

    def _count_labels(self, block: int, state: _BlockState) -> _Messages:
        state.pop("beyond_chance", None)
        indices, labels = _factorize(state["nodes"][3])
        volumes = _sum_by_index(state["nodes"][2], indices, len(labels))
        source_blocks = np.full_like(labels, block)
        return self._dealt("sizes", labels, np.stack([labels, volumes, source_blocks]))

    def _total_labels(self, block: int, state: _BlockState) -> _Messages:
        label, volume, source_block = state.pop("sizes")
        indices, labels = _factorize(label)
        totals = _sum_by_index(volume, indices, len(labels))
        return self._dealt("sizes", source_block, np.stack([label, totals[indices]]))

    def _offer(self, block: int, state: _BlockState) -> _Messages:
        """Route candidate labels by target node. For hubs, pre-aggregate and route by label."""
        (labels, volumes), label = state.pop("sizes"), state["nodes"][3]
        label_volume = volumes[pc.index_in(label, pa.array(labels)).to_numpy()]
        target, volume, source, weight, own_volume = state.pop("edges")
        candidates = np.stack(
            [target, volume, label[source], label_volume[source], weight, own_volume]
        )
        is_hub = volume > self.hub_volume
        if is_hub.any():
            summed = _sum_by_node_and_label(candidates[:, is_hub])
            candidates = candidates[:, ~is_hub]
            yield from self._dealt("offers", summed[2], summed)
        yield from self._dealt("offers", candidates[0], candidates)

    def _weigh(self, block: int, state: _BlockState) -> _Messages:
        """Pick each node's best move by modularity gain, sending hub moves to all replicas."""
        node, volume, label, label_volume, weight, own_volume = _sum_by_node_and_label(
            state.pop("offers")
        )
        expected_weight = volume * (label_volume / self.total_weight)
        state["beyond_chance"] = (weight - expected_weight)[own_volume > 0].sum(
            keepdims=True
        )
        gain = weight - volume * ((label_volume - own_volume) / self.total_weight)
        moves = np.stack([node, gain.view(np.int64), own_volume, label])
        best = _select_best_moves(moves)
        moves, is_hub = moves[:, best], volume[best] > self.hub_volume
        state["bids"] = moves[:, ~is_hub]
        if is_hub.any():
            yield from (
                (block, ("bids", moves[:, is_hub])) for block in range(self.blocks)
            )

    def _move(self, block: int, state: _BlockState) -> _Messages:
        moves, (node_id, name_hash, volume, label) = state.pop("bids"), state["nodes"]
        move_node_ids, _, _, move_labels = moves[:, _select_best_moves(moves)]
        best = move_labels[pc.index_in(node_id, pa.array(move_node_ids)).to_numpy()]
        may_move = _rehash(name_hash, self.draw) % 2 == self.half
        state["nodes"] = np.stack(
            [node_id, name_hash, volume, np.where(may_move, best, label)]
        )
        return iter(())

    def _dealt(self, name: str, keys: np.ndarray, array: np.ndarray) -> _Messages:
        """Partition the array's columns by key modulo the block count."""
        block_ids = (keys % self.blocks).astype(np.min_scalar_type(self.blocks))
        offsets = np.bincount(block_ids).cumsum()
        for block, columns in enumerate(
            np.split(block_ids.argsort(kind="stable"), offsets)
        ):
            if len(columns):
                yield block, (name, array.take(columns, axis=1))


def _sum_by_node_and_label(candidates: np.ndarray) -> np.ndarray:
    """Aggregate candidates by node and label, summing weight and own volume."""
    (node, _), (label, labels) = _factorize(candidates[0]), _factorize(candidates[2])
    indices, pairs = _factorize(node * len(labels) + label)
    representatives = np.empty(len(pairs), np.int64)
    representatives[indices] = np.arange(len(indices))
    summed = candidates.take(representatives, axis=1)
    summed[4], summed[5] = (
        _sum_by_index(values, indices, len(pairs)) for values in candidates[4:]
    )
    return summed


def _select_best_moves(moves: np.ndarray) -> np.ndarray:
    """Return the column index of each node's highest-gain move.

    Ties prefer the current label, then the largest label.
    """
    (indices, nodes), best = _factorize(moves[0]), np.arange(moves.shape[1])
    for values in (moves[1].view(np.float64), moves[2], moves[3]):
        max_values = np.full(len(nodes), values.min())
        np.maximum.at(max_values, indices[best], values[best])
        best = best[values[best] == max_values[indices[best]]]
    return best


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning the indices and the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _sum_by_index(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _rehash(hashes: np.ndarray, round_no: int) -> np.ndarray:
    """Compute the XXH64 hash of the four-byte round number, using each input hash as the seed."""
    prime1 = 0x9E3779B185EBCA87
    prime2 = 0xC2B2AE3D27D4EB4F
    prime3 = 0x165667B19E3779F9
    mixed = (hashes.view(np.uint64) + (0x27D4EB2F165667C5 + 4)) ^ (
        round_no * prime1 % 2**64
    )
    mixed = (mixed << 23 | mixed >> 41) * prime2 + prime3
    mixed = (mixed ^ mixed >> 33) * prime2
    mixed = (mixed ^ mixed >> 29) * prime3
    return mixed ^ mixed >> 32
