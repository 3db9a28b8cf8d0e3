"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar; Schindelhauer and Schomaker).

Each (key, shard) pair is hashed to a score, and the key is assigned to the highest-scoring shard.
A score does not depend on the other shards, so adding, removing or reweighting a shard only moves
records to or from that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import let, row_count
from linkreel.llm.frames import unique_column_name

# Use several slices per shuffle partition to reduce skew from hash partitioning.
_SLICES_PER_PARTITION = 8


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so the key column's type may change. Null is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    shards = F.arrays_zip(
        F.lit(list(weights)).alias("shard"),
        F.lit([float(weight) for weight in weights.values()]).alias("weight"),
    )

    def score_shard(key_hash: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(F.xxhash64(key_hash, shard["shard"]), 12)
        score = F.log((hash_bits + 0.5) / 2.0**52) / shard["weight"]
        return F.struct(score.alias("height"), shard["shard"].alias("shard"))

    scores = let(
        _key_hash(key),
        lambda key_hash: F.transform(shards, lambda s: score_shard(key_hash, s)),
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    records: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Assign each record a ``shard`` and a contiguous, zero-based ``slot`` in that shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. To avoid
    sorting a whole shard in one task, it is split into hash-range slices, which are counted from
    the key column alone and then numbered independently. A hot key, with more rows than the average
    partition, is split further by content hash.

    Rows with the same key, including null, share a shard and get distinct slots, ordered by content
    hash. Other columns may be of any type; only ``shard`` and ``slot`` are overwritten.
    Empty input returns no rows.
    """
    sort_col, first_slot_col, slice_col = (
        unique_column_name(records, n) for n in ("place", "first", "slice")
    )
    num_partitions = cluster.get_shuffle_partitions(records.sparkSession)
    slice_bits = max(
        1, (_SLICES_PER_PARTITION * num_partitions // max(len(weights), 1)).bit_length()
    )
    key_hash = _key_hash(records[key])
    string_columns = (
        F.col(f"`{name.replace('`', '``')}`").cast("string") for name in records.columns
    )
    content_hash = F.xxhash64(*string_columns)
    shard_slice = F.struct(
        rendezvous_shard(records[key], weights).alias("shard"),
        F.shiftright(key_hash, 64 - slice_bits).alias("range"),
        *_split_hot_keys(records, key_hash, content_hash, num_partitions),
    )
    sliced_records = records.withColumns(
        {slice_col: shard_slice, sort_col: F.array(key_hash, content_hash)}
    )

    shard_window = Window.partitionBy(f"{slice_col}.shard").orderBy(slice_col)
    # Safe to broadcast: one row per slice, and the configuration bounds the number of slices.
    first_slots = (
        sliced_records.groupBy(slice_col)
        .agg(row_count().alias("rows"))
        .select(
            slice_col,
            (F.sum("rows").over(shard_window) - F.col("rows")).alias(first_slot_col),
        )
    )
    row_number = F.row_number().over(Window.partitionBy(slice_col).orderBy(sort_col))
    return (
        sliced_records.join(F.broadcast(first_slots), slice_col)
        .withColumn("shard", F.col(f"{slice_col}.shard"))
        .withColumn("slot", F.col(first_slot_col) + row_number - 1)
        .drop(sort_col, first_slot_col, slice_col)
    )


def write_shards(
    records: DataFrame, weights: Mapping[int, float], path: str, key: str = "doc_id"
) -> None:
    """Write the records to a new directory, as Parquet files ``shard=<n>/...`` sorted by slot."""
    sharded_records = assign_shards(records, weights, key).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_records.write.partitionBy("shard").parquet(path)


def find_shard_moves(
    records: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the ``key``, ``from_shard`` and ``to_shard`` of each row that resharding moves."""
    return records.select(
        records[key].alias("key"),
        rendezvous_shard(records[key], old_weights).alias("from_shard"),
        rendezvous_shard(records[key], new_weights).alias("to_shard"),
    ).filter(F.col("from_shard") != F.col("to_shard"))


def _split_hot_keys(
    records: DataFrame, key_hash: Column, content_hash: Column, num_partitions: int
) -> list[Column]:
    """Return extra slice fields that split each hot key while preserving the overall row order.

    A hot key has more rows than the average partition, so there are fewer hot keys than partitions.
    """
    rows_per_partition = math.ceil(records.count() / num_partitions)
    key_counts = records.groupBy(key_hash).agg(row_count().alias("rows"))
    hot_key_counts = dict(
        key_counts.filter(F.col("rows") > rows_per_partition).collect()
    )
    if not hot_key_counts:
        return []
    hot_hashes = F.lit(list(hot_key_counts)).cast("array<long>")
    bits_per_key = F.lit(
        [
            (_SLICES_PER_PARTITION * count // rows_per_partition).bit_length()
            for count in hot_key_counts.values()
        ]
    )
    split_bits = F.try_element_at(F.map_from_arrays(hot_hashes, bits_per_key), key_hash)
    # Non-hot keys have a null content range, so they sort before the next hot key.
    return [
        F.size(F.filter(hot_hashes, lambda hot_hash: hot_hash < key_hash)).alias(
            "hot_keys_before"
        ),
        F.call_function("shiftright", content_hash, 64 - split_bits).alias(
            "content_range"
        ),
    ]


def _key_hash(key: Column) -> Column:
    return F.xxhash64(key.cast("string"))
