"""Audit a web archive replica using Merkle trees (Merkle, 1987).

The leaves are records, keyed by offset. The levels above are fixed offset ranges, files, file
buckets, and a single root. Because the ranges are fixed, corruption in one does not affect the
hashes of the others. Each replica is hashed where it is stored. An audit then compares the two
roots and descends only into nodes that differ.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkreel.llm.frames import matching, saved

# Offset bits dropped at each range level, giving ranges of 64 KiB, 4 MiB, and the whole file.
_RANGE_BITS = (16, 6, 41)
_FILE_BUCKETS = 4096
FILE_LEVEL = len(_RANGE_BITS)
ROOT_LEVEL = FILE_LEVEL + 2
_NODE_COLUMNS = ["archive", "position", "digest"]
_DETAIL_COLUMNS = ["length", "readable", "record_id", "target_uri"]


@dataclass(frozen=True)
class MerkleTree:
    """A replica's Merkle tree, stored as one table per level.

    Keep the original archive's tree as its manifest.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, records: DataFrame, folder: str) -> "MerkleTree":
        """Build a tree from the output of `warc.split_records` and write it to a new folder.

        A node's digest covers its level and its children's sorted names, positions and digests.
        Offset ranges limit the children per node, which bounds task memory regardless of file size.
        """
        tree = cls(records.sparkSession, folder)
        nodes = records.select(
            "archive", F.col("offset").alias("position"), "digest", *_DETAIL_COLUMNS
        )
        for level in range(ROOT_LEVEL):
            nodes.write.parquet(tree._path(level))
            child = F.struct("archive", "position", "digest")
            children_json = F.to_json(F.sort_array(F.collect_set(child)))
            nodes = (
                tree.level(level)
                .groupBy(_parent_key(level).alias("parent"))
                .agg(
                    F.unhex(
                        F.sha2(F.concat(F.lit(f"{level}:"), children_json), 256)
                    ).alias("digest")
                )
                .select("parent.*", "digest")
            )
        nodes.write.parquet(tree._path(ROOT_LEVEL))
        return tree

    def level(self, level: int) -> DataFrame:
        """Read a level's nodes (``archive``, ``position``, ``digest``). Level 0 holds the records."""
        return self.spark.read.parquet(self._path(level))

    def root(self) -> str | None:
        """Return the hex root digest, which covers the whole replica, or None if it is empty."""
        root_row = self.level(ROOT_LEVEL).first()
        return root_row["digest"].hex() if root_row else None

    def _path(self, level: int) -> str:
        return f"{self.folder}/level-{level}"


def audit(original: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return one row per difference from the original, or no rows if the replica is intact.

    ``finding`` is ``altered`` (different bytes at the record's offset), ``missing``, ``moved``
    (the record is intact at another offset) or ``unexpected`` (no original record starts at that
    offset). Each row has the ``archive``, the original's ``offset``, ``length``, ``record_id`` and
    ``target_uri``, and the ``replica_offset``, ``replica_length`` and ``replica_readable``.

    Identical records within a file are paired in offset order. Every record of a missing file is
    reported as missing, and an empty replica is compared like any other. An archive listed twice
    is deduplicated, and archive names are compared with null-safe equality.
    """
    original_leaves, replica_leaves = find_differing_nodes(original, replica, level=0)
    occurrence = F.row_number().over(
        Window.partitionBy("archive", "digest").orderBy("position")
    )
    joined_by_digest = _join_leaves(
        original_leaves, replica_leaves, F.struct("archive", "digest", occurrence)
    )
    is_matched = F.col("original").isNotNull() & F.col("replica").isNotNull()
    moved = joined_by_digest.filter(is_matched).withColumn("finding", F.lit("moved"))

    original_only = joined_by_digest.filter(F.isnull("replica")).select("original.*")
    replica_only = joined_by_digest.filter(F.isnull("original")).select("replica.*")
    finding = (
        F.when(is_matched, "altered")
        .when(F.isnull("replica"), "missing")
        .otherwise("unexpected")
    )
    joined_by_position = _join_leaves(
        original_only, replica_only, F.struct("archive", "position")
    )
    return moved.unionByName(joined_by_position.withColumn("finding", finding)).select(
        F.coalesce("original.archive", "replica.archive").alias("archive"),
        "finding",
        F.col("original.position").alias("offset"),
        "original.length",
        F.coalesce("original.record_id", "replica.record_id").alias("record_id"),
        F.coalesce("original.target_uri", "replica.target_uri").alias("target_uri"),
        F.col("replica.position").alias("replica_offset"),
        F.col("replica.length").alias("replica_length"),
        F.col("replica.readable").alias("replica_readable"),
    )


def find_differing_nodes(
    original: MerkleTree, replica: MerkleTree, level: int
) -> tuple[DataFrame, DataFrame]:
    """Compare the trees top-down and return the original-only and replica-only nodes at ``level``.

    At `FILE_LEVEL`, these identify the files that need to be copied again.
    """
    if original.root() == replica.root():
        return original.level(level).limit(0), replica.level(level).limit(0)
    parent_keys = None
    for current_level in range(ROOT_LEVEL, level - 1, -1):
        nodes_by_tree = [
            tree.level(current_level).withColumn("is_replica", F.lit(tree is replica))
            for tree in (original, replica)
        ]
        nodes = nodes_by_tree[0].unionByName(nodes_by_tree[1])
        if parent_keys is not None:
            nodes = matching(nodes, _parent_key(current_level), parent_keys)
        diff = (
            nodes.distinct()
            .withColumn(
                "holders", F.count("*").over(Window.partitionBy(*_NODE_COLUMNS))
            )
            .filter(F.col("holders") == 1)
            .drop("holders")
        )
        parent_keys = diff.select(F.struct("archive", "position")).distinct()
    diff = saved(diff)
    original_only = diff.filter(~F.col("is_replica"))
    replica_only = diff.filter("is_replica")
    return original_only.drop("is_replica"), replica_only.drop("is_replica")


def _parent_key(level: int) -> Column:
    """Return the parent's ``archive`` and ``position`` as a struct, for a node at ``level``."""
    if level < FILE_LEVEL:
        archive = F.col("archive")
        position = F.shiftright("position", _RANGE_BITS[level])
    elif level == FILE_LEVEL:
        archive = F.lit("")
        position = F.pmod(F.xxhash64("archive"), F.lit(_FILE_BUCKETS))
    else:
        archive = F.lit("")
        position = F.lit(0).cast("long")
    return F.struct(archive.alias("archive"), position.alias("position"))


def _join_leaves(
    original_leaves: DataFrame, replica_leaves: DataFrame, key: Column
) -> DataFrame:
    """Full outer join the leaves on ``key``, returning ``original`` and ``replica`` structs."""
    leaf = F.struct(*_NODE_COLUMNS, *_DETAIL_COLUMNS)
    left = original_leaves.select(key.alias("key"), leaf.alias("original"))
    right = replica_leaves.select(key.alias("key"), leaf.alias("replica"))
    return left.join(right, "key", "full").drop("key")
