"""Exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

`prefix_routing` assigns candidate documents to shared buckets (the ``home`` column), and
`prefix_filter` joins them within each bucket. Skewed buckets are split into blocks. Each task
processes one *tile* (a pair of blocks), so it never holds more than two blocks, regardless of the
number of near duplicates.

Texts are tokenized with `Words.between_spaces` and never truncated. A text shorter than the shingle
width forms a single shingle. A null text or one without words has no shingles and matches nothing,
not even its exact duplicates. Rows with null or duplicate ids are treated as separate documents.
Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import row_count
from linkreel.graph.components import connected_components
from linkreel.llm.frames import (
    prepare_lookup_table,
    matching,
    saved,
    unique_column_name,
)
from linkreel.llm.prefix_filter import (
    PrefixIndex,
    SimilarityConfig,
    build_ordered_shingle_sets,
)
from linkreel.llm.prefix_routing import JoinPlan, first_by_id, plan_join, text_digest

# Fixed overhead added to each document's text size. This also limits the documents per block.
_BYTES_PER_DOCUMENT = 2048

# Takes a tile's prefix index, its rows, and the required match counts for its first block's rows.
_TileJoin = Callable[[PrefixIndex, pa.Table, list[int]], pa.Table]


def find_similar_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, or null if all are null.
    Documents already known to be connected are not compared, so cost is linear in group size.
    """
    return _assign_components(documents, config).select(
        "doc_id", "n_shingles", "component_id"
    )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    A text is identified by the smallest id among its exact duplicates. Pairs have ``left_id``,
    ``right_id`` and ``jaccard`` columns; the mapping has a ``doc_id`` and ``text_id`` per input row.
    """
    plan = plan_join(documents, config)
    assignments = _assign_blocks(plan.visits, config)
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    schema = "left long, right long, left_id long, right_id long, jaccard double"
    pairs = _join_tiles(
        assignments, all_blocks, plan, config, _find_all_links, schema
    ).select(
        F.array_sort(F.array("left", "right")).alias("nodes"),
        F.array_sort(F.array("left_id", "right_id")).alias("ids"),
        "jaccard",
    )
    left = F.col("ids")[0].alias("left_id")
    right = F.col("ids")[1].alias("right_id")
    membership = plan.members.select("doc_id", F.col("node_doc_id").alias("text_id"))
    return pairs.distinct().select(left, right, "jaccard"), membership


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_similar_groups`.

    All columns are preserved. If several rows share that id, an arbitrary one is kept.
    """
    members = _assign_components(documents, config)
    duplicates = members.filter(F.col("row") != F.col("component_row"))
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )
    duplicate_keys = saved(
        duplicates.groupBy(F.struct("doc_id", "digest").alias("key")).agg(
            F.max(F.col("node") == F.col("component_row")).alias("has_kept_text"),
            F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(
                "has_kept_id"
            ),
        )
    )
    deduplicated = matching(documents, key, duplicate_keys.select("key"), "left_anti")

    # The anti join also drops a representative whose id and text match a duplicate. Restore one row.
    restore_keys = duplicate_keys.filter("has_kept_text AND has_kept_id").select("key")
    if restore_keys.isEmpty():
        return deduplicated
    key_col = unique_column_name(documents, "key")
    restored = (
        matching(documents, key, restore_keys)
        .withColumn(key_col, key)
        .dropDuplicates([key_col])
    )
    return deduplicated.union(restored.drop(key_col))


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the join plan's members with their group's ``component_id`` and ``component_row``."""
    plan = plan_join(documents, config)
    nodes = plan.visits.select("node", "node_doc_id").distinct()
    labelled = _compute_component_labels(plan, config).join(nodes, "node")
    representatives = labelled.groupBy("label").agg(
        first_by_id("node_doc_id", "node").alias("first")
    )
    components = labelled.join(prepare_lookup_table(representatives), "label").select(
        "node", "first"
    )
    return plan.members.join(
        prepare_lookup_table(components), "node", "left"
    ).withColumns(
        {
            "component_id": F.coalesce("first.doc_id", "node_doc_id"),
            "component_row": F.coalesce("first.row", "node"),
        }
    )


def _compute_component_labels(plan: JoinPlan, config: SimilarityConfig) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that has an edge."""

    def find_components(assignments: DataFrame, partner_blocks: Column) -> DataFrame:
        schema = "source long, target long"
        edges = _join_tiles(
            assignments, partner_blocks, plan, config, _find_spanning_links, schema
        )
        return connected_components(edges)

    # First pass: join each block with itself and adjacent blocks. This fully covers a two-block
    # bucket, and connects a group of near duplicates in a larger one with a linear number of tiles.
    assignments = _assign_blocks(plan.visits, config)
    block = F.col("block")
    n_blocks = F.col("blocks")
    adjacent_blocks = F.sequence(
        F.greatest(block - 1, F.lit(0)), F.least(block + 1, n_blocks - 1)
    )
    labels = saved(find_components(assignments, adjacent_blocks))

    skewed = _relabel(assignments.filter(F.col("blocks") > 2), "node", labels)
    unresolved, n_unresolved = cluster.materialize_with_count(
        _find_unresolved_buckets(skewed, config)
    )
    if not n_unresolved:
        return labels
    # Second pass: join rows outside a bucket's largest component against the whole bucket,
    # skipping the self-join of that component.
    in_largest = F.col("node") == F.col("largest")
    n_other = F.col("other_blocks")
    block = F.when(in_largest, n_other + _hash_salt(n_blocks - n_other)).otherwise(
        _hash_salt(n_other)
    )
    remaining = (
        skewed.drop("blocks")
        .join(prepare_lookup_table(unresolved), "home")
        .withColumn("block", block)
    )
    merges = find_components(
        remaining,
        F.sequence(F.lit(0), F.when(in_largest, n_other).otherwise(n_blocks) - 1),
    )
    return _relabel(labels, "label", merges).unionByName(merges).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = prepare_lookup_table(
        labels.select(F.col("node").alias(column), F.col("label").alias("new"))
    )
    joined = df.join(label_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def _find_unresolved_buckets(
    assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the buckets that contain more than one component.

    ``largest`` is the largest component, ``other_blocks`` is the number of blocks needed for the
    other components, and ``blocks`` is the total block count.
    """
    largest = F.max(F.struct("bytes", "node"))
    other_blocks = F.ceil((F.sum("bytes") - largest["bytes"]) / config.block_bytes)
    return (
        assignments.groupBy("home", "node")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("home")
        .agg(
            largest["node"].alias("largest"),
            other_blocks.alias("other_blocks"),
            (other_blocks + F.ceil(largest["bytes"] / config.block_bytes)).alias(
                "blocks"
            ),
        )
        .filter(F.col("other_blocks") > 0)
    )


def _assign_blocks(assignments: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop single-row buckets, then add each row's ``block`` and its bucket's ``blocks`` count."""
    sized = assignments.withColumn(
        "bytes", F.octet_length("text") + _BYTES_PER_DOCUMENT
    )
    buckets = (
        sized.groupBy("home")
        .agg(row_count().alias("visitors"), F.sum("bytes").alias("bytes"))
        .filter(F.col("visitors") > 1)
        .select(
            "home", F.least("visitors", F.ceil(F.col("bytes") / config.block_bytes))
        )
        .toDF("home", "blocks")
    )
    return sized.join(prepare_lookup_table(buckets), "home").withColumn(
        "block", _hash_salt(F.col("blocks"))
    )


def _hash_salt(n_salts: Column) -> Column:
    return F.pmod(F.xxhash64("text", "home"), n_salts)


def _join_tiles(
    assignments: DataFrame,
    partner_blocks: Column,
    plan: JoinPlan,
    config: SimilarityConfig,
    join_fn: _TileJoin,
    schema: str,
) -> DataFrame:
    """Replicate each row to one tile per partner block, then apply ``join_fn`` to each tile."""
    shingle_order = plan.order

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("block", "ascending"), ("node", "ascending"), ("text", "ascending")]
        )
        shingle_sets = build_ordered_shingle_sets(
            tile["text"].combine_chunks(), config.width, *shingle_order.value
        )
        n_probes = np.count_nonzero(
            tile["block"].to_numpy() == tile["block"][0].as_py()
        )
        return join_fn(
            PrefixIndex(shingle_sets, config),
            tile,
            tile["matches"][:n_probes].to_pylist(),
        )

    return (
        assignments.withColumn("partner", F.explode(partner_blocks))
        .select("home", "block", "partner", "node", "node_doc_id", "matches", "text")
        .groupBy("home", F.least("block", "partner"), F.greatest("block", "partner"))
        .applyInArrow(join_tile, schema)
    )


def _find_spanning_links(
    index: PrefixIndex, tile: pa.Table, matches: list[int]
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    labels = index.merged(matches, nodes)
    return pa.table(
        {"source": nodes[labels != nodes], "target": labels[labels != nodes]}
    )


def _find_all_links(index: PrefixIndex, tile: pa.Table, matches: list[int]) -> pa.Table:
    is_self_join = tile["block"][0] == tile["partner"][0]
    link_iter = index.all_links(
        matches, first_partner=0 if is_self_join else len(matches)
    )
    links = np.fromiter(
        link_iter, [("left", np.int64), ("right", np.int64), ("jaccard", np.float64)]
    )
    nodes = {side: tile["node"].take(links[side]) for side in ("left", "right")}
    ids = {
        f"{side}_id": tile["node_doc_id"].take(links[side])
        for side in ("left", "right")
    }
    return pa.table(nodes | ids | {"jaccard": links["jaccard"]})
