"""Plan a Jaccard self-join: select candidates, choose prefix lengths and assign join buckets.

1. A first pass over all texts counts shingles and words in fixed-size hash tables, which define
   the shingle order. In a large corpus only frequent shingles are distinguishable from collision
   noise. The rest are ordered by word frequency, which remains informative at any corpus size.
2. A second pass materializes each document's longest prefix. Identical texts are deduplicated into
   one *node*.
3. The prefixes' posting lists are counted, never collected. Nodes that share too few prefix
   shingles with others cannot match and are pruned; in a real corpus, this removes most nodes.
4. Each remaining node uses the prefix length with the lowest cost, given its posting lists.
5. Each posting list has a *home*, a join bucket keyed by the minimum hash of its nodes, and a node
   is routed to the homes of its lists. Two similar nodes share a list and therefore a home.
   Near-duplicates share most lists and have few homes, so a text is replicated a few times rather
   than once per shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel.functions.columns import let, row_count
from linkreel.llm import arrays, vectors
from linkreel.llm.frames import (
    select_id_and_text,
    prepare_lookup_table,
    matching,
    prepare_workers,
    saved,
    text_or_empty,
)
from linkreel.llm.prefix_filter import (
    SimilarityConfig,
    deduplicate_shingles,
    build_ordered_shingle_sets,
)
from linkreel.llm.words import Words

_WORD_COUNTERS = 1 << 18
# ``shortest`` is the 1-prefix length. ``certain`` is the minimum prefix overlap with a similar set.
_PREFIXES_SCHEMA = "doc_id long, digest binary, n_shingles long, shortest long, certain long, prefix array<long>"


@dataclass(frozen=True)
class JoinPlan:
    """Routing plan for a Jaccard self-join.

    ``members`` has a ``row`` id for each input row, with its ``doc_id``, ``digest`` and
    ``n_shingles``. Its ``node`` is the canonical row for that text: the one with the smallest
    document id, ``node_doc_id``. ``visits`` has one row per ``node`` and ``home``, with
    ``node_doc_id``, the ``text`` and the required number of prefix ``matches``. ``order`` holds the
    lookup tables for `build_ordered_shingle_sets`.
    """

    members: DataFrame
    visits: DataFrame
    order: Broadcast


def plan_join(documents: DataFrame, similarity: SimilarityConfig) -> JoinPlan:
    """Build the join plan. Only the texts of candidate documents are shuffled."""
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = select_id_and_text(documents).withColumn("digest", text_digest())
    order = spark.sparkContext.broadcast(_compute_shingle_order(texts, similarity))
    prefixes = saved(
        texts.mapInArrow(
            partial(_extract_prefixes, similarity, order), _PREFIXES_SCHEMA
        ).withColumn("row", F.monotonically_increasing_id())
    )
    members = _with_canonical_nodes(prefixes)
    node_plans = saved(
        _plan_candidate_nodes(members.filter(F.col("row") == F.col("node")))
    )
    candidates = saved(
        matching(texts.drop("doc_id"), F.col("digest"), node_plans.select("digest"))
        .dropDuplicates(["digest"])
        .join(node_plans, "digest")
    )
    bucket_assignments = candidates.withColumn("home", F.explode("homes")).drop(
        "digest", "homes"
    )
    return JoinPlan(
        members.drop("prefix", "shortest", "certain"), bucket_assignments, order
    )


def text_digest() -> Column:
    """Return a 128-bit fingerprint of a document's text."""
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def first_by_id(doc_id_col: str, row_col: str) -> Column:
    """Aggregate to the ``doc_id`` and ``row`` of the record with the smallest id, nulls last."""
    return F.min(
        F.struct(
            F.isnull(doc_id_col),
            F.col(doc_id_col).alias("doc_id"),
            F.col(row_col).alias("row"),
        )
    )


def _with_canonical_nodes(prefixes: DataFrame) -> DataFrame:
    duplicates = prepare_lookup_table(
        prefixes.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_by_id("doc_id", "row").alias("first"), row_count().alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return prefixes.join(duplicates, "digest", "left").select(
        *prefixes.columns,
        F.coalesce("first.row", "row").alias("node"),
        F.coalesce("first.doc_id", "doc_id").alias("node_doc_id"),
    )


def _plan_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that may be similar to another, with their ``matches`` and ``homes``."""
    level = F.greatest(F.col("place") - F.col("shortest") + 2, F.lit(1))
    postings = nodes.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).select("shingle", "node", F.ceil(F.log2(level)).cast("byte").alias("log_level"))
    shared_shingles = saved(
        postings.groupBy("shingle")
        .agg((row_count() - 1).alias("others"), F.min(F.hash("node")).alias("home"))
        .filter(F.col("others") > 0)
    )
    lists_by_node = (
        postings.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("others", "home", "log_level"))).alias(
                "lists"
            )
        )
    )
    # A similar node appears in at least this many lists, so skipping one fewer cannot miss it.
    min_prefix_overlap = F.col("certain").cast("int")
    shortest_lists = F.slice("lists", 1, F.size("lists") - min_prefix_overlap + 1)
    return (
        lists_by_node.join(nodes.drop("prefix"), "node")
        .filter(F.size("lists") >= min_prefix_overlap)
        .select(
            "node",
            "node_doc_id",
            "digest",
            _choose_match_count(
                F.col("lists"), F.col("n_shingles"), min_prefix_overlap
            ).alias("matches"),
            F.array_distinct(shortest_lists["home"]).alias("homes"),
        )
    )


def _choose_match_count(
    list_stats: Column, set_size: Column, max_matches: Column
) -> Column:
    """Choose the required prefix match count, a power of two, with the lowest estimated cost.

    Requiring ``l`` matches scans every posting in the l-prefix's lists. Each candidate accounts for
    ``l`` of those postings, one of them from the 1-prefix, and costs a pass over the set to verify.
    """

    def count_postings(log_matches: Column) -> Column:
        list_sizes = F.filter(
            list_stats, lambda stats: stats["log_level"] <= log_matches
        )["others"]
        return F.aggregate(list_sizes, F.lit(0.0), lambda acc, size: acc + size)

    def estimate_costs(counts: Column) -> Column:
        return F.transform(
            counts, lambda count, i: count + set_size * F.least(count / 2**i, counts[0])
        )

    estimated_costs = let(
        F.transform(
            F.sequence(F.lit(0), F.length(F.bin(max_matches)) - 1), count_postings
        ),
        estimate_costs,
    )
    best_position = let(
        estimated_costs, lambda costs: F.array_position(costs, F.array_min(costs))
    )
    return (2 ** (best_position - 1)).cast("int")


def _compute_shingle_order(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle bucket counts in excess of the median, and word levels (four per doubling)."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_frequencies, similarity), vectors.BLOCK_SCHEMA
    )
    counts = vectors.reduce_blocks(
        partial_counts, similarity.counters + _WORD_COUNTERS, np.int64
    )
    shingle_counts, word_counts = np.split(counts, [similarity.counters])
    excess = (shingle_counts - np.median(shingle_counts)).clip(0, 2**31 - 1)
    return excess.astype(np.int32), (4 * np.log2(word_counts + 1)).astype(np.uint8)


def _count_frequencies(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(similarity.counters + _WORD_COUNTERS, np.int64)
    shingle_counts, word_counts = np.split(counts, [similarity.counters])
    for chunk in arrays.chunks(batches):
        words = Words.between_spaces(chunk["text"])
        shingles = np.concatenate(
            deduplicate_shingles(*words.shingles(similarity.width))
        )
        np.add.at(shingle_counts, shingles & len(shingle_counts) - 1, 1)
        np.add.at(word_counts, words.hashes.view(np.int64) & len(word_counts) - 1, 1)
    yield vectors.to_blocks(counts)


def _extract_prefixes(
    similarity: SimilarityConfig, order: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        shingle_sets = build_ordered_shingle_sets(
            chunk["text"], similarity.width, *order.value
        )
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        lengths = similarity.prefix_lengths(sizes, similarity.most_matches(sizes))
        shingles = np.concatenate(
            [shingle_set[:length] for shingle_set, length in zip(shingle_sets, lengths)]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "digest": chunk["digest"],
                "n_shingles": sizes,
                "shortest": similarity.prefix_lengths(sizes, 1),
                "certain": similarity.most_matches(similarity.least_overlap(sizes)),
                # A 48-bit hash is enough for routing: a collision only adds a bucket assignment.
                "prefix": arrays.to_list_array(
                    arrays.lengths_to_offsets(lengths), shingles >> 16 & 2**48 - 1
                ),
            }
        )
