"""Detect re-uploads by finding videos with near-duplicate titles and descriptions.

Videos with identical word sets are deduplicated into one *text* before comparison. MinHash LSH
(Broder, 1997) generates candidate text pairs, and each is verified against the full word sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import text
from linkreel.functions.columns import prevent_inlining, row_count
from linkreel.graph.components import connected_components
from linkreel.graph.edges import describe_groups
from linkreel.inputs import Inputs
from linkreel.operators.skew import block_join, salted_join


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with ``bands`` keys per text, each built from ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, false_negative_rate: float = 0.001
    ) -> "Banding":
        """Choose a banding that meets the false negative rate for pairs at the threshold.

        More similar pairs are missed less often. Longer bands reduce false positives, so this uses
        the most rows for which a single band still matches a pair at the threshold 15% of the time.
        """
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        threshold = min(threshold, 0.95)
        rows = max(1, math.floor(math.log(0.15, threshold)))
        return cls(math.ceil(math.log(false_negative_rate, 1 - threshold**rows)), rows)

    def keys(self, words: Column) -> Column:
        """Compute the LSH band keys of a non-empty word set."""
        seeds = np.random.default_rng(0).integers(
            2**64, size=(self.bands, self.rows), dtype="u8"
        )

        @F.arrow_udf("array<long>")
        def compute_band_keys(word_hashes: pa.Array) -> pa.Array:
            hashes = word_hashes.flatten().to_numpy().view("u8")
            offsets = word_hashes.offsets.to_numpy()
            starts = offsets[:-1] - offsets[0]
            keys = np.zeros((len(seeds), len(starts)), "u8")
            for (band, _), seed in np.ndenumerate(seeds):
                keys[band] = _mix64(
                    keys[band] ^ np.minimum.reduceat(_mix64(hashes ^ seed), starts)
                )
            key_offsets = np.arange(0, keys.size + 1, len(seeds), dtype="i4")
            return pa.ListArray.from_arrays(key_offsets, keys.T.ravel().view("i8"))

        return compute_band_keys(F.transform(words, lambda word: F.xxhash64(word)))


def near_duplicate_videos(
    spark: SparkSession, location: str, threshold: float = 0.8
) -> DataFrame:
    """Find likely re-uploads: collected video pairs with near-duplicate titles and descriptions."""
    return find_similar_pairs(_load_collected_videos(spark, location), threshold)


def reupload_groups(
    spark: SparkSession, location: str, threshold: float = 0.8
) -> DataFrame:
    """Group likely re-uploads among the collected videos, returning one row per video."""
    return find_similar_groups(_load_collected_videos(spark, location), threshold)


def find_similar_pairs(videos: DataFrame, threshold: float) -> DataFrame:
    """Find video pairs whose word sets have a Jaccard ``similarity`` of at least ``threshold``."""
    fingerprints, texts = _fingerprint_texts(videos)
    bands = _find_shared_bands(texts, threshold)
    candidates = _find_candidate_pairs(bands, bands, threshold).filter(
        F.col("text") < F.col("other_text")
    )
    near_matches = _verified(candidates, texts, threshold)
    exact_matches = texts.filter(F.col("copies") > 1).select(
        "text", F.col("text").alias("other_text"), F.lit(1.0).alias("similarity")
    )
    video = F.struct("video_id", "channel_id")
    left = cluster.checkpoint(
        block_join(
            fingerprints.select("text", video.alias("a")),
            near_matches.unionByName(exact_matches),
            ["text"],
        )
    )
    right = fingerprints.select(F.col("text").alias("other_text"), video.alias("b"))
    id_a = F.col("a.video_id")
    id_b = F.col("b.video_id")
    same_channel = F.coalesce(
        F.col("a.channel_id") == F.col("b.channel_id"), F.lit(False)
    )
    return (
        block_join(left, right, ["other_text"])
        .filter((F.col("text") != F.col("other_text")) | (id_a < id_b))
        .select(
            F.least(id_a, id_b).alias("video_a"),
            F.greatest(id_a, id_b).alias("video_b"),
            "similarity",
            same_channel.alias("same_channel"),
        )
    )


def find_similar_groups(videos: DataFrame, threshold: float) -> DataFrame:
    """Assign each video with a near duplicate to its connected component in the similarity graph.

    A text with ``n`` exact or near copies yields ``n`` rows and a few comparisons per row, rather
    than ``n^2 / 2`` pairs. Texts in each LSH bucket are first compared with one representative.
    Only texts still outside the bucket's largest component are then compared with the rest.
    """
    fingerprints, texts = _fingerprint_texts(videos)
    bands = _find_shared_bands(texts, threshold)

    def build_edges(proposed: DataFrame) -> DataFrame:
        return _verified(proposed, texts, threshold).select("text", "other_text")

    def assign_labels(df: DataFrame, components: DataFrame) -> DataFrame:
        labelled = salted_join(df, components.toDF("text", "label"), ["text"], "left")
        return labelled.withColumn("label", F.coalesce("label", "text"))

    representatives = bands.groupBy("band").agg(F.min("text").alias("other_text"))
    candidates = salted_join(
        bands.select("band", "text"), representatives, ["band"]
    ).drop("band")
    edges = build_edges(
        candidates.filter(F.col("text") != F.col("other_text")).distinct()
    )
    components, _ = cluster.materialize_with_count(
        connected_components(edges.toDF("source", "target"))
    )

    bands = cluster.checkpoint(assign_labels(bands, components))
    edges = build_edges(_find_cross_group_candidates(bands, threshold))
    edges, edge_count = cluster.checkpoint_with_count(edges)
    if edge_count:
        components = connected_components(
            components.union(edges).toDF("source", "target")
        )
    labelled = assign_labels(fingerprints, components).select(
        F.col("video_id").alias("node"), "label"
    )
    return describe_groups(labelled, "group").filter(F.col("group_size") > 1)


def _load_collected_videos(spark: SparkSession, location: str) -> DataFrame:
    return Inputs.open(spark, location).current_hits(
        "title", "description", "channel_id"
    )


def _fingerprint_texts(videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return videos with their ``text`` fingerprint, and distinct texts with their ``words``."""
    words = prevent_inlining(text.word_set(F.col("title"), F.col("description")))
    fingerprint = F.unhex(F.substring(F.sha2(F.array_join("words", " "), 256), 1, 32))
    hashed = cluster.checkpoint(
        videos.select("video_id", "channel_id", words.alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("text", fingerprint)
    )
    texts = hashed.groupBy("text").agg(
        F.first("words").alias("words"), row_count().alias("copies")
    )
    return hashed.drop("words"), cluster.checkpoint(texts)


def _find_shared_bands(texts: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``text`` and ``band`` key that it shares with another text.

    ``size`` is the size of the word set, and ``earlier`` lists the text's smaller shared band keys.
    """
    cluster.ship_package(texts.sparkSession)
    keys = Banding.for_threshold(threshold).keys(F.col("words")).alias("keys")
    signatures = texts.select("text", F.size("words").alias("size"), keys)
    banded, banded_count = cluster.materialize_with_count(
        signatures.select(F.explode("keys").alias("band"), "text", "size")
    )
    shared_bands = (
        banded.groupBy("band").count().filter(F.col("count") > 1).select("band")
    )
    bands_by_text = cluster.checkpoint(
        salted_join(
            banded, shared_bands, ["band"], "left_semi", fact_count=banded_count
        )
        .groupBy("text", "size")
        .agg(F.sort_array(F.collect_set("band")).alias("bands"))
    )
    return bands_by_text.select(
        "*", F.posexplode("bands").alias("place", "band")
    ).select(
        "band", "text", "size", F.slice("bands", 1, F.col("place")).alias("earlier")
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Pair texts passing the size filter, using only their first shared band to avoid duplicates."""
    renamed = right.toDF(
        *(name if name == "band" else f"other_{name}" for name in right.columns)
    )
    size_ratio = F.least("size", "other_size") / F.greatest("size", "other_size")
    is_first_band = ~F.arrays_overlap("earlier", "other_earlier")
    return block_join(left, renamed, ["band"]).filter(
        (size_ratio >= threshold) & is_first_band
    )


def _find_cross_group_candidates(bands: DataFrame, threshold: float) -> DataFrame:
    """Run `_find_candidate_pairs` on texts with different ``label`` values.

    The largest group in each LSH bucket is never self-joined.
    """
    largest_groups = (
        bands.groupBy("band", "label")
        .count()
        .groupBy("band")
        .agg(
            F.max(F.struct("count", "label")).label.alias("largest"),
            row_count().alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    mixed_bands = cluster.checkpoint(
        salted_join(bands, largest_groups.drop("groups"), ["band"])
    )
    smaller_groups = mixed_bands.filter(F.col("label") != F.col("largest"))
    is_canonical_order = (F.col("other_label") == F.col("largest")) | (
        F.col("label") < F.col("other_label")
    )
    return _find_candidate_pairs(smaller_groups, mixed_bands, threshold).filter(
        is_canonical_order
    )


def _verified(proposed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Compute exact Jaccard ``similarity`` for candidate pairs and drop those below ``threshold``."""
    word_sets = texts.select("text", "words")
    pairs_with_words = salted_join(
        salted_join(proposed.select("text", "other_text"), word_sets, ["text"]),
        word_sets.toDF("other_text", "other_words"),
        ["other_text"],
    )
    intersection_size = prevent_inlining(
        F.size(F.array_intersect("words", "other_words"))
    )
    similarity = F.col("shared") / (
        F.size("words") + F.size("other_words") - F.col("shared")
    )
    return (
        pairs_with_words.withColumn("shared", intersection_size)
        .select("text", "other_text", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function using the SplitMix64 multipliers."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
