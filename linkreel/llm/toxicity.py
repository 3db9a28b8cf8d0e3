"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013).

Features are binary indicators of hashed word n-grams and skip-grams. Learning rates are
per-coordinate, and L1 regularization keeps uninformative weights at exactly zero. Only non-zero
weights are stored, so the model is small and the hash space can be large enough to make
collisions rare.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel.llm import arrays
from linkreel.llm.frames import (
    select_id_and_text,
    prepare_lookup_table,
    prepare_workers,
    saved,
    text_or_empty,
)
from linkreel.llm.words import Words

DEFAULT_THRESHOLD = 0.3
# Word offsets for each feature type: unigrams, bigrams, and skip-grams that skip one or two words.
GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Prefix lengths in bytes for language-agnostic stemming, so that inflected forms share a weight.
STEM_BYTES = (5, 7)
_HASH_BITS = 48
# Reserved coordinate for the intercept, outside the range of feature hashes.
_BIAS_COORDINATE = -1
_STATE_SCHEMA = "coordinate long, z double, n double"


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters.

    Up to ``max_examples`` labelled ids are sampled by hash, and their texts are partitioned into
    shards of about ``shard_bytes``. In each of the ``mixings`` parameter-mixing rounds, every shard
    trains for ``epochs`` epochs from the shared state, and the resulting states are averaged.
    ``max_weights`` caps the size of the broadcast state.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    epochs: int = 4
    mixings: int = 3
    max_examples: int = 40_000
    shard_bytes: int = 4 << 20
    max_weights: int = 1 << 18

    def weights(
        self, coordinates: np.ndarray, z: np.ndarray, n: np.ndarray
    ) -> np.ndarray:
        """Compute closed-form weights from accumulated gradients ``z`` and squared gradients ``n``.

        The intercept is exempt from the L1 penalty; otherwise a small training set would leave
        every score at 0.5.
        """
        shrunk_z = z - np.clip(z, -self.l1, self.l1) * (coordinates != _BIAS_COORDINATE)
        return -shrunk_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted ``coordinates``, their non-zero ``weights`` and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, features = _extract_features(texts)
        weight_indices = self._index.get_indexer(features)
        stride = len(self.weights) + 1
        has_weight = weight_indices >= 0
        pair_keys = arrays.sorted_distinct(
            text_indices[has_weight] * stride + weight_indices[has_weight]
        )
        margins = np.bincount(
            pair_keys // stride, self.weights[pair_keys % stride], len(texts)
        )
        return _sigmoid(margins + self.bias)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.coordinates)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Fit the classifier on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The result is independent of input partitioning. Null ids and labels are ignored, an id with
    conflicting labels is treated as toxic, and rows are deduplicated. With no training examples,
    the model scores every text 0.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    examples = saved(
        select_id_and_text(documents)
        .join(prepare_lookup_table(sampled_labels), "doc_id")
        .distinct()
        .select("text", "toxic", F.xxhash64("doc_id", "text").alias("lot"))
    )
    total_bytes = examples.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    if not total_bytes:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf)

    num_shards = math.ceil(total_bytes / config.shard_bytes)
    state = pd.DataFrame({"z": [], "n": []}, pd.Index([], np.int64))
    for _ in range(config.mixings):
        broadcast_state = spark.sparkContext.broadcast(state)
        averaged_state = (
            examples.groupBy(F.pmod("lot", F.lit(num_shards)))
            .applyInArrow(
                lambda shard: _train_shard(shard, broadcast_state.value, config),
                _STATE_SCHEMA,
            )
            .groupBy("coordinate")
            .agg(
                *(
                    (F.sum(name) / num_shards).cast("float").alias(name)
                    for name in ("z", "n")
                )
            )
            .orderBy(
                F.col("coordinate") != _BIAS_COORDINATE,
                F.desc(F.abs("z")),
                "coordinate",
            )
            .limit(config.max_weights)
        )
        state = (
            averaged_state.toArrow()
            .to_pandas()
            .set_index("coordinate")
            .astype(float)
            .sort_index()
        )

    weights = config.weights(state.index, state["z"], state["n"])
    bias = float(weights.pop(_BIAS_COORDINATE))
    weights = weights[weights != 0]
    return ToxicityModel(weights.index.to_numpy(), weights.to_numpy(), bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each input row.

    The score is computed from the full text alone; null or empty text gets the intercept-only
    score. Rows with a null or duplicate id are scored independently. Other columns are ignored,
    and empty input yields an empty result.
    """
    score = _build_score_column(documents.sparkSession, model)
    return select_id_and_text(documents).select("doc_id", score.alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose `score_toxicity` is below the threshold, preserving all columns."""
    return documents.where(
        _build_score_column(documents.sparkSession, model) < threshold
    )


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows in arrays.iter_text_slices(texts):
            scores[rows] = broadcast_model.value.scores(texts[rows])
        return pa.array(scores)

    return predict_toxicity(text_or_empty())


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index (ascending) and hashed coordinate of each feature occurrence."""
    words = Words.of_letters(texts)
    feature_groups = [
        (words.grams(offsets), words.remaining > offsets[-1])
        for offsets in GRAM_OFFSETS
    ]
    feature_groups += map(words.stems, STEM_BYTES)
    hashes, is_valid = map(np.column_stack, zip(*feature_groups))
    text_indices = np.repeat(words.owners, is_valid.sum(axis=1))
    return text_indices, (hashes[is_valid] >> 64 - _HASH_BITS).view(np.int64)


def _train_shard(shard: pa.Table, state: pd.DataFrame, config: FtrlConfig) -> pa.Table:
    """Run online FTRL over one shard for the configured epochs and return the updated state."""
    shard = shard.sort_by("lot")
    feature_sets = []
    for chunk in arrays.chunks(shard.to_batches()):
        text_indices, features = _extract_features(chunk["text"])
        splits = np.searchsorted(text_indices, np.arange(1, len(chunk)))
        feature_sets += [
            np.append(arrays.sorted_distinct(coords), _BIAS_COORDINATE)
            for coords in np.split(features, splits)
        ]

    # Skip new features that occur in only one example, since they could only overfit to it.
    coordinates = arrays.sorted_distinct(
        np.concatenate(
            [_find_repeated_values(feature_sets), state.index, [_BIAS_COORDINATE]]
        )
    )
    state = state.reindex(coordinates, fill_value=0.0)
    examples = [
        idx[idx >= 0].astype(np.int32)
        for idx in map(state.index.get_indexer, feature_sets)
    ]
    del feature_sets
    arrays.release_unused_memory()
    z = state["z"].to_numpy(copy=True)
    n = state["n"].to_numpy(copy=True)
    for _ in range(config.epochs):
        for indices, label in zip(examples, shard["toxic"].to_pylist()):
            old_n = n[indices]
            weights = config.weights(coordinates[indices], z[indices], old_n)
            gradient = _sigmoid(weights.sum()) - label
            n[indices] = new_n = old_n + gradient * gradient
            z[indices] += (
                gradient - weights * (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha
            )
    keep_mask = (np.abs(z) > config.l1 / 4) | (coordinates == _BIAS_COORDINATE)
    return pa.table(
        {"coordinate": coordinates[keep_mask], "z": z[keep_mask], "n": n[keep_mask]}
    )


def _find_repeated_values(feature_sets: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(feature_sets)
    values.sort()
    is_run_start = arrays.run_start_mask(values)
    return values[1:][is_run_start[:-1] & ~is_run_start[1:]]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))
