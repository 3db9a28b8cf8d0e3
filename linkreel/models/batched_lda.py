"""Online latent Dirichlet allocation (Hoffman, Blei and Bach, 2010) on batches of documents.

MLlib infers topic distributions one document at a time, repeating the work whenever a pass samples
a document again. Here, each task deduplicates an Arrow batch and vectorises inference over it. The
random draws and updates are the same, so the model matches ``LDA.fit`` up to rounding error.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.models.topic_inference import (
    Documents,
    accumulate_sufficient_stats,
    dirichlet_expectation,
    prior_newton_step,
)

# Topic distributions are initialised from a gamma distribution with this shape and a mean of 1.
_INIT_GAMMA_SHAPE = 100.0


def fit(lda: LDA, df: DataFrame) -> LocalLDAModel:
    """Fit a model on sparse vectors, equivalent to ``lda.fit(df)`` with the online optimizer."""
    spark = df.sparkSession
    sample_rate = lda.getSubsamplingRate()
    cluster.ship_package(spark)
    initial_model = lda.fit(cluster.checkpoint(df.limit(1)), {lda.maxIter: 0})
    topics, prior = (
        initial_model.topicsMatrix().toArray().T,
        initial_model.estimatedDocConcentration(),
    )
    prior, num_topics = prior.toArray(), lda.getK()
    topic_concentration = lda.extractParamMap().get(
        lda.topicConcentration, 1 / num_topics
    )

    documents = _prepare_documents(df, lda.getFeaturesCol())
    partition_ids = range(documents.rdd.getNumPartitions())
    seeds = _generate_pass_seeds(spark, lda.getSeed())
    num_updates = 0
    for _ in range(lda.getMaxIter()):
        sampled_df = documents.sample(True, sample_rate, next(seeds))
        if sampled_df.isEmpty():
            continue
        seed, num_updates = next(seeds), num_updates + 1
        initial_gamma = np.array(
            [
                _init_topic_distribution(spark, seed + i, num_topics)
                for i in partition_ids
            ]
        )
        word_weights = np.array(
            [np.exp(dirichlet_expectation(topic)) for topic in topics]
        )
        stats = _compute_sufficient_stats(
            sampled_df, initial_gamma, word_weights, prior
        )
        if not stats[0, -1]:
            continue
        step_size = (lda.getLearningOffset() + num_updates) ** -lda.getLearningDecay()
        topics = (1 - step_size) * topics + step_size * (
            stats[:, :-2] * word_weights / sample_rate + topic_concentration
        )
        updated_prior = prior + step_size * prior_newton_step(
            prior, stats[:, -2] / stats[:, -1]
        )
        if lda.getOptimizeDocConcentration() and (updated_prior > 0).all():
            prior = updated_prior
    return _to_mllib_model(spark, lda, topics, prior, topic_concentration)


def _prepare_documents(df: DataFrame, features_col: str) -> DataFrame:
    vector = F.unwrap_udt(features_col)
    return cluster.checkpoint(
        df.select(
            F.monotonically_increasing_id().alias("number"),
            F.spark_partition_id().alias("part"),
            vector.alias("vector"),
        ).select("number", "part", "vector.indices", "vector.values")
    )


def _compute_sufficient_stats(
    sampled_df: DataFrame,
    initial_gamma: np.ndarray,
    word_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Aggregate `accumulate_sufficient_stats` over sampled documents with any positive weight."""
    sc = sampled_df.sparkSession.sparkContext
    shape = (len(word_weights), word_weights.shape[1] + 2)
    broadcast_weights = sc.broadcast(np.ascontiguousarray(word_weights.T))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(shape)
        for batch in batches:
            doc_ids = batch["number"].to_numpy()
            offsets = batch["indices"].offsets.to_numpy()
            _, first_indices, counts = np.unique(
                doc_ids, return_index=True, return_counts=True
            )
            features, values = (
                batch[name].values.to_numpy() for name in ("indices", "values")
            )
            starts = offsets[first_indices]
            lengths = np.diff(offsets)[first_indices]
            documents = Documents(
                features.astype(np.intp), values, starts, lengths, counts
            )
            gamma = initial_gamma[batch["part"].to_numpy()[first_indices]]
            accumulate_sufficient_stats(
                stats, documents, gamma, broadcast_weights.value, prior
            )
        nonzero_cols = np.flatnonzero(stats.any(axis=0))
        yield pa.record_batch(
            {"sums": [np.vstack([nonzero_cols, stats[:, nonzero_cols]]).tobytes()]}
        )

    # Limit the partition count because each task's statistics can be as large as the model.
    nonempty_df = sampled_df.filter(F.array_max("values") > 0).coalesce(
        2 * sc.defaultParallelism
    )
    partition_stats = nonempty_df.mapInArrow(
        aggregate_partition, "sums binary"
    ).rdd.map(lambda row: np.frombuffer(row.sums).reshape(shape[0] + 1, -1))
    try:
        sparse_totals = partition_stats.treeReduce(_add_sparse_matrices)
    finally:
        broadcast_weights.destroy()
    totals = np.zeros(shape)
    totals[:, sparse_totals[0].astype(np.intp)] = sparse_totals[1:]
    return totals


def _add_sparse_matrices(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add two sparse matrices that store their column indices in the first row."""
    columns = np.union1d(first[0], second[0])
    total = np.zeros((len(first), len(columns)))
    total[0] = columns
    for matrix in (first, second):
        total[1:, np.searchsorted(columns, matrix[0])] += matrix[1:]
    return total


def _generate_pass_seeds(spark: SparkSession, seed: int) -> Iterator[int]:
    """Yield MLlib's seed sequence, skipping the seed used to initialise the topics."""
    rng = spark._jvm.java.util.Random(seed)
    rng.nextLong()
    while True:
        yield rng.nextLong()


def _init_topic_distribution(
    spark: SparkSession, seed: int, num_topics: int
) -> list[float]:
    distributions = spark._jvm.breeze.stats.distributions
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")(seed)
    gamma_dist = distributions.Gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    return [
        float(sample) for sample in gamma_dist.sample(num_topics).mkString(" ").split()
    ]


def _to_mllib_model(
    spark: SparkSession,
    lda: LDA,
    topics: np.ndarray,
    prior: np.ndarray,
    topic_concentration: float,
) -> LocalLDAModel:
    """Wrap the fitted parameters in an MLlib model that loads and runs without this package."""
    sc = spark.sparkContext
    jvm_spark = spark._jvm.org.apache.spark
    num_topics, num_features = topics.shape
    matrix = Matrices.dense(num_features, num_topics, topics.ravel())
    doc_concentration = Vectors.dense(prior)
    java_model = callJavaFunc(
        sc,
        jvm_spark.mllib.clustering.LocalLDAModel,
        *(matrix, doc_concentration, topic_concentration, _INIT_GAMMA_SHAPE),
    )
    model = LocalLDAModel(
        jvm_spark.ml.clustering.LocalLDAModel(
            lda.uid, num_features, java_model, spark._jsparkSession
        )
    )
    return lda._copyValues(model)
