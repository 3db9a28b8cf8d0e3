"""Topic modelling of collected videos with latent Dirichlet allocation."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import text
from linkreel.functions.columns import row_count
from linkreel.inputs import Inputs
from linkreel.models import batched_lda

# Every task holds the topics-by-features matrix in memory. Feature hashing keeps its size fixed
# without truncating the vocabulary.
DEFAULT_NUM_FEATURES = 1 << 16

_NUM_TOP_WORDS = 10


def video_topics(
    spark: SparkSession,
    location: str,
    topics: int = 20,
    features: int = DEFAULT_NUM_FEATURES,
    model_path: str | None = None,
) -> DataFrame:
    """Return each collected video's topic distribution, with the top words of each topic."""
    videos = Inputs.open(spark, location).current_hits("title", "description", "tags")
    return fit_topic_distributions(videos, topics, features, model_path=model_path)


def fit_topic_distributions(
    videos: DataFrame,
    topics: int,
    features: int = DEFAULT_NUM_FEATURES,
    passes: int = 15,
    model_path: str | None = None,
) -> DataFrame:
    """Fit LDA and return one row per video and ``topic``, with ``weight`` and ``leading_words``.

    A video's weights sum to 1, and ``is_main`` marks the largest. A video with no informative words
    has uniform weights and no main topic. All words are used, weighted by TF-IDF, and each of the
    ``passes`` samples at a rate of 1.0, regardless of table size. If ``model_path`` is given, the
    model is saved there as a pipeline that takes a ``words`` column.
    """
    words = text.extract_terms(F.col("title"), F.col("description"), F.col("tags"))
    documents, totals = cluster.checkpoint_with_metrics(
        cluster.repartition_by_keys(videos, "video_id")
        .sortWithinPartitions("video_id")
        .select("video_id", words.alias("words")),
        words=F.sum(F.size("words")),
    )
    uniform_dist = F.array_repeat(F.lit(1 / topics), topics)
    if not totals["words"]:
        return _explode_topics(documents.withColumn("mix", uniform_dist), [""] * topics)

    hashing_tf = HashingTF(numFeatures=features, inputCol="words", outputCol="counts")
    term_counts = hashing_tf.transform(documents)
    idf_model = IDF(inputCol="counts", outputCol="features").fit(term_counts)
    lda = LDA(k=topics, maxIter=passes, subsamplingRate=1.0, learningOffset=1.0, seed=0)
    model = batched_lda.fit(lda, idf_model.transform(term_counts))
    pipeline = PipelineModel([hashing_tf, idf_model, model])
    if model_path:
        pipeline.save(model_path)

    topic_dist = vector_to_array(F.col("topicDistribution"))
    distributions = cluster.checkpoint(
        pipeline.transform(documents).select("video_id", topic_dist.alias("mix"))
    )
    dist_or_uniform = F.when(F.array_max("mix") > 0, F.col("mix")).otherwise(
        uniform_dist
    )
    top_words = _get_top_words(documents, hashing_tf, model)
    return _explode_topics(distributions.withColumn("mix", dist_or_uniform), top_words)


def _get_top_words(
    documents: DataFrame, hashing_tf: HashingTF, model: LDAModel
) -> list[str]:
    """Return each topic's top words, resolving hash collisions by highest document frequency."""
    topic_terms = model.describeTopics(_NUM_TOP_WORDS)
    top_features = topic_terms.select(
        "topic", F.posexplode("termIndices").alias("place", "feature")
    )
    doc_frequencies = (
        documents.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(row_count().alias("videos"))
        .withColumn("words", F.array("word"))
    )
    # Safe to broadcast and collect: both hold at most one row per topic and rank.
    top_words = sorted(
        hashing_tf.transform(doc_frequencies)
        .withColumn("feature", F.unwrap_udt("counts")["indices"][0])
        .join(F.broadcast(top_features), "feature")
        .groupBy("topic", "place")
        .agg(F.max(F.struct("videos", "word"))["word"].alias("word"))
        .collect()
    )
    return [
        " ".join(r.word for r in top_words if r.topic == topic)
        for topic in range(model.getK())
    ]


def _explode_topics(distributions: DataFrame, top_words: list[str]) -> DataFrame:
    max_weight = F.array_max("mix")
    main_topic = F.when(
        max_weight > F.array_min("mix"), F.array_position("mix", max_weight) - 1
    )
    exploded = distributions.withColumn("main", main_topic).select(
        "*", F.posexplode("mix").alias("topic", "weight")
    )
    return exploded.select(
        "video_id",
        "topic",
        "weight",
        F.col("topic").eqNullSafe(F.col("main")).alias("is_main"),
        F.lit(top_words)[F.col("topic")].alias("leading_words"),
    )
