"""Text classifiers for a video's category and spoken language."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import text
from linkreel.inputs import Inputs
from linkreel.models import naive_bayes
from linkreel.models.metrics import save_metrics


def predict_category(
    spark: SparkSession, location: str, model_path: str | None = None
) -> DataFrame:
    """Predict each collected video's category from text, to fill in or flag its ``category_id``."""
    inputs = Inputs.open(spark, location)
    videos = inputs.current_hits("category_id", "title", "description", "tags")
    model_path = model_path or cluster.new_work_dir(spark, "category-model")
    predictions = train(build_category_examples(videos), model_path)
    return predictions.toDF(
        "video_id", "category_id", "predicted_category", "confidence"
    )


def infer_audio_language(
    spark: SparkSession, location: str, model_path: str | None = None
) -> DataFrame:
    """Predict each collected video's spoken language from text, since many do not declare one."""
    videos = Inputs.open(spark, location).current_hits(
        "audio_language", "title", "description"
    )
    model_path = model_path or cluster.new_work_dir(spark, "language-model")
    predictions = train(build_language_examples(videos), model_path).drop("confidence")
    return predictions.toDF("video_id", "declared_language", "predicted_language")


def build_category_examples(videos: DataFrame) -> DataFrame:
    """Build examples labelled by ``category_id`` from title, description and tag terms."""
    terms = text.extract_terms(F.col("title"), F.col("description"), F.col("tags"))
    return _build_examples(videos, F.col("category_id"), terms)


def build_language_examples(videos: DataFrame) -> DataFrame:
    """Build examples labelled by ``audio_language`` from title and description character bigrams.

    Character bigrams handle out-of-vocabulary words and scripts that do not use spaces.
    """
    joined_terms = F.array_join(
        text.extract_terms(F.col("title"), F.col("description")), " "
    )
    bigrams = F.regexp_extract_all(
        F.concat(joined_terms, F.lit(" ")), F.lit("(?=(..))."), 1
    )
    return _build_examples(videos, text.base_language(F.col("audio_language")), bigrams)


def train(examples: DataFrame, model_path: str) -> DataFrame:
    """Fit a model, save it with its held-out accuracy to a new directory, and score every example.

    Predictions are leave-one-out, so none depends on the video's own label.
    """
    spark = examples.sparkSession
    examples = cluster.checkpoint(examples)
    naive_bayes.fit(examples).write.parquet(f"{model_path}/counts")
    predictions, metrics = cluster.checkpoint_with_metrics(
        naive_bayes.predict(spark.read.parquet(f"{model_path}/counts"), examples),
        labelled=F.count("label"),
        accuracy=F.avg((F.col("label") == F.col("prediction")).cast("double")),
    )
    save_metrics(spark, model_path, metrics)
    return predictions


def predict_new(examples: DataFrame, model_path: str) -> DataFrame:
    """Return ``video_id``, ``prediction`` and ``confidence`` from a saved model for new videos."""
    model = examples.sparkSession.read.parquet(f"{model_path}/counts")
    unlabelled = examples.withColumn("label", F.lit(None).cast("string"))
    return naive_bayes.predict(model, unlabelled).drop("label")


def _build_examples(videos: DataFrame, label: Column, features: Column) -> DataFrame:
    partitioned = cluster.repartition_by_keys(videos, "video_id")
    distinct_features = F.array_distinct(features)
    return partitioned.select(
        "video_id", label.alias("label"), distinct_features.alias("features")
    )
