"""Predict which pending videos are likely to be unavailable, to prioritise requests.

Unavailability is correlated among videos that share a spam account, link shortener or related list.
Each such *context* is target-encoded with the tombstone rate of its other videos, and a logistic
regression combines those rates with the video's mention counts and a malformed-id flag.

Labelled videos are split into folds. To prevent leakage, the model that scores a fold uses none of
its labels, as targets or in any rate. A final model trained on all labels scores pending videos.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import urls
from linkreel.functions.columns import row_count
from linkreel.functions.urls import LinkRules
from linkreel.inputs import Inputs
from linkreel.models.metrics import save_metrics
from linkreel.operators.skew import salted_join
from linkreel.sources import files

_NUM_FOLDS = 4
# Pending videos form an extra fold. It has no labels, so its model trains on all labelled videos.
_UNLABELLED_FOLD = _NUM_FOLDS
_CONTEXT_KINDS = ("shortener", "listed_by", "own_list", "account")
_SMOOTHING_VIDEOS = 6.0
# This rare indicator is scaled up so that regularisation does not suppress it.
_MALFORMED_ID = 4.0


@dataclass(frozen=True)
class ModelWeights:
    """Logistic regression weights and the base tombstone rate used to compute the features."""

    base_rate: float
    intercept: float
    coefficients: list[float]

    def risk(self, features: Column) -> Column:
        """Return the tombstone probability for a feature array."""
        terms = (
            features[index] * weight for index, weight in enumerate(self.coefficients)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def predict_unavailable(
    spark: SparkSession, location: str, model_path: str | None = None
) -> DataFrame:
    """Return every mentioned video with its predicted ``risk`` and, if stored, ``is_tombstone``."""
    inputs = Inputs.open(spark, location)
    model_path = model_path or cluster.new_work_dir(spark, "availability-model")
    return train(inputs.mentions(), inputs.current(), inputs.rules, model_path)


def train(
    mentions: DataFrame, labels: DataFrame, rules: LinkRules, model_path: str
) -> DataFrame:
    """Score every mentioned video, and save the final model and its metrics to a new directory.

    ``labels`` has ``is_tombstone`` for each stored ``video_id``. Model ``k`` scores fold ``k``.
    """
    spark = mentions.sparkSession
    members, member_count = cluster.checkpoint_with_count(
        _assign_folds(_build_contexts(mentions), labels)
    )
    videos = members.select("video_id", "is_tombstone", "fold").distinct()
    totals = videos.agg(_counts_per_model()).first().counts
    base_rates = [(total.tombstones + 1) / (total.videos + 2) for total in totals]
    counts = cluster.checkpoint(
        members.dropna(subset="context").groupBy("context").agg(_counts_per_model())
    )
    members_with_counts = salted_join(
        members, counts, ["context"], "left", fact_count=member_count
    )
    examples = cluster.checkpoint(
        _build_features(
            _leave_one_out_counts(members_with_counts, base_rates),
            rules,
            "is_tombstone",
            "fold",
            "model",
        )
    )

    def fit_model(fold: int) -> ModelWeights:
        train_df = examples.filter(_is_training_row() & (F.col("model") == fold))
        return _fit(train_df, base_rates[fold], *totals[fold])

    with ThreadPoolExecutor(len(totals)) as pool:
        models = list(
            pool.map(inheritable_thread_target(spark)(fit_model), range(len(totals)))
        )
    risk = F.array(*(model.risk(F.col("features")) for model in models))[F.col("model")]
    scored = examples.filter("fold = model").select(
        "video_id", "is_tombstone", risk.alias("risk")
    )

    final_counts = counts.select(
        "context", F.col("counts")[_UNLABELLED_FOLD].alias("count")
    )
    final_counts.select("context", "count.*").write.parquet(f"{model_path}/contexts")
    files.create_json(
        spark, f"{model_path}/weights.json", asdict(models[_UNLABELLED_FOLD])
    )
    save_metrics(spark, model_path, _compute_metrics(scored.dropna()))
    return scored


def score_pending(mentions: DataFrame, rules: LinkRules, model_path: str) -> DataFrame:
    """Return ``video_id`` and ``risk`` for mentioned videos that a saved model was not fit on."""
    spark = mentions.sparkSession
    weights = ModelWeights(**files.read_json(spark, f"{model_path}/weights.json"))
    counts = spark.read.parquet(f"{model_path}/contexts")
    members = salted_join(_build_contexts(mentions), counts, ["context"], "left")
    examples = _build_features(
        members.withColumn("base_rate", F.lit(weights.base_rate)), rules
    )
    return examples.select("video_id", weights.risk(F.col("features")).alias("risk"))


def _build_contexts(mentions: DataFrame) -> DataFrame:
    """Return one row per video, ``context`` and ``kind``, with its count of ``mentions``.

    A related list is a context for both its entries and its origin video. A mention whose account,
    shortener or origin is unknown has a null context.
    """
    source = F.col("source_table")
    origin = F.col("origin_video_id")

    def make_context(kind: str, prefix: str, name: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.concat(F.lit(prefix), name).alias("context")
        )

    context = (
        F.when(
            source == "validated_links",
            make_context("shortener", "h:", urls.url_host(F.col("url"))),
        )
        .when(
            source == "related_videos",
            make_context("listed_by", "l:", F.nullif(origin, "video_id")),
        )
        .otherwise(make_context("account", "a:", F.col("user_id").cast("string")))
    )
    mention_counts = cluster.checkpoint(
        mentions.select("video_id", context.alias("place"), "link_id", "post_id")
        .distinct()
        .groupBy("video_id", "place.kind", "place.context")
        .agg(row_count().alias("mentions"))
    )
    own_lists = (
        mention_counts.filter(F.col("kind") == "listed_by")
        .select(F.substr("context", F.lit(3)).alias("video_id"), "context")
        .distinct()
        .join(mention_counts.select("video_id").distinct(), "video_id", "left_semi")
        .withColumns({"kind": F.lit("own_list"), "mentions": F.lit(1)})
    )
    return mention_counts.unionByName(own_lists)


def _assign_folds(members: DataFrame, labels: DataFrame) -> DataFrame:
    label = F.col("is_tombstone")
    fold = F.when(label.isNull(), _UNLABELLED_FOLD).otherwise(
        F.pmod(F.hash("video_id"), F.lit(_NUM_FOLDS))
    )
    labelled = salted_join(
        members, labels.select("video_id", label), ["video_id"], "left"
    )
    return labelled.withColumn("fold", fold)


def _is_training_row() -> Column:
    return F.col("is_tombstone").isNotNull() & (F.col("fold") != F.col("model"))


def _leave_one_out_counts(members: DataFrame, base_rates: list[float]) -> DataFrame:
    """Explode memberships by ``model``, excluding each video's own label from context counts."""
    count = F.col("counts")[F.col("model")]
    is_training = _is_training_row()
    per_model = members.select(
        "*", F.posexplode(F.lit(base_rates)).alias("model", "base_rate")
    )
    return per_model.withColumns(
        {
            "videos": count["videos"] - is_training.cast("int"),
            "tombstones": count["tombstones"]
            - (is_training & F.col("is_tombstone")).cast("int"),
        }
    )


def _counts_per_model() -> Column:
    """Build an aggregate counting ``videos`` and ``tombstones`` in each model's training set."""
    label = F.col("is_tombstone")

    def count_labels(in_training_fold: Column) -> Column:
        return F.struct(
            F.count_if(in_training_fold & label.isNotNull()).alias("videos"),
            F.count_if(in_training_fold & label).alias("tombstones"),
        )

    return F.array(
        *(count_labels(F.col("fold") != model) for model in range(_NUM_FOLDS + 1))
    ).alias("counts")


def _build_features(
    members: DataFrame, rules: LinkRules, *group_cols: str
) -> DataFrame:
    """Build ``features`` per video and ``group_cols`` from other videos' counts in its contexts."""
    videos = F.col("videos")
    tombstones = F.col("tombstones")
    base_rate = F.col("base_rate")
    # Log ratio of the context's smoothed tombstone odds to the overall odds.
    log_odds_ratio = F.log1p(tombstones / (_SMOOTHING_VIDEOS * base_rate)) - F.log1p(
        (videos - tombstones) / (_SMOOTHING_VIDEOS * (1 - base_rate))
    )
    features = [F.when(~rules.is_well_formed(F.col("video_id")), _MALFORMED_ID)]
    for kind in _CONTEXT_KINDS:
        mentions = F.when(F.col("kind") == kind, F.col("mentions"))
        weighted_sum = F.sum(mentions * F.col("evidence"))
        features += [F.log1p(F.sum(mentions)), weighted_sum / (F.sum(mentions) + 1)]
    return (
        members.withColumn("evidence", log_odds_ratio)
        .groupBy("video_id", *group_cols)
        .agg(
            F.array(*(F.coalesce(value, F.lit(0.0)) for value in features)).alias(
                "features"
            )
        )
    )


def _fit(
    examples: DataFrame, base_rate: float, videos: int, tombstones: int
) -> ModelWeights:
    if tombstones in (0, videos):
        return ModelWeights(base_rate, math.log(base_rate / (1 - base_rate)), [])
    # Disable standardisation to avoid target leakage: a rate that varies only through the
    # leave-one-out adjustment would be scaled up into a perfect but spurious predictor.
    regression = LogisticRegression(
        regParam=1 / videos, standardization=False, tol=1e-4
    )
    model = regression.fit(
        examples.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("is_tombstone").cast("double").alias("label"),
        )
    )
    return ModelWeights(
        base_rate, model.intercept, model.coefficients.toArray().tolist()
    )


def _compute_metrics(held_out: DataFrame) -> dict[str, float | None]:
    scored = held_out.select(
        "risk", F.col("is_tombstone").cast("double").alias("label")
    )
    totals = scored.agg(
        row_count().alias("labelled"),
        F.avg("label").alias("tombstone_share"),
        F.avg("risk").alias("mean_risk"),
    ).first()
    has_both_labels = totals.tombstone_share not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return totals.asDict() | {
        "auc": evaluator.evaluate(scored) if has_both_labels else None
    }
