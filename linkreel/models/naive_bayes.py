"""Feature-weighted naive Bayes, implemented with aggregations and joins.

The model is a table of counts, so it scales to any size and a video's own contribution can be
subtracted. This gives leave-one-out predictions for all labelled videos in a single pass. Each
feature is weighted by the KL divergence of its label distribution from the prior (Lee, Gutierrez
and Dou, 2011), so that common words do not outweigh informative ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import prevent_inlining, row_count
from linkreel.operators.skew import Salting

# Collected arrays hold at most one entry per label, so capping the label count bounds their size.
MAX_LABELS = 10_000

# Added to every video, so its counts equal the overall label counts.
_BIAS_FEATURE = ""
_SMOOTHING_VIDEOS = 3.0
_PRIOR_WEIGHT = 0.3


def fit(examples: DataFrame) -> DataFrame:
    """Build the model table: per-label ``counts`` of the videos that have each ``feature``.

    Examples have a ``video_id``, a nullable ``label`` and distinct non-empty string ``features``.
    """
    labelled = examples.filter(F.col("label").isNotNull())
    label_counts, totals = cluster.checkpoint_with_metrics(
        labelled.groupBy("label").agg(row_count().alias("label_videos")),
        labels=row_count(),
        videos=F.sum("label_videos"),
    )
    if totals["labels"] > MAX_LABELS:
        raise ValueError(
            f"{totals['labels']} different labels are too many to be classes"
        )
    counts = F.sort_array(F.collect_list(F.struct("label", "videos", "label_videos")))
    return (
        _explode_features(labelled)
        .groupBy("feature", "label")
        .agg(row_count().alias("videos"))
        .join(F.broadcast(label_counts), "label")
        .groupBy("feature")
        .agg(counts.alias("counts"))
        .withColumn("all_videos", F.lit(totals["videos"]).cast("long"))
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return ``video_id``, ``label``, ``prediction`` and a ``confidence`` between 0 and 1.

    Labelled examples must come from the training set, because their own counts are subtracted. Pass
    new videos with a null label. The prediction is null only if no other video has a label.
    """
    # Wrap the label in a struct to make the join key null-safe.
    video_features, num_rows = cluster.checkpoint_with_count(
        _explode_features(examples).select(
            "video_id", "feature", F.struct("label").alias("own")
        )
    )
    distinct_keys = video_features.select("feature", "own").distinct()
    feature_counts = cluster.repartition_by_keys(distinct_keys, "feature").join(
        model, "feature"
    )
    salting = Salting.of(video_features, ["feature", "own"], at_most=num_rows)
    # A sort-merge join keeps copies of a feature's scores adjacent, so they compress well.
    joined = cluster.repartition_by_row_count(
        salting.split(video_features), num_rows, *salting.join_keys
    ).join(
        salting.copy(_compute_feature_scores(feature_counts)).hint("merge"),
        salting.join_keys,
    )
    # Repartition first: partial aggregation in a join task would hold nearly every video's scores.
    scores = (
        cluster.repartition_by_row_count(
            joined.select("video_id", "evidence"), num_rows, "video_id"
        )
        .select("video_id", F.inline("evidence"))
        .groupBy("video_id", "label")
        .agg(F.round(F.sum("score"), 9).alias("score"))
        .groupBy("video_id")
        .agg(
            F.max(F.struct("score", "label")).alias("best"),
            F.collect_list("score").alias("all"),
        )
    )
    sum_exp = _array_sum(
        F.transform("all", lambda score: F.exp(score - F.col("best.score")))
    )
    predictions = scores.select(
        "video_id",
        F.col("best.label").alias("prediction"),
        (1 / sum_exp).alias("confidence"),
    )
    return examples.select("video_id", "label").join(predictions, "video_id", "left")


def _explode_features(examples: DataFrame) -> DataFrame:
    feature = F.explode(F.array_append("features", _BIAS_FEATURE))
    return examples.select("video_id", "label", feature.alias("feature"))


def _compute_feature_scores(feature_counts: DataFrame) -> DataFrame:
    """Compute per-label score contributions for each ``feature`` and left-out ``own`` label."""
    num_other_videos = F.col("all_videos") - F.col("own.label").isNotNull().cast("int")

    def leave_one_out(count: Column) -> Column:
        own_count = count["label"].eqNullSafe(F.col("own.label")).cast("int")
        num_videos = count["videos"] - own_count
        prior = F.try_divide(count["label_videos"] - own_count, num_other_videos)
        return F.struct(
            count["label"].alias("label"),
            num_videos.alias("videos"),
            prior.alias("prior"),
            F.log1p(F.try_divide(num_videos, _SMOOTHING_VIDEOS * prior)).alias(
                "log_lift"
            ),
        )

    label_stats = F.filter(
        F.transform("counts", leave_one_out), lambda stats: stats["videos"] > 0
    )
    smoothed_total = _array_sum(F.col("seen.videos")) + _SMOOTHING_VIDEOS
    weighted_lifts = F.transform(
        "seen",
        lambda stats: (stats["videos"] + _SMOOTHING_VIDEOS * stats["prior"])
        * stats["log_lift"],
    )
    # Kullback-Leibler divergence of P(label | feature) from P(label).
    divergence = _array_sum(weighted_lifts) / smoothed_total + F.log(
        _SMOOTHING_VIDEOS / smoothed_total
    )

    def score_label(stats: Column) -> Column:
        score = F.when(
            F.col("feature") == _BIAS_FEATURE, _PRIOR_WEIGHT * F.log(stats["prior"])
        ).otherwise(F.col("weight") * stats["log_lift"])
        return F.struct(stats["label"].alias("label"), score.alias("score"))

    return (
        feature_counts.withColumn("seen", prevent_inlining(label_stats))
        .withColumn("weight", prevent_inlining(divergence))
        .select("feature", "own", F.transform("seen", score_label).alias("evidence"))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
