"""Video counts and sharing metrics by channel, category and language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import text
from linkreel.functions.columns import row_count, zero_if_null
from linkreel.inputs import Inputs
from linkreel.operators.discovery import union_all
from linkreel.operators.skew import salted_join


def channel_reach(spark: SparkSession, location: str) -> DataFrame:
    """Count collected videos, shares, distinct posts and distinct posting accounts per channel."""
    inputs = Inputs.open(spark, location)
    videos = _load_hits_with_share_counts(inputs, "channel_id", "channel_title").dropna(
        subset="channel_id"
    )
    latest_record = F.max(F.struct("retrieved_at", "video_id", "channel_title"))
    channels = videos.groupBy("channel_id").agg(
        latest_record["channel_title"].alias("channel_title"),
        row_count().alias("videos"),
        F.sum("shares").alias("shares"),
    )
    post_videos = (
        inputs.post_videos().select("video_id", "post_id", "user_id").distinct()
    )
    post_stats = (
        salted_join(post_videos, videos.select("video_id", "channel_id"), ["video_id"])
        .groupBy("channel_id")
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct("user_id").alias("accounts"),
        )
    )
    return channels.join(post_stats, "channel_id", "left").select(
        *channels.columns, *zero_if_null("posts", "accounts")
    )


def category_language_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Count videos, channels and shares by category and language, with subtotals and a total."""
    inputs = Inputs.open(spark, location)
    videos = _load_hits_with_share_counts(
        inputs, "channel_id", "category_id", "audio_language", "default_language"
    ).withColumn(
        "language", text.base_language(F.coalesce("audio_language", "default_language"))
    )
    measures = [
        row_count().alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
        F.coalesce(F.sum("shares"), F.lit(0)).alias("shares"),
    ]
    keys = ["category_id", "language"]
    level = F.when(F.grouping("language") == 1, "category").otherwise(
        "category_language"
    )
    grouped = videos.groupingSets([keys, keys[:1]], *keys).agg(
        level.alias("level"), *measures
    )
    # Unlike a rollup, a global aggregate returns a row even when the input is empty.
    total = videos.agg(F.lit("total").alias("level"), *measures)
    return union_all([grouped, total]).select(
        "level", *keys, "videos", "channels", "shares"
    )


def _load_hits_with_share_counts(inputs: Inputs, *columns: str) -> DataFrame:
    links = inputs.link_videos()
    share_counts = links.groupBy("video_id").agg(
        F.count_distinct("link_id").alias("shares")
    )
    hits = inputs.current_hits(*columns).join(share_counts, "video_id", "left")
    return cluster.checkpoint(hits.fillna({"shares": 0}))
