"""Sharing and posting activity by video, time and account."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkreel.functions import times
from linkreel.functions.columns import row_count
from linkreel.inputs import Inputs
from linkreel.operators import snippets
from linkreel.operators.skew import salted_join
from linkreel.sources.schemas import POST_TABLES


def enriched_posts(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per post and linked video, enriched with the video's current metadata."""
    inputs = Inputs.open(spark, location)
    source_count = sum(
        F.max((F.col("source_table") == name).cast("int")) for name in POST_TABLES
    )
    post_videos = (
        inputs.post_videos()
        .groupBy("post_id", "video_id")
        .agg(F.min("posted_at").alias("posted_at"), source_count.alias("source_tables"))
    )
    fields = ("title", "channel_id", "published_at")
    return salted_join(
        post_videos, inputs.current(*fields), ["video_id"], "left"
    ).select(
        *post_videos.columns, snippets.collection_status().alias("status"), *fields
    )


def account_unavailable_share(spark: SparkSession, location: str) -> DataFrame:
    """Count each account's unavailable posted videos and their fraction of those checked."""
    inputs = Inputs.open(spark, location)
    account_videos = (
        inputs.post_videos().select("user_id", "video_id").dropna().distinct()
    )
    return (
        salted_join(account_videos, inputs.current(), ["video_id"], "left")
        .groupBy("user_id")
        .agg(
            row_count().alias("videos"),
            F.count("is_tombstone").alias("checked"),
            F.count_if("is_tombstone").alias("unavailable"),
        )
        .withColumn("unavailable_share", F.try_divide("unavailable", "checked"))
    )


def top_videos_per_day(
    spark: SparkSession, location: str, places: int = 10
) -> DataFrame:
    """Return the most shared videos per day, with their titles and availability.

    Spark applies the ``place`` limit within each task before the shuffle, so each day's window
    partition receives at most ``places`` rows per task.
    """
    inputs = Inputs.open(spark, location)
    rank_window = Window.partitionBy("share_date").orderBy(F.desc("shares"), "video_id")
    top_videos = (
        inputs.shares()
        .filter(F.col("shared_at").isNotNull())
        .groupBy(F.col("shared_at").cast("date").alias("share_date"), "video_id")
        .agg(row_count().alias("shares"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    status = snippets.collection_status().alias("status")
    enriched = top_videos.join(inputs.current("title"), "video_id", "left")
    return enriched.select("share_date", "place", "video_id", "shares", status, "title")


def share_bursts(
    spark: SparkSession, location: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each video's shares into bursts separated by more than ``gap`` of inactivity."""
    return sessionize_shares(Inputs.open(spark, location).shares(), gap)


def sessionize_shares(shares: DataFrame, gap: timedelta) -> DataFrame:
    """Return one row per session of a video's timestamped shares, with ``gap`` as the timeout.

    Shares in the same ``gap``-wide time slot always belong to one session, so they are aggregated
    first. Each window partition then has at most one row per slot, even for viral videos.
    """
    slots = (
        shares.filter(F.col("shared_at").isNotNull())
        .groupBy("video_id", times.time_slot(F.col("shared_at"), gap).alias("slot"))
        .agg(
            F.min("shared_at").alias("started_at"),
            F.max("shared_at").alias("ended_at"),
            row_count().alias("shares"),
        )
    )
    video_window = Window.partitionBy("video_id").orderBy("slot")
    idle_time = F.col("started_at") - F.lag("ended_at").over(video_window)
    return (
        slots.withColumn("after_gap", idle_time > F.lit(gap))
        .withColumn("burst", F.count_if("after_gap").over(video_window))
        .groupBy("video_id", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("shares").alias("shares"),
        )
        .drop("burst")
    )
