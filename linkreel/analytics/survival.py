"""Survival analysis of video availability after collection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkreel.functions import times
from linkreel.inputs import Inputs
from linkreel.operators import discovery, snippets
from linkreel.operators.ordered import OrderedRows

_DAY = timedelta(days=1)


def video_survival(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the fraction of videos still available, by category and days since collection."""
    inputs = Inputs.open(spark, location)
    records = discovery.union_all([inputs.stored(), inputs.archived()])
    return kaplan_meier(compute_lifetimes(records), "category_id")


def compute_lifetimes(records: DataFrame) -> DataFrame:
    """Compute ``days`` (whole days) and ``is_lost`` for each video with a timestamped hit.

    A video counts as lost at the first tombstone strictly after a hit, even if it later becomes
    available again. The exact time of loss is unknown, so it is estimated as the midpoint between
    that tombstone and the preceding hit. All other videos are right-censored at their last hit.
    ``category_id`` is taken from the first hit.
    """
    retrieved_at = F.col("retrieved_at")
    is_tombstone = F.col("is_tombstone")
    retrievals = (
        snippets.flatten(
            records, "video_id", "retrieved_at", "is_tombstone", "category_id"
        )
        .dropna(subset=["video_id", "retrieved_at"])
        .groupBy("video_id", "retrieved_at")
        .agg(
            F.max(F.when(~is_tombstone, F.struct(retrieved_at, "category_id"))).alias(
                "hit"
            ),
            F.bool_or(is_tombstone).alias("has_tombstone"),
        )
    )
    is_loss = F.col("has_tombstone") & F.col("hit_before").isNotNull()
    videos = (
        OrderedRows.of(retrievals, ["video_id"], ["retrieved_at"])
        .with_max_before("hit_before", F.col("hit.retrieved_at"))
        .rows()
        .groupBy("video_id")
        .agg(
            F.min("hit").alias("first"),
            F.max("hit.retrieved_at").alias("last_hit"),
            F.min(F.when(is_loss, F.struct(retrieved_at, "hit_before"))).alias("loss"),
        )
        .filter(F.col("first").isNotNull())
    )
    first_hit_at = F.col("first.retrieved_at")
    min_lifetime = F.coalesce("loss.hit_before", "last_hit") - first_hit_at
    max_lifetime = F.coalesce("loss.retrieved_at", "last_hit") - first_hit_at
    return videos.select(
        "video_id",
        "first.category_id",
        times.count_whole_periods(min_lifetime + max_lifetime, 2 * _DAY)
        .cast("int")
        .alias("days"),
        F.col("loss").isNotNull().alias("is_lost"),
    )


def kaplan_meier(lifetimes: DataFrame, group: str) -> DataFrame:
    """Compute the Kaplan-Meier ``survival`` estimate per group from ``days`` and ``is_lost``.

    Lifetimes are pre-aggregated, so each window has one row per day regardless of group size.
    """
    cumulative_window = Window.partitionBy(group).orderBy("days")
    exits = F.col("lost") + F.col("censored")
    group_window = Window.partitionBy(group)
    at_risk = (
        F.sum(exits).over(group_window) - F.sum(exits).over(cumulative_window) + exits
    )
    return (
        lifetimes.groupBy(group, "days")
        .agg(
            F.count_if("is_lost").alias("lost"),
            F.count_if(~F.col("is_lost")).alias("censored"),
        )
        .select(group, "days", at_risk.alias("at_risk"), "lost", "censored")
        .withColumn(
            "survival",
            F.product(1 - F.col("lost") / F.col("at_risk")).over(cumulative_window),
        )
    )
