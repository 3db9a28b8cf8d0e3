"""Approximate heavy hitters and collection lag for shares, computed in bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel.functions import times
from linkreel.functions.columns import row_count
from linkreel.inputs import Inputs
from linkreel.operators import snippets
from linkreel.sources.schemas import PRIMARY

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_heavy_videos(
    spark: SparkSession, location: str, threshold: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return the videos that account for a large fraction of shares, with estimated counts."""
    return find_heavy_hitters(Inputs.open(spark, location).shares(), threshold, error)


def find_heavy_hitters(shares: DataFrame, threshold: float, error: float) -> DataFrame:
    """Return all videos whose fraction of total shares is at least ``threshold``.

    No video below ``threshold - error`` is returned. A frequent-items sketch with ``k`` counters
    has an error of at most ``3.5 / k`` of all shares. The sketch is sized for half the allowed
    error, and the cutoff is ``threshold - error / 2``.
    """
    if not 0 < error < threshold <= 1:
        raise ValueError("the error must be positive and below the threshold")
    num_counters = math.ceil(7 / error)
    max_items = min(num_counters, math.ceil(1 / (threshold - error)))
    top_k = F.call_function(
        "approx_top_k", F.col("video_id"), F.lit(max_items), F.lit(num_counters)
    )
    return (
        shares.agg(top_k.alias("top"), row_count().alias("total_shares"))
        .select(F.inline("top").alias("video_id", "shares"), "total_shares")
        .filter(F.col("shares") >= (threshold - error / 2) * F.col("total_shares"))
    )


def approx_collection_lag(spark: SparkSession, location: str) -> DataFrame:
    """Estimate, per day, the lag from a video's first share to its primary collector lookup."""
    inputs = Inputs.open(spark, location)
    return collection_lag(inputs.link_videos(), inputs.stored(PRIMARY))


def collection_lag(shares: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute quantiles of the seconds from first share to first lookup, by first share date.

    Each quantile is an observed lag, with a rank error of at most 0.1% of that day's videos.
    """

    def get_earliest(df: DataFrame, time_col: str) -> DataFrame:
        return df.groupBy("video_id").agg(F.min(time_col).alias(time_col)).dropna()

    lookups = snippets.flatten(stored, "video_id", "retrieved_at")
    lag = times.seconds_between(F.col("shared_at"), F.col("retrieved_at"))
    quantiles = F.percentile_approx(lag, list(_QUANTILES.values()), 1000)
    return (
        get_earliest(shares, "shared_at")
        .join(get_earliest(lookups, "retrieved_at"), "video_id")
        .groupBy(F.col("shared_at").cast("date").alias("share_date"))
        .agg(
            row_count().alias("videos"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
