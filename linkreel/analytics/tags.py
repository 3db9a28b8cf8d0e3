"""Co-occurrence analysis of video tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import text
from linkreel.functions.columns import row_count
from linkreel.inputs import Inputs
from linkreel.operators.skew import salted_join

_TAGS_PER_BLOCK = 64


def tag_cooccurrence(
    spark: SparkSession, location: str, min_videos: int = 2
) -> DataFrame:
    """Find tag pairs that co-occur in collected videos and compute their lift."""
    return compute_tag_pairs(
        Inputs.open(spark, location).current_hits("tags"), min_videos
    )


def compute_tag_pairs(videos: DataFrame, min_videos: int) -> DataFrame:
    """Return the tag pairs that occur in at least ``min_videos`` videos, with their lift.

    To reduce work before generating pairs, tags below the minimum support are pruned and videos
    with the same remaining tags are collapsed into one weighted list.
    """
    video_tags, metrics = cluster.checkpoint_with_metrics(
        videos.select(
            "video_id", F.posexplode(text.tag_set(F.col("tags"))).alias("place", "tag")
        ),
        rows=row_count(),
        videos=F.count_if(F.col("place") == 0),
    )
    frequent_tags = cluster.checkpoint(
        video_tags.groupBy("tag")
        .agg(row_count().alias("videos"))
        .filter(F.col("videos") >= min_videos)
    )
    # The size of each collect_list result is bounded by the video's original tag array.
    tag_lists = (
        salted_join(video_tags, frequent_tags, ["tag"], fact_count=metrics["rows"])
        .groupBy("video_id")
        .agg(F.sort_array(F.collect_list(F.struct("tag", "videos"))).alias("tags"))
        .filter(F.size("tags") > 1)
        .groupBy("tags")
        .agg(row_count().alias("weight"))
    )
    pairs = (
        _explode_ordered_pairs(tag_lists)
        .groupBy(
            F.col("a.tag").alias("tag_a"),
            F.col("b.tag").alias("tag_b"),
            F.col("a.videos").alias("videos_a"),
            F.col("b.videos").alias("videos_b"),
        )
        .agg(F.sum("weight").alias("videos"))
        .filter(F.col("videos") >= min_videos)
    )
    support_product = F.col("videos_a").cast("double") * F.col("videos_b")
    lift = F.col("videos").cast("double") * metrics["videos"] / support_product
    return pairs.select(
        "tag_a", "tag_b", "videos", "videos_a", "videos_b", lift.alias("lift")
    )


def _explode_ordered_pairs(tag_lists: DataFrame) -> DataFrame:
    """Pair each element ``a`` with every later element ``b``, splitting long lists across tasks."""
    block_starts = F.sequence(F.lit(1), F.size("tags") - 1, F.lit(_TAGS_PER_BLOCK))
    suffixes = tag_lists.withColumn("start", F.explode(block_starts)).select(
        "weight", F.slice("tags", F.col("start"), F.size("tags")).alias("tags")
    )
    blocks = cluster.repartition_by_keys(suffixes, "tags")
    left_tags = blocks.select(
        "*", F.posexplode(F.slice("tags", 1, _TAGS_PER_BLOCK)).alias("at", "a")
    )
    later_tags = F.slice("tags", F.col("at") + 2, F.size("tags"))
    return left_tags.select("weight", "a", F.explode(later_tags).alias("b"))
