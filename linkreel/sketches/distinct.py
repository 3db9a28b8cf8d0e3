"""Approximate distinct video counts per source and day, using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.inputs import Inputs

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
_LG_CONFIG_K = 14
_GROUP_KEYS = ("source_table", "creation_date")


def approx_distinct_videos(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct videos per source table and day, with totals labeled ``all``."""
    path = cluster.new_work_dir(spark, "video-sketches")
    sketch_videos(Inputs.open(spark, location).mentions()).write.parquet(path)
    return estimate_videos(spark.read.parquet(path))


def sketch_videos(mentions: DataFrame) -> DataFrame:
    """Build one ``sketch`` per source table and day.

    Ids are hashed first because the sketch ignores empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("video_id"), _LG_CONFIG_K)
    return mentions.groupBy(*_GROUP_KEYS).agg(sketch.alias("sketch"))


def estimate_videos(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos by source, by day and in total from sketches, which may overlap."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube(*_GROUP_KEYS)
        .agg(estimate.alias("videos"))
        .fillna("all", list(_GROUP_KEYS))
    )
