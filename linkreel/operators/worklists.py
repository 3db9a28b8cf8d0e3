"""Build worklists of videos that have not been collected yet.

Stores grow without bound, so they never get a broadcast hint. Both sides are deduplicated by id
before the join, which prevents a viral video from causing skew.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.urls import LinkRules
from linkreel.operators import discovery
from linkreel.operators.ordered import with_row_number

# Source flag columns of the primary worklist. No table feeds ``post_search``, so it is always 0.
SOURCE_FLAGS = ("post_stream", "related_video", "post_search")
PRIMARY_WORKLIST_SCHEMA = ", ".join(
    ["video_id string", *(f"{f} bigint" for f in SOURCE_FLAGS)]
)


def tag_source(mentions: DataFrame, source: str) -> DataFrame:
    """Select ``video_id`` with the given source's flag set to 1 and the others to 0."""
    flags = [
        F.lit(int(flag == source)).cast("long").alias(flag) for flag in SOURCE_FLAGS
    ]
    return mentions.select("video_id", *flags)


def tagged_mentions(
    links: DataFrame, related: DataFrame, rules: LinkRules
) -> DataFrame:
    """Return all mentions from links and related-video lists, with their source flags."""
    link_mentions = tag_source(discovery.link_mentions(links, rules), "post_stream")
    return link_mentions.unionByName(
        tag_source(discovery.related_mentions(related), "related_video")
    )


def merge_flags(tagged: DataFrame) -> DataFrame:
    """Return one row per ``video_id``, including null, with 1 for each source that mentions it."""
    return tagged.groupBy("video_id").agg(
        *(F.max(flag).alias(flag) for flag in SOURCE_FLAGS)
    )


def distinct_stored_ids(*stores: DataFrame) -> DataFrame:
    """Return the distinct ``video_id`` values in the stores, from both hits and tombstones."""
    return discovery.drop_null_ids(_union_stored_ids(stores)).distinct()


def exclude_stored(candidates: DataFrame, *stores: DataFrame) -> DataFrame:
    """Return the candidates whose id is not in any store.

    Null ids are ignored on both sides, so one malformed record cannot stall collection.
    """
    return discovery.drop_null_ids(candidates).join(
        distinct_stored_ids(*stores), "video_id", "left_anti"
    )


def flag_stored(videos: DataFrame, *stores: DataFrame) -> DataFrame:
    """Add ``is_held``, which is true if any store contains the ``video_id``."""
    stored_ids = distinct_stored_ids(*stores).withColumn("is_held", F.lit(True))
    return videos.join(stored_ids, "video_id", "left").fillna({"is_held": False})


def filter_not_in(candidates: DataFrame, *stores: DataFrame) -> DataFrame:
    """Filter candidates with the semantics of SQL's ``video_id NOT IN (stored ids)``.

    Keeps all rows if the stores are empty, none if a stored id is null, and otherwise the non-null
    ids that are not stored. Spark's native ``NOT IN`` would broadcast stores of any size.
    """
    has_id = F.col("video_id").isNotNull()
    all_stored_have_ids = _union_stored_ids(stores).agg(F.bool_and(has_id)).scalar()
    stores_are_empty = all_stored_have_ids.isNull()
    unmatched = candidates.join(distinct_stored_ids(*stores), "video_id", "left_anti")
    return unmatched.filter(stores_are_empty | (all_stored_have_ids & has_id))


def build_memberships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``video_id``, including null, with a membership flag for each table."""
    tagged_tables = (
        df.select("video_id", F.lit(name).alias("name")) for name, df in tables.items()
    )
    flags = [F.bool_or(F.col("name") == name).alias(name) for name in tables]
    return discovery.union_all(tagged_tables).groupBy("video_id").agg(*flags)


def build_not_in_worklists(
    memberships: DataFrame, jobs: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    """Compute several `filter_not_in` results in one pass over the `build_memberships` output.

    Each job names its candidate table and its store tables. Returns ``job`` and ``video_id``.
    """
    has_id = F.col("video_id").isNotNull()
    is_stored = {
        job: reduce(or_, map(F.col, stores), F.lit(False))
        for job, (_, stores) in jobs.items()
    }
    memberships, all_stored_have_ids = cluster.checkpoint_with_metrics(
        memberships, **{job: F.bool_and(F.when(is_stored[job], has_id)) for job in jobs}
    )

    def tag_if_pending(job: str) -> Column:
        is_candidate = F.col(jobs[job][0])
        has_no_null_ids = all_stored_have_ids[job]
        is_unmatched = (
            F.lit(True)
            if has_no_null_ids is None
            else has_id & ~is_stored[job] & has_no_null_ids
        )
        return F.when(is_candidate & is_unmatched, job)

    job_col = F.explode(F.array(*map(tag_if_pending, jobs))).alias("job")
    return memberships.select(job_col, "video_id").filter(F.col("job").isNotNull())


def prioritize(mentions: DataFrame, *stores: DataFrame) -> DataFrame:
    """Rank the mentioned ids that are not yet stored by ``shares``, then ``origins``, then id.

    Each mention has either a ``link_id`` or an ``origin_video_id``.
    """
    mention_counts = (
        mentions.select("video_id", "link_id", "origin_video_id")
        .distinct()
        .groupBy("video_id")
        .agg(
            F.count("link_id").alias("shares"),
            F.count("origin_video_id").alias("origins"),
        )
    )
    order = [F.desc("shares"), F.desc("origins"), "video_id"]
    return with_row_number(exclude_stored(mention_counts, *stores), "priority", order)


def count_videos(videos: DataFrame) -> DataFrame:
    """Return one row with ``video_count``, the exact number of distinct non-null ids."""
    return videos.agg(F.count_distinct("video_id").alias("video_count"))


def _union_stored_ids(stores: tuple[DataFrame, ...]) -> DataFrame:
    return discovery.union_all(
        store.select(F.col("id").alias("video_id")) for store in stores
    )
