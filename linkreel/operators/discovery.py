"""Extract video mentions from source rows.

Every step is a projection or a filter, so all of them also work on streams. A row that matches a
link rule but yields no id gets a null ``video_id``; `drop_null_ids` removes those rows.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel.functions import text
from linkreel.functions.columns import prevent_inlining
from linkreel.functions.urls import LinkRules


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def drop_null_ids(mentions: DataFrame) -> DataFrame:
    """Drop mentions with a null ``video_id``. Empty strings are kept."""
    return mentions.filter(F.col("video_id").isNotNull())


def link_mentions(links: DataFrame, rules: LinkRules) -> DataFrame:
    """Return validated links that resolved to the watch host, with the untruncated ``video_id``."""
    url = F.col("validated_url")
    return (
        links.filter(url.contains(rules.watch_host))
        .withColumn("video_id", prevent_inlining(rules.watch_id(url)))
        .filter(F.col("video_id").isNotNull() | rules.is_watch_link(url))
    )


def shares(links: DataFrame, rules: LinkRules) -> DataFrame:
    """Return deduplicated ``link_id``, ``video_id`` and ``shared_at`` for links with a watch id.

    Rows with the same ``link_id`` are redeliveries and therefore exact duplicates.
    """
    mentions = drop_null_ids(link_mentions(links, rules))
    return mentions.select("link_id", "video_id", "shared_at").distinct()


def related_mentions(related: DataFrame) -> DataFrame:
    """Return related-video list entries with their ``video_id``, which is null for playlists."""
    return related.withColumn("video_id", F.col("id.videoId")).drop("id")


def related_edges(related: DataFrame) -> DataFrame:
    """Return distinct origin (``source``) to related video (``target``) edges, minus self-loops."""
    edges = related.select(
        F.col("origin_video_id").alias("source"), F.col("id.videoId").alias("target")
    )
    return edges.filter(F.col("source") != F.col("target")).distinct()


def post_url_array(posts: DataFrame) -> Column:
    """Return a post's URLs: a plain array in scraped tables, expanded entities in API tables."""
    return F.col(
        "entities.urls.expanded_url" if "entities" in posts.columns else "urls"
    )


def union_posts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union flat and nested post tables into a common schema with ``source_table`` and ``urls``."""
    return union_all(
        posts.select(
            F.lit(name).alias("source_table"),
            "post_id",
            "user_id",
            "posted_at",
            post_url_array(posts).alias("urls"),
            "creation_date",
        )
        for name, posts in tables.items()
    )


def explode_post_links(posts: DataFrame) -> DataFrame:
    """Explode unified posts into one row per ``url``, with its 1-based position in ``url_no``."""
    links = posts.select("*", F.posexplode("urls").alias("url_no", "url"))
    return links.withColumn("url_no", F.col("url_no") + 1).drop("urls")


def posted_link_mentions(links: DataFrame, rules: LinkRules) -> DataFrame:
    """Return one row per ``url`` and matching link rule, with the extracted ``video_id``.

    Links in free text are unvalidated and often have trailing characters, so these ids are
    truncated to the expected length.
    """
    url = F.col("url")

    def make_candidate(rule: str, video_id: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), video_id.alias("video_id"))

    candidates = F.array(
        make_candidate("watch", rules.cut(rules.watch_id(url))),
        make_candidate("short", rules.short_id(url)),
    )
    matches_rule = F.when(F.col("rule") == "watch", rules.is_watch_link(url)).otherwise(
        rules.is_short_link(url)
    )
    exploded = links.select("*", F.inline(candidates))
    return exploded.filter(F.col("video_id").isNotNull() | matches_rule).drop("rule")


def post_mentions(posts: DataFrame, rules: LinkRules) -> DataFrame:
    """Return one row per link and matching rule in the unified posts, with its ``video_id``."""
    return posted_link_mentions(explode_post_links(posts), rules)


def extract_description_links(description: Column) -> Column:
    """Extract whitespace-delimited tokens that start with ``http://`` or ``https://``."""
    return F.filter(
        text.split_on_whitespace(description), lambda token: token.rlike(r"\Ahttps?://")
    )


def extract_linked_videos(videos: DataFrame, rules: LinkRules) -> DataFrame:
    """Return one row per ``video_id`` found in ``links``, with the source video as ``referrer``."""
    links = videos.select(
        F.col("video_id").alias("referrer"), F.explode("links").alias("url")
    )
    return drop_null_ids(posted_link_mentions(links, rules))
