"""Collect videos with a breadth-first crawl of the links in video descriptions."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.urls import LinkRules
from linkreel.operators import discovery, records, snippets
from linkreel.operators.lookup import Lookup
from linkreel.plans.collect import store_answers
from linkreel.sources.store import SnippetStore, batch_name
from linkreel.sources.tables import empty_table

logger = logging.getLogger(__name__)

_CRAWL_SCHEMA = """video_id string, referrer string, hits bigint, tombstones bigint,
    returned array<string>, round_no int"""


def crawl_description_links(
    stored: DataFrame,
    store: SnippetStore,
    lookup: Lookup,
    rules: LinkRules,
    run_date: str,
) -> DataFrame:
    """Fetch the videos linked from the previous round's descriptions until no new ids are found.

    The first round starts from the current hits in ``stored``. Ids that were already stored,
    requested or returned are skipped, so cycles terminate. Each round is appended before the next
    begins, and an interrupted crawl resumes from there when rerun.

    Publishes the store and returns a row per requested ``video_id``: its ``round_no``, the smallest
    ``referrer`` that linked to it, and the number of ``hits`` and ``tombstones`` from its response.
    """
    spark = store.spark
    work_dir = cluster.new_work_dir(store.spark, "crawl")
    links = discovery.extract_description_links(F.col("description")).alias("links")
    stored_videos, _ = cluster.materialize_with_count(
        snippets.get_latest_records(stored, "description").select("video_id", links)
    )
    referrers = stored_videos
    crawled = empty_table(spark, _CRAWL_SCHEMA)
    for round_no in count(1):
        visited_ids = crawled.select(
            F.explode(F.array_append("returned", F.col("video_id")))
        )
        requests, request_count = _find_new_links(
            referrers, stored_videos.select("video_id").union(visited_ids), rules
        )
        if not request_count:
            break
        responses = lookup.fetch(requests, request_count).withColumn(
            "creation_date", F.lit(run_date)
        )
        outcomes, counts = store_answers(
            store, cluster.checkpoint(responses), batch_name()
        )
        logger.info("Round %d of the crawl: %s", round_no, counts)
        # Read all rounds as one table so the query plan does not grow with each round.
        _aggregate_per_request(outcomes).join(requests, "video_id").write.parquet(
            f"{work_dir}/{round_no=}"
        )
        referrers = _extract_hit_links(outcomes)
        crawled = spark.read.schema(_CRAWL_SCHEMA).parquet(work_dir)
    store.publish()
    return crawled.select("video_id", "round_no", "referrer", "hits", "tombstones")


def _find_new_links(
    referrers: DataFrame, known_ids: DataFrame, rules: LinkRules
) -> tuple[DataFrame, int]:
    """Return each unseen linked ``video_id`` with its smallest ``referrer``, and the row count.

    The linked ids are materialized so the planner knows their size. When they are small enough, it
    broadcasts them, and the known ids are scanned without a shuffle.
    """
    linked, _ = cluster.materialize_with_count(
        discovery.extract_linked_videos(referrers, rules)
        .groupBy("video_id")
        .agg(F.min("referrer").alias("referrer"))
    )
    matched_ids = known_ids.join(linked, "video_id", "left_semi")
    return cluster.materialize_with_count(
        linked.join(matched_ids, "video_id", "left_anti")
    )


def _extract_hit_links(outcomes: DataFrame) -> DataFrame:
    snippet = F.from_json("line", "snippet struct<description string>")["snippet"]
    links = discovery.extract_description_links(snippet["description"])
    return (
        outcomes.filter(~F.col("is_tombstone"))
        .select("id", links)
        .toDF("video_id", "links")
    )


def _aggregate_per_request(outcomes: DataFrame) -> DataFrame:
    counts = records.outcome_counts()
    return outcomes.groupBy(F.col("requested_id").alias("video_id")).agg(
        counts["hits"].alias("hits"),
        counts["tombstones"].alias("tombstones"),
        F.collect_set("id").alias("returned"),
    )
