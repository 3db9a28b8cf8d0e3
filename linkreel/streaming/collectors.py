"""Incremental video discovery and collection, which avoids a full rescan on every run."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkreel import cluster
from linkreel.functions import times
from linkreel.functions.urls import LinkRules
from linkreel.operators import discovery, worklists
from linkreel.operators.lookup import Lookup
from linkreel.plans.collect import store_answers
from linkreel.sources import files, tables
from linkreel.sources.store import SnippetStore
from linkreel.streaming.runner import StreamRunner


def collect_linked_videos(
    links: DataFrame,
    rules: LinkRules,
    store: SnippetStore,
    lookup: Lookup,
    runner: StreamRunner,
    run_date: Callable[[], str] = times.utc_today,
) -> StreamingQuery:
    """Fetch each linked video once, skipping those already stored when the stream first started.

    Each batch's responses are materialized before they are appended, and both steps are idempotent,
    so replaying a batch after a restart repeats neither the requests nor the writes.
    """
    spark = store.spark
    mentions = discovery.link_mentions(links, rules)

    def collect_batch(ids: DataFrame, batch: str) -> None:
        requests, request_count = cluster.checkpoint_with_count(ids)

        def fetch_responses() -> DataFrame:
            responses = lookup.fetch(requests, request_count)
            return responses.withColumn("creation_date", F.lit(run_date()))

        if request_count:
            responses = files.materialize_once(
                spark, f"{runner.state_folder}/answers/{batch}", fetch_responses
            )
            store_answers(store, responses, batch)
            store.recover_partitions()

    store.publish()
    return runner.for_each_batch(
        _deduplicate_new_videos(mentions, store.ids.read(), runner), collect_batch
    )


def queue_posted_videos(
    post_feeds: Mapping[str, DataFrame],
    rules: LinkRules,
    stored_ids: DataFrame,
    queue_path: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Append each posted video that is not already stored to a queue table, exactly once."""
    mentions = discovery.post_mentions(discovery.union_posts(post_feeds), rules)
    return runner.append_to_table(
        _deduplicate_new_videos(mentions, stored_ids, runner), queue_path
    )


def _deduplicate_new_videos(
    mentions: DataFrame, stored_ids: DataFrame, runner: StreamRunner
) -> DataFrame:
    """Deduplicate by ``video_id``, excluding ids already stored when the stream first started.

    The stored ids are materialized once as a bucketed table, so each batch reads a narrow table
    without shuffling it and restarts see the same snapshot.
    """
    spark = stored_ids.sparkSession
    folder = f"{runner.state_folder}/held-ids"
    snapshot = tables.materialize_bucketed_once(
        spark, folder, "video_id", lambda: worklists.distinct_stored_ids(stored_ids)
    )
    ids = discovery.drop_null_ids(mentions).select("video_id")
    return ids.dropDuplicates().join(snapshot, "video_id", "left_anti")
