"""Queries that expose individual collector steps, for inspecting a run's intermediate results."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import times, urls
from linkreel.functions.columns import row_count
from linkreel.inputs import Inputs
from linkreel.operators import discovery, records, snippets, worklists
from linkreel.sources.lines import filter_valid_lines
from linkreel.sources.schemas import COMPLEMENTARY, PRIMARY
from linkreel.sources.store import SnippetStore


def scan_source_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the link table with its declared schema."""
    return Inputs.open(spark, location).links()


def scan_skip_malformed(spark: SparkSession, location: str) -> DataFrame:
    """Return the file name, line number, id and tombstone flag of each valid archived line."""
    lines = filter_valid_lines(Inputs.open(spark, location).table("archive_lines"))
    return lines.select("file_name", "line_no", "id", "is_tombstone")


def url_host(spark: SparkSession, location: str) -> DataFrame:
    """Extract the host from the target URL of each link check."""
    links = Inputs.open(spark, location).links()
    return links.select("link_id", urls.url_host(_target_url()).alias("host"))


def url_path(spark: SparkSession, location: str) -> DataFrame:
    """Extract the decoded path from the target URL of each link check."""
    links = Inputs.open(spark, location).links()
    return links.select("link_id", urls.url_path(_target_url()).alias("path"))


def url_query_param(spark: SparkSession, location: str) -> DataFrame:
    """Extract the decoded id query parameter for each link check, regardless of host."""
    inputs = Inputs.open(spark, location)
    return inputs.links().select(
        "link_id", inputs.rules.parameter_id(_target_url()).alias("v_param")
    )


def filter_url_host(spark: SparkSession, location: str) -> DataFrame:
    """Return the link checks whose target host exactly matches the watch host."""
    inputs = Inputs.open(spark, location)
    return (
        inputs.links()
        .filter(inputs.rules.is_watch_link(_target_url()))
        .select("link_id", _target_url())
    )


def unnest_url_array(spark: SparkSession, location: str) -> DataFrame:
    """Explode the flat URL arrays of scraped posts."""
    return _load_post_links(
        Inputs.open(spark, location), "scraped_account_posts", "scraped_search_posts"
    )


def unnest_url_entities(spark: SparkSession, location: str) -> DataFrame:
    """Explode the nested URL entities of posts ingested through the API."""
    return _load_post_links(
        Inputs.open(spark, location), "api_account_posts", "api_search_posts"
    )


def filter_short_link(spark: SparkSession, location: str) -> DataFrame:
    """Return the post links that contain the short-link marker."""
    inputs = Inputs.open(spark, location)
    links = discovery.explode_post_links(inputs.posts())
    return links.filter(inputs.rules.is_short_link(F.col("url"))).select(
        "post_id", "url"
    )


def strip_slashes(spark: SparkSession, location: str) -> DataFrame:
    """Strip the slashes from the path of each short link in a post, before truncation to an id."""
    bare_path = urls.remove_slashes(urls.url_path(F.col("url")))
    return filter_short_link(spark, location).withColumn("bare_path", bare_path)


def truncate_id(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw and truncated id of each watch link in a post."""
    inputs = Inputs.open(spark, location)
    rules, url = inputs.rules, F.col("url")
    return (
        discovery.explode_post_links(inputs.posts())
        .filter(rules.is_watch_link(url))
        .select("post_id", rules.parameter_id(url).alias("watch_id"))
        .withColumn("video_id", rules.cut(F.col("watch_id")))
    )


def project_nested_field(spark: SparkSession, location: str) -> DataFrame:
    """Return the origin and related video ids of each related-list entry."""
    entries = discovery.related_mentions(Inputs.open(spark, location).related())
    return entries.select("origin_video_id", "video_id")


def distinct_ids(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct ids in the related lists, with a single null for non-video entries."""
    return project_nested_field(spark, location).select("video_id").distinct()


def tag_source(spark: SparkSession, location: str) -> DataFrame:
    """Return the id of each link to the watch host, tagged with the ``post_stream`` source."""
    inputs = Inputs.open(spark, location)
    mentions = discovery.link_mentions(inputs.links(), inputs.rules)
    return worklists.tag_source(mentions, "post_stream")


def union_all_sources(spark: SparkSession, location: str) -> DataFrame:
    """Union all source-tagged mentions from the links and the related lists."""
    inputs = Inputs.open(spark, location)
    return worklists.tagged_mentions(inputs.links(), inputs.related(), inputs.rules)


def provenance_sums(spark: SparkSession, location: str) -> DataFrame:
    """Return all primary candidates with their source flags, including stored and null ids."""
    return Inputs.open(spark, location).primary_candidates()


def count_distinct_ids(spark: SparkSession, location: str) -> DataFrame:
    """Return the exact count of distinct videos in the links and the related lists."""
    return worklists.count_videos(union_all_sources(spark, location))


def union_distinct_sources(spark: SparkSession, location: str) -> DataFrame:
    """Return all complementary candidates, including stored and null ids."""
    return Inputs.open(spark, location).complementary_candidates()


def anti_join_seen(spark: SparkSession, location: str) -> DataFrame:
    """Return the primary candidates ``NOT IN`` the primary store, using SQL null semantics."""
    inputs = Inputs.open(spark, location)
    return worklists.filter_not_in(inputs.primary_candidates(), inputs.stored(PRIMARY))


def anti_join_multi_seen(spark: SparkSession, location: str) -> DataFrame:
    """Return the complementary candidates ``NOT IN`` the non-null ids of either store."""
    inputs = Inputs.open(spark, location)
    primary, complementary = (
        inputs.stored(name).filter(F.col("id").isNotNull())
        for name in (PRIMARY, COMPLEMENTARY)
    )
    return worklists.filter_not_in(
        inputs.complementary_candidates(), primary, complementary
    )


def link_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Build the primary worklist from the links only."""
    return (
        Inputs.open(spark, location).without_table("related_videos").primary_worklist()
    )


def related_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Build the primary worklist from the related lists only."""
    inputs = Inputs.open(spark, location)
    tagged = worklists.tag_source(inputs.related_videos(), "related_video")
    return worklists.exclude_stored(
        worklists.merge_flags(tagged), inputs.stored(PRIMARY)
    )


def optional_sources(spark: SparkSession, location: str) -> DataFrame:
    """Count the primary backlog for each combination of the optional store and related lists."""
    inputs = Inputs.open(spark, location)
    candidates = discovery.drop_null_ids(inputs.primary_candidates())

    def count_backlog(has_store: bool, has_related: bool) -> Column:
        is_pending = ((F.col("post_stream") == 1) | has_related) & ~(
            F.col("is_held") & has_store
        )
        return F.struct(
            F.lit(has_store).alias("has_store"),
            F.lit(has_related).alias("has_related"),
            F.count_if(is_pending).alias("video_count"),
        )

    backlogs = F.array(
        *(count_backlog(*flags) for flags in product([True, False], repeat=2))
    )
    flagged = worklists.flag_stored(candidates, inputs.stored_ids(PRIMARY))
    return flagged.agg(backlogs.alias("backlogs")).select(F.inline("backlogs"))


def primary_backlog_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the ids the primary collector would request."""
    return worklists.count_videos(Inputs.open(spark, location).primary_worklist())


def complementary_backlog_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the ids the complementary collector would request."""
    return worklists.count_videos(Inputs.open(spark, location).complementary_worklist())


def enrich_fetch(spark: SparkSession, location: str) -> DataFrame:
    """Fetch the raw response and its timestamp for each id in the complementary worklist."""
    inputs = Inputs.open(spark, location)
    responses = inputs.lookup().answers(inputs.complementary_worklist())
    return responses.select("video_id", "body", "answered_at")


def batch_id_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the ids a primary run requests and the records it gets back."""
    inputs = Inputs.open(spark, location)
    requests, backlog = cluster.checkpoint_with_count(inputs.primary_worklist())
    outcomes = cluster.checkpoint(
        records.responses_to_outcomes(inputs.lookup().fetch(requests, backlog))
    )
    return outcomes.agg(
        *(total.alias(name) for name, total in records.outcome_counts().items())
    )


def parse_response_items(spark: SparkSession, location: str) -> DataFrame:
    """Return whether each stored response can be parsed, along with its item count."""
    return records.parse_envelopes(_load_responses(spark, location)).select(
        "video_id",
        F.col("envelope").isNotNull().alias("is_readable"),
        F.coalesce(F.array_size("items"), F.lit(0)).alias("item_count"),
    )


def normalize_published_at(spark: SparkSession, location: str) -> DataFrame:
    """Return each item's publication timestamp, both raw and normalized for storage."""
    envelopes = records.parse_envelopes(_load_responses(spark, location))
    items = envelopes.select(F.explode("items").alias("item"))
    raw_published_at = F.get_json_object("item", "$.snippet.publishedAt")
    return items.select(
        F.get_json_object("item", "$.id").alias("id"),
        raw_published_at.alias("sent_text"),
        times.normalize_service_time(raw_published_at).alias("stored_text"),
    )


def stamp_retrieved_at(spark: SparkSession, location: str) -> DataFrame:
    """Format each stored response's timestamp as the retrieval time written to its records."""
    responses = Inputs.open(spark, location).table("api_responses")
    retrieved_at = times.format_time(F.col("answered_at"))
    return responses.select("video_id", retrieved_at.alias("retrieved_text"))


def derive_creation_date(spark: SparkSession, location: str) -> DataFrame:
    """Assign each stored response the batch's partition date, taken from the latest response."""
    responses = Inputs.open(spark, location).table("api_responses")
    batch_date = responses.agg(times.format_date(F.max("answered_at"))).scalar()
    return responses.select("video_id", batch_date.alias("creation_date"))


def flatten_response_items(spark: SparkSession, location: str) -> DataFrame:
    """Flatten the stored responses into one hit per item, keyed by the item's own id."""
    hits = records.responses_to_records(_load_responses(spark, location)).filter(
        ~F.col("is_tombstone")
    )
    return hits.select(
        "requested_id", "item_no", "id", "retrieved_at", "published_at", "title"
    )


def tombstone_missing(spark: SparkSession, location: str) -> DataFrame:
    """Return one tombstone per stored response with no items, keyed by the requested id."""
    tombstones = records.responses_to_records(_load_responses(spark, location)).filter(
        "is_tombstone"
    )
    return tombstones.select("id", "kind", "etag", "retrieved_at", "note")


def register_external_table(spark: SparkSession, location: str) -> DataFrame:
    """Register and replace a table over a copy of the complementary store, then read it by name."""
    store = _copy_store(Inputs.open(spark, location), COMPLEMENTARY)
    store.publish()
    store.publish(replace=True)
    return snippets.flatten(store.published(), "id", "etag", "title", "creation_date")


def recover_partitions(spark: SparkSession, location: str) -> DataFrame:
    """Recover the partitions of a copy of the complementary store and count records per day."""
    store = _copy_store(Inputs.open(spark, location), COMPLEMENTARY)
    store.register()
    store.recover_partitions()
    return store.published().groupBy("creation_date").agg(row_count().alias("records"))


def _target_url() -> Column:
    return F.col("validated_url")


def _load_post_links(inputs: Inputs, *tables: str) -> DataFrame:
    posts = discovery.union_posts({name: inputs.table(name) for name in tables})
    return discovery.explode_post_links(posts).select("post_id", "url")


def _load_responses(spark: SparkSession, location: str) -> DataFrame:
    return cluster.repartition_if_small(
        Inputs.open(spark, location).table("api_responses")
    )


def _copy_store(inputs: Inputs, name: str) -> SnippetStore:
    store = SnippetStore.in_work_folder(inputs.spark, name)
    store.append_records(inputs.stored(name))
    return store
