"""Queries over API responses. The ``enrich_*`` queries make requests; none modifies a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import prevent_inlining
from linkreel.inputs import Inputs
from linkreel.operators import records, worklists
from linkreel.operators.batched_lookup import BatchedLookup
from linkreel.operators.lookup import join_responses
from linkreel.operators.throttled_lookup import ThrottledLookup
from linkreel.plans.worklist_queries import prioritized_worklist
from linkreel.service.pacing import Quota
from linkreel.service.protocol import MAX_IDS_PER_REQUEST


def lookup_join_metadata(spark: SparkSession, location: str) -> DataFrame:
    """Join the primary worklist to stored responses, showing which ids still need a request."""
    inputs = Inputs.open(spark, location)
    worklist = inputs.primary_worklist().select("video_id")
    return join_responses(worklist, inputs.table("api_responses"))


def enrich_resilient(spark: SparkSession, location: str) -> DataFrame:
    """Fetch the response for each worklist id, with its retries, wait time and API key."""
    inputs = Inputs.open(spark, location)
    return (
        inputs.lookup()
        .answers(inputs.primary_worklist().select("video_id"))
        .drop("answered_at")
    )


def enrich_rate_limited(spark: SparkSession, location: str) -> DataFrame:
    """Fetch each worklist id, most mentioned first, within each API key's rate limit and quota.

    ``sent_at`` is when the successful request was sent, and ``requests`` includes retries.
    """
    inputs = Inputs.open(spark, location)
    ledger_path = inputs.config.quota_ledger or cluster.new_work_dir(spark, "quota")
    lookup = ThrottledLookup(
        inputs.lookup(), inputs.config.quota or Quota(), ledger_path
    )
    worklist = prioritized_worklist(spark, location).select("video_id", "priority")
    responses = lookup.fetch(*cluster.checkpoint_with_count(worklist))
    since_epoch = F.make_dt_interval(secs=F.col("sent_at").cast("decimal(18,6)"))
    sent_at = F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    return responses.select(
        "video_id", "priority", "key_id", sent_at.alias("sent_at"), "requests", "body"
    )


def enrich_batched(
    spark: SparkSession, location: str, ids_per_request: int = MAX_IDS_PER_REQUEST
) -> DataFrame:
    """Fetch metadata for each worklist id, batching multiple ids per request to save quota.

    The ``outcome`` is ``found``, with the fields of the first matching item, ``unavailable`` if no
    item matches, or ``unanswered`` if the response is malformed even for a single-id request.
    """
    inputs = Inputs.open(spark, location)
    requests, request_count = cluster.checkpoint_with_count(
        inputs.primary_worklist().select("video_id")
    )
    responses = BatchedLookup(inputs.lookup(), ids_per_request).fetch(
        requests, request_count
    )
    is_found = ~F.col("is_tombstone")
    outcome = (
        F.when(is_found, "found").when(~is_found, "unavailable").otherwise("unanswered")
    )
    first_items = records.responses_to_outcomes(responses).filter(F.col("item_no") == 0)
    return first_items.select(
        F.col("requested_id").alias("video_id"),
        outcome.alias("outcome"),
        F.when(is_found, F.col("etag")).alias("etag"),
        "published_at",
        "title",
        "channel_id",
        "request_id",
    )


def response_records(spark: SparkSession, location: str) -> DataFrame:
    """Parse each stored response into typed records: one per item, or a tombstone."""
    return _load_response_records(spark, location).select(
        "requested_id",
        "id",
        "kind",
        "etag",
        "retrieved_at",
        "is_tombstone",
        "published_at",
        "title",
        "channel_id",
        "note",
    )


def serialize_record_json(spark: SparkSession, location: str) -> DataFrame:
    """Return each record as a store's JSON line, with its field names and serialized timestamps."""
    parsed_line = F.from_json(
        "line", "retrieved_at string, snippet struct<publishedAt string>"
    )
    lines = _load_response_records(spark, location).withColumn(
        "written", prevent_inlining(parsed_line)
    )
    field_names = F.sort_array(F.array_distinct(F.json_object_keys("line")))
    return lines.select(
        "requested_id",
        "id",
        "line",
        F.array_join(field_names, ",").alias("members"),
        F.col("written.snippet.publishedAt").alias("published_text"),
        F.col("written.retrieved_at").alias("retrieved_text"),
    )


def repeating_requests(spark: SparkSession, location: str) -> DataFrame:
    """Return ids that every run would request again, as no response produces a record for them."""
    body = F.when(F.col("has_response"), F.col("body")).otherwise("{}")
    responses = lookup_join_metadata(spark, location).withColumn("body", body)
    outcomes = cluster.checkpoint(
        records.responses_to_outcomes(responses).select("requested_id", "item_no", "id")
    )
    request_stats = outcomes.groupBy(F.col("requested_id").alias("video_id")).agg(
        F.count("id").cast("int").alias("returned_items"),
        F.min_by("id", "item_no").alias("first_returned_id"),
    )
    reason = F.when(F.col("returned_items") == 0, "unreadable").otherwise("other_id")
    return worklists.exclude_stored(request_stats, outcomes).select(
        "video_id", reason.alias("reason"), "returned_items", "first_returned_id"
    )


def _load_response_records(spark: SparkSession, location: str) -> DataFrame:
    responses = Inputs.open(spark, location).table("api_responses")
    return records.responses_to_records(cluster.repartition_if_small(responses))
