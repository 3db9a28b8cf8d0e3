"""Convert API responses into store records.

A response produces one *hit* per item, keyed by the item's id. A response without items produces
one *tombstone* keyed by the requested id, so the video is not requested again. A malformed
response produces no record, and its id stays on the worklist.
"""

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel.functions import documents, times
from linkreel.functions.columns import prevent_inlining

# The description written to every tombstone line.
TOMBSTONE_NOTE = "Video unavailable. It has probably been removed by the user."

_ITEM_SCHEMA = "id string, kind string, etag string, snippet string"
_ENVELOPE_SCHEMA = f"kind string, etag string, items array<struct<{_ITEM_SCHEMA}>>"
_SNIPPET_SCHEMA = (
    "publishedAt string, title string, channelId string, categoryId string"
)


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add each body's parsed ``envelope``, plus its ``members`` and ``items`` as raw JSON text.

    All are null unless the body is valid: a single JSON object whose ``items`` is missing, null, or
    a list of objects with ids.
    """
    envelope = F.expr(documents.parse_object_sql("body", _ENVELOPE_SCHEMA))
    has_missing_id = F.exists("envelope.items", lambda item: item["id"].isNull())
    members, items = _members_and_items()
    return (
        responses.withColumn("envelope", prevent_inlining(envelope))
        .withColumn(
            "envelope", F.when(has_missing_id, None).otherwise(F.col("envelope"))
        )
        .withColumn("members", F.when(F.col("envelope").isNotNull(), members))
        .withColumn("items", F.when(F.col("envelope.items").isNotNull(), items))
    )


def responses_to_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per record, and one row with a null ``id`` per malformed response.

    Consumes ``video_id``, ``body`` and ``answered_at``, and passes other columns through. Outputs
    ``requested_id``, ``item_no`` (0-based), ``id``, ``is_tombstone``, the record's main fields, and
    ``line``: the full item or envelope serialized for the store. Hits and tombstones share one
    projection, so the responses are evaluated once. Only ``line`` requires splitting the raw JSON
    text, and a plan that does not select it skips that work.
    """
    passthrough_cols = [
        name
        for name in responses.columns
        if name not in ("video_id", "body", "answered_at")
    ]
    is_tombstone = _is_tombstone()
    answered_at = F.col("answered_at")
    published_at = F.col("described.publishedAt")

    def choose_by_record_type(tombstone: Column, hit: Column) -> Column:
        return F.when(is_tombstone, tombstone).otherwise(hit)

    return (
        parse_envelopes(responses)
        .select("*", F.posexplode_outer("envelope.items").alias("item_no", "hit"))
        .withColumn("described", F.from_json("hit.snippet", _SNIPPET_SCHEMA))
        .select(
            *passthrough_cols,
            F.col("video_id").alias("requested_id"),
            F.coalesce("item_no", F.lit(0)).alias("item_no"),
            choose_by_record_type(F.col("video_id"), F.col("hit.id")).alias("id"),
            choose_by_record_type(F.col("envelope.kind"), F.col("hit.kind")).alias(
                "kind"
            ),
            choose_by_record_type(F.col("envelope.etag"), F.col("hit.etag")).alias(
                "etag"
            ),
            times.floor_time(answered_at, timedelta(milliseconds=1)).alias(
                "retrieved_at"
            ),
            is_tombstone.alias("is_tombstone"),
            times.parse_time(times.normalize_service_time(published_at)).alias(
                "published_at"
            ),
            F.col("described.title").alias("title"),
            F.col("described.channelId").alias("channel_id"),
            F.col("described.categoryId").alias("category_id"),
            F.when(is_tombstone, TOMBSTONE_NOTE).alias("note"),
            _to_json_line().alias("line"),
        )
    )


def responses_to_records(responses: DataFrame) -> DataFrame:
    """Return the rows of `responses_to_outcomes`, excluding malformed responses."""
    return responses_to_outcomes(responses).filter(F.col("id").isNotNull())


def outcome_counts() -> dict[str, Column]:
    """Return `responses_to_outcomes` aggregates: requests, hits, tombstones and unanswered ids."""
    return {
        "requested": F.count_if(F.col("item_no") == 0),
        "hits": F.count_if(~F.col("is_tombstone")),
        "tombstones": F.count_if("is_tombstone"),
        "unanswered": F.count_if(F.col("id").isNull()),
    }


def _is_tombstone() -> Column:
    return F.when(F.col("envelope").isNotNull(), F.col("hit").isNull())


# This expression and the next take thousands of JVM calls to build, so they are cached.
@cache
def _members_and_items() -> tuple[Column, Column]:
    members = documents.parts(documents.remove_line_breaks(F.col("body")))
    return members, documents.parts(documents.get_last_value(F.col("members"), "items"))


@cache
def _to_json_line() -> Column:
    """Serialize the envelope or item, preserving all members verbatim except those set here."""

    def normalize_timestamp(raw_timestamp: Column) -> Column:
        return documents.quote_json_string(
            times.normalize_service_time(documents.unquote_json_string(raw_timestamp))
        )

    def normalize_snippet(raw_snippet: Column) -> Column:
        members = documents.update_member(
            documents.parts(raw_snippet), "publishedAt", '"', normalize_timestamp
        )
        return documents.to_json_object(members)

    tombstone_fields = {"id": F.col("video_id"), "description": F.lit(TOMBSTONE_NOTE)}
    tombstone = documents.upsert_string_members(F.col("members"), **tombstone_fields)
    item = documents.parts(F.get("items", F.col("item_no")))
    hit = documents.update_member(item, "snippet", "{", normalize_snippet)
    members = F.when(_is_tombstone(), tombstone).otherwise(hit)
    retrieved_at = times.format_time(F.col("answered_at"))
    return documents.to_json_object(
        documents.upsert_string_members(members, retrieved_at=retrieved_at)
    )
