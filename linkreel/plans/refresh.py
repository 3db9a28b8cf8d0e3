"""Refresh collected metadata. The collectors themselves never request a video twice."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.inputs import Inputs
from linkreel.operators import records, snippets
from linkreel.operators.lookup import Lookup
from linkreel.sources.keyed_table import KeyedTable
from linkreel.sources.schemas import STORES
from linkreel.sources.store import SnippetStore


def current_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each video's latest record, keyed by ``id``."""

    def keep_latest(df: DataFrame) -> DataFrame:
        return snippets.max_row_per_key(df, ["id"], snippets.RECENCY_ORDER)

    schema = """id string, store string, etag string, retrieved_at timestamp_ntz,
        is_tombstone boolean, title string, channel_id string, category_id string"""
    return KeyedTable(spark, path, schema, keep_latest)


def merge_store(table: KeyedTable, stored: DataFrame) -> None:
    """Upsert a store's rows into the current table. Merges are idempotent and order-independent."""
    table.upsert(
        snippets.flatten(stored.filter(F.col("id").isNotNull()), *table.columns)
    )


def merge_stores(inputs: Inputs, path: str) -> KeyedTable:
    """Merge both stores into the current table at ``path`` and return it."""
    table = current_table(inputs.spark, path)
    for name in STORES:
        merge_store(table, inputs.stored(name))
    return table


def refresh_stale(table: KeyedTable, lookup: Lookup, cutoff: datetime) -> DataFrame:
    """Refetch and replace hits whose ``retrieved_at`` is null or before the cutoff.

    The table is updated atomically after the last response, so a failed run leaves it unchanged.
    Returns every row after the update with its ``outcome``: ``not_due``, ``unanswered``,
    ``removed``, ``unchanged`` or ``changed``.
    """
    retrieved_at = F.col("retrieved_at")
    is_stale = retrieved_at.isNull() | (
        retrieved_at < F.lit(str(cutoff)).cast("timestamp_ntz")
    )
    stale_hits = table.read().filter(~F.col("is_tombstone") & is_stale)
    requests = stale_hits.select(
        F.col("id").alias("video_id"), "store", F.col("etag").alias("old_etag")
    )
    responses = lookup.answers(requests)
    refreshed = cluster.checkpoint(_first_matching_outcome(responses).drop("line"))
    table.replace_rows(refreshed.filter("is_own"), "id")

    outcome = (
        F.when(~F.col("is_own"), "unanswered")
        .when(F.col("is_tombstone"), "removed")
        .when(F.col("etag").eqNullSafe(F.col("old_etag")), "unchanged")
        .otherwise("changed")
    )
    outcomes = refreshed.select(
        F.col("requested_id").alias("id"), outcome.alias("outcome")
    )
    return (
        table.read()
        .join(outcomes, "id", "left")
        .fillna({"outcome": "not_due"})
        .select("id", "outcome", "etag", "retrieved_at", "is_tombstone", "title")
    )


def recheck_tombstones(
    stored: DataFrame, stores: dict[str, SnippetStore], lookup: Lookup, run_date: str
) -> DataFrame:
    """Refetch videos whose latest record is a tombstone, and store those that are now available.

    ``stored`` has the rows of all ``stores``, each with the name of its ``store``. A revived video
    is appended to the store that contains its tombstone. Returns one row per requested video, with
    its ``outcome``: ``revived``, ``unavailable`` or ``unanswered``.
    """
    previously_available = (
        stored.filter(F.col("snippet").isNotNull())
        .select(F.col("id").alias("video_id"), F.lit(True).alias("was_available"))
        .distinct()
    )
    requests = (
        snippets.get_latest_records(stored)
        .filter("is_tombstone")
        .select("video_id", "store", F.col("retrieved_at").alias("tombstoned_at"))
        .join(previously_available, "video_id", "left")
        .fillna({"was_available": False})
    )
    rechecked = cluster.checkpoint(_first_matching_outcome(lookup.answers(requests)))
    is_revived = F.col("is_own") & ~F.col("is_tombstone")
    revived = rechecked.filter(is_revived).withColumn("creation_date", F.lit(run_date))
    for name, store in stores.items():
        store.append_lines(revived.filter(F.col("store") == name))
        store.publish()

    outcome = (
        F.when(is_revived, "revived")
        .when(F.col("id").isNull(), "unanswered")
        .otherwise("unavailable")
    )
    return rechecked.select(
        F.col("requested_id").alias("id"),
        "tombstoned_at",
        "was_available",
        outcome.alias("outcome"),
        F.when(is_revived, F.col("title")).alias("title"),
    )


def _first_matching_outcome(responses: DataFrame) -> DataFrame:
    """Return each request's first record with the requested id (``is_own``), or else any row."""
    ranked = records.responses_to_outcomes(responses).withColumns(
        {
            "is_own": F.col("id").eqNullSafe(F.col("requested_id")),
            "earliness": -F.col("item_no"),
        }
    )
    return snippets.max_row_per_key(ranked, ["requested_id"], ("is_own", "earliness"))
