"""Queries that run a write job and return its output.

Output goes to new directories under ``spark.checkpoint.dir``, so the configured stores are never
modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linkreel import cluster
from linkreel.inputs import Inputs
from linkreel.operators import snippets
from linkreel.plans import collect, refresh
from linkreel.plans.backfill import backfill
from linkreel.sources.keyed_table import KeyedTable
from linkreel.sources.lines import filter_malformed_lines
from linkreel.sources.quarantine import Quarantine
from linkreel.sources.schemas import PRIMARY, STORES
from linkreel.sources.store import SnippetStore


def collect_primary_first_run(spark: SparkSession, location: str) -> DataFrame:
    """Run the primary collector on an empty store, using only the link table as input."""
    store = SnippetStore.in_work_folder(spark, PRIMARY)
    inputs = (
        Inputs.open(spark, location)
        .without_table("related_videos")
        .with_store(PRIMARY, store)
    )
    collect.collect_primary(inputs, inputs.lookup())
    return collect.record_overview(store.published())


def collect_primary_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill a new primary store from the full source history and return its daily counts."""
    inputs = Inputs.open(spark, location)
    store = SnippetStore.in_work_folder(spark, PRIMARY)
    state_dir = cluster.new_work_dir(spark, "backfill")
    return backfill(inputs.primary_mentions(), store, inputs.lookup(), state_dir)


def sink_jsonl_partitioned(spark: SparkSession, location: str) -> DataFrame:
    """Append both stores' records to one bzip2 JSON Lines directory and read them back."""
    inputs = Inputs.open(spark, location)
    store = SnippetStore.in_work_folder(spark, "merged")
    for name in STORES:
        store.append_records(inputs.stored(name))
    return snippets.flatten(
        store.records(),
        "creation_date",
        "id",
        "etag",
        "retrieved_at",
        "is_tombstone",
        "published_at",
        "title",
        "description",
        "tag_count",
        "maxres_width",
    )


def quarantine_malformed_lines(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine malformed archived lines and return them with their location and reason."""
    quarantine = Quarantine(spark, cluster.new_work_dir(spark, "quarantine"))
    quarantine.append(
        filter_malformed_lines(Inputs.open(spark, location).table("archive_lines"))
    )
    return quarantine.read()


def current_snippets(spark: SparkSession, location: str) -> DataFrame:
    """Merge both stores and return the latest record for each video."""
    return _build_current_table(Inputs.open(spark, location)).read()


def refresh_stale_snippets(
    spark: SparkSession, location: str, cutoff: datetime = datetime(2024, 1, 18)
) -> DataFrame:
    """Refetch the hits retrieved before ``cutoff`` and return the current records."""
    inputs = Inputs.open(spark, location)
    return refresh.refresh_stale(_build_current_table(inputs), inputs.lookup(), cutoff)


def _build_current_table(inputs: Inputs) -> KeyedTable:
    return refresh.merge_stores(inputs, cluster.new_work_dir(inputs.spark, "current"))
