"""Keyed tables maintained by streaming queries.

Each ``*_table`` function opens a table for reading or writing, and the function after it starts
the stream that updates it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkreel import cluster
from linkreel.functions import times
from linkreel.functions.columns import row_count
from linkreel.functions.urls import LinkRules
from linkreel.operators import discovery, snippets
from linkreel.sources import tables
from linkreel.sources.keyed_table import KeyedTable
from linkreel.sources.lines import filter_malformed_lines, parse_records
from linkreel.sources.quarantine import Quarantine
from linkreel.streaming.runner import StreamRunner


def provenance_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of discovered videos, with source flags and first and last seen times."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("video_id").agg(
            F.max("post_stream").alias("post_stream"),
            F.max("related_video").alias("related_video"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    schema = """video_id string, post_stream bigint, related_video bigint,
        first_seen timestamp_ntz, last_seen timestamp_ntz"""
    return KeyedTable(spark, path, schema, merge)


def track_provenance(
    links: DataFrame,
    related: DataFrame,
    rules: LinkRules,
    table: KeyedTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Upsert both streams into a `provenance_table`. Min/max merging makes replays idempotent."""

    def to_provenance_rows(
        mentions: DataFrame, time_column: str, is_link: bool
    ) -> DataFrame:
        return discovery.drop_null_ids(mentions).select(
            "video_id",
            F.lit(is_link).cast("long").alias("post_stream"),
            F.lit(not is_link).cast("long").alias("related_video"),
            F.col(time_column).alias("first_seen"),
            F.col(time_column).alias("last_seen"),
        )

    link_rows = to_provenance_rows(
        discovery.link_mentions(links, rules), "shared_at", is_link=True
    )
    related_rows = to_provenance_rows(
        discovery.related_mentions(related), "retrieved_at", is_link=False
    )
    return runner.for_each_batch(link_rows.unionByName(related_rows), table.upsert)


def latest_records_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each video's latest record across the ingested batch files."""

    def merge(rows: DataFrame) -> DataFrame:
        return snippets.max_row_per_key(
            rows, ["id"], ("retrieved_at", "etag", "creation_date")
        )

    schema = """id string, etag string, retrieved_at timestamp_ntz, is_tombstone boolean,
        title string, creation_date string"""
    return KeyedTable(spark, path, schema, merge)


def ingest_lines(
    lines: DataFrame, table: KeyedTable, quarantine: Quarantine, runner: StreamRunner
) -> StreamingQuery:
    """Upsert a stream of lines into a `latest_records_table`, quarantining malformed ones."""

    def ingest_batch(batch_lines: DataFrame, batch: str) -> None:
        # Cache the lines: both writes need them, and bzip2 is too slow to decompress twice.
        batch_lines.persist()
        try:
            quarantine.append(filter_malformed_lines(batch_lines), batch)
            table.upsert(
                snippets.flatten(parse_records(batch_lines), *table.columns), batch
            )
        finally:
            batch_lines.unpersist()

    return runner.for_each_batch(lines, ingest_batch)


def hourly_shares_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of share counts per hour and channel. ``channel_id`` is null if unknown."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour_start", "channel_id").agg(
            F.sum("shares").alias("shares")
        )

    schema = "hour_start timestamp_ntz, channel_id string, shares bigint"
    return KeyedTable(spark, path, schema, merge)


def count_hourly_shares(
    links: DataFrame,
    rules: LinkRules,
    stored_records: DataFrame,
    table: KeyedTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Count each share exactly once in an `hourly_shares_table`, however late it arrives.

    The video-to-channel lookup is snapshotted from the stored records each time the stream starts,
    and bucketed so no batch shuffles it. Each batch is pre-aggregated by hour and video before the
    join to avoid skew from viral videos.
    """
    channels = tables.materialize_bucketed_once(
        stored_records.sparkSession,
        cluster.new_work_dir(stored_records.sparkSession, "channels"),
        "video_id",
        lambda: snippets.get_latest_records(stored_records, "channel_id").select(
            "video_id", "channel_id"
        ),
    )
    deduplicated_shares = (
        discovery.link_mentions(links, rules)
        .select("link_id", "video_id", "shared_at")
        .dropna()
        .dropDuplicates(["link_id"])
    )

    def count_batch(shares: DataFrame, batch: str) -> None:
        hour = times.floor_time(F.col("shared_at"), timedelta(hours=1)).alias(
            "hour_start"
        )
        counts = shares.groupBy(hour, "video_id").agg(row_count().alias("shares"))
        # Force evaluation even if the upsert skips a replay, or the stream won't commit its state.
        table.upsert(
            cluster.checkpoint(counts).join(channels, "video_id", "left"), batch
        )

    return runner.for_each_batch(deduplicated_shares, count_batch)
