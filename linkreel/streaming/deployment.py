"""Entry points for a deployment's streams, which read from its configured table folders.

Each stream checkpoints to ``<folder>/state`` and, unless it appends to a store, writes its output
to ``<folder>/table``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linkreel.inputs import Inputs
from linkreel.sources.lines import parse_records
from linkreel.sources.quarantine import Quarantine
from linkreel.sources.schemas import POST_TABLES, PRIMARY
from linkreel.streaming import collectors, live_tables, retrievals
from linkreel.streaming.runner import (
    StreamRunner,
    read_parquet_stream,
    read_line_stream,
)


def collect(inputs: Inputs, folder: str, interval: str | None) -> StreamingQuery:
    """Collect linked videos into the primary store as their links arrive."""
    return collectors.collect_linked_videos(
        _read_table_stream(inputs, "validated_links"),
        inputs.rules,
        inputs.store(PRIMARY),
        inputs.lookup(),
        _create_runner(inputs, folder, interval),
        lambda: inputs.run_date,
    )


def post_queue(inputs: Inputs, folder: str, interval: str | None) -> StreamingQuery:
    """Queue videos from incoming posts that are not in either store."""
    feeds = {name: _read_table_stream(inputs, name) for name in POST_TABLES}
    runner = _create_runner(inputs, folder, interval)
    return collectors.queue_posted_videos(
        feeds, inputs.rules, inputs.stored_ids(), f"{folder}/table", runner
    )


def provenance(inputs: Inputs, folder: str, interval: str | None) -> StreamingQuery:
    """Maintain the provenance table of discovered videos."""
    return live_tables.track_provenance(
        _read_table_stream(inputs, "validated_links"),
        _read_table_stream(inputs, "related_videos"),
        inputs.rules,
        live_tables.provenance_table(inputs.spark, f"{folder}/table"),
        _create_runner(inputs, folder, interval),
    )


def ingest(inputs: Inputs, folder: str, interval: str | None) -> StreamingQuery:
    """Maintain a table of the primary store's latest records, quarantining malformed lines."""
    return live_tables.ingest_lines(
        _read_store_stream(inputs),
        live_tables.latest_records_table(inputs.spark, f"{folder}/table"),
        Quarantine(inputs.spark, f"{folder}/quarantine"),
        _create_runner(inputs, folder, interval),
    )


def hourly_shares(inputs: Inputs, folder: str, interval: str | None) -> StreamingQuery:
    """Maintain share counts per hour and channel."""
    return live_tables.count_hourly_shares(
        _read_table_stream(inputs, "validated_links"),
        inputs.rules,
        inputs.stored(),
        live_tables.hourly_shares_table(inputs.spark, f"{folder}/table"),
        _create_runner(inputs, folder, interval),
    )


def share_retrievals(
    inputs: Inputs, folder: str, interval: str | None
) -> StreamingQuery:
    """Join incoming links with the records arriving in the primary store."""
    return retrievals.match_retrievals(
        _read_table_stream(inputs, "validated_links"),
        parse_records(_read_store_stream(inputs)),
        inputs.rules,
        f"{folder}/table",
        _create_runner(inputs, folder, interval),
        salts=inputs.config.streams.salts,
        slot=timedelta(minutes=inputs.config.streams.slot_minutes),
    )


STREAMS = {
    "collect": collect,
    "post-queue": post_queue,
    "provenance": provenance,
    "ingest": ingest,
    "hourly-shares": hourly_shares,
    "share-retrievals": share_retrievals,
}


def _read_table_stream(inputs: Inputs, table: str) -> DataFrame:
    files_per_batch = inputs.config.streams.files_per_batch
    return read_parquet_stream(
        inputs.spark, table, inputs.location(table), files_per_batch
    )


def _read_store_stream(inputs: Inputs) -> DataFrame:
    files_per_batch = inputs.config.streams.files_per_batch
    return read_line_stream(inputs.spark, inputs.store(PRIMARY).path, files_per_batch)


def _create_runner(inputs: Inputs, folder: str, interval: str | None) -> StreamRunner:
    return StreamRunner(
        f"{folder}/state", interval, inputs.config.streams.state_partitions
    )
