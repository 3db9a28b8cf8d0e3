"""Command-line interface: ``python -m linkreel <command>``. Exits non-zero on failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linkreel import catalog
from linkreel.analytics import store_audits
from linkreel.config import ConfigError
from linkreel.inputs import Inputs
from linkreel.plans import archive, crawl, erasure, refresh, run
from linkreel.plans.backfill import backfill
from linkreel.sources import worklist_csv
from linkreel.sources.quarantine import Quarantine
from linkreel.sources.schemas import COMPLEMENTARY, PRIMARY, STORES
from linkreel.sources.store import SnippetStore
from linkreel.sources.tables import MissingTableError
from linkreel.streaming import deployment

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and write or show the resulting DataFrame, if any."""
    options = _build_parser().parse_args(argv)
    if options.name == "list":
        for name, query in catalog.queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linkreel").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"linkreel {options.name}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    try:
        result = options.command(spark, options)
    except (ConfigError, MissingTableError) as error:
        logger.error("%s", error)
        return 2
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=60)
    return 0


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the primary collector and, if enabled, the complementary collector."""
    run.run_collectors(spark, options.config)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild a lost primary store from the full source history."""
    inputs = Inputs.open(spark, options.config)
    store = inputs.store(PRIMARY)
    return backfill(inputs.primary_mentions(), store, inputs.lookup(), options.state)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Recreate a store's table over its files and count its records per day."""
    store = Inputs.open(spark, options.config).store(options.store)
    store.publish(replace=True)
    return store_audits.count_daily_records(store.published())


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check each store file's record count against the request count in its name."""
    return store_audits.audit_files(
        Inputs.open(spark, options.config).store(options.store).lines()
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact a store into a new directory and point its table at that location."""
    source = Inputs.open(spark, options.config).store(options.store)
    target = SnippetStore(spark, options.target, source.table)
    return archive.compact(
        source, target, Quarantine(spark, options.quarantine), options.state
    )


def _import_archive(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import videos from archive_lines that are missing from the primary store."""
    inputs = Inputs.open(spark, options.config)
    store = inputs.store(PRIMARY)
    batch = archive.import_lines(inputs.table("archive_lines"), store)
    return store_audits.count_daily_records(store.published(batch))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the stores into the current-records table and refresh its stale hits."""
    inputs = Inputs.open(spark, options.config)
    table = refresh.merge_stores(inputs, options.table)
    return refresh.refresh_stale(table, inputs.lookup(), options.cutoff)


def _recheck(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Recheck unavailable videos and store those that are available again."""
    inputs = Inputs.open(spark, options.config)
    stores = {name: inputs.store(name) for name in inputs.config.stores}
    records = inputs.stored(*stores)
    return refresh.recheck_tombstones(records, stores, inputs.lookup(), inputs.run_date)


def _crawl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Crawl videos linked from descriptions until no new videos are found."""
    inputs = Inputs.open(spark, options.config)
    store = inputs.store(COMPLEMENTARY)
    lookup = inputs.lookup()
    records = _read_stored_and_staged(inputs)
    return crawl.crawl_description_links(
        records, store, lookup, inputs.rules, inputs.run_date
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy a store without the metadata of removed videos, and list the files to delete."""
    inputs = Inputs.open(spark, options.config)
    source = (
        SnippetStore(spark, *options.other)
        if options.other
        else inputs.store(options.store)
    )
    target = SnippetStore(spark, options.target, source.table)
    return erasure.erase(
        source, target, erasure.find_removed_videos(_read_stored_and_staged(inputs))
    )


def _read_stored_and_staged(inputs: Inputs) -> DataFrame:
    """Commit any appends left staged by an interrupted run, then read both stores."""
    for name in inputs.config.stores:
        inputs.store(name).finish_appends()
    return inputs.stored()


def _export_worklist(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the primary worklist as CSV."""
    worklist = Inputs.open(spark, options.config).primary_worklist()
    worklist_csv.write_worklist(worklist, options.target)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query over the configured table directories."""
    start_stream = deployment.STREAMS[options.stream]
    start_stream(
        Inputs.open(spark, options.config), options.folder, options.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query against a deployment or a directory of Parquet tables."""
    return catalog.queries()[options.query](spark, options.config)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linkreel", description="Collect and analyse video metadata."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, command: Command, with_store: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, output=None)
        subparser.add_argument(
            "-c", "--config", required=True, help="location of the configuration"
        )
        if inspect.signature(command).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="new folder for the result, instead of showing it"
            )
        if with_store:
            subparser.add_argument("--store", choices=STORES, default=PRIMARY)
        return subparser

    state_help = "folder in which progress is kept; give the same one to resume"
    add_command("collect", _collect)
    add_command("backfill", _backfill).add_argument(
        "--state", required=True, help=state_help
    )
    add_command("publish", _publish, with_store=True)
    add_command("audit", _audit, with_store=True)
    add_command("import-archive", _import_archive)
    add_command("recheck", _recheck)
    add_command("crawl", _crawl)
    add_command("export-worklist", _export_worklist).add_argument(
        "target", help="new folder"
    )
    add_command("query", _run_query).add_argument(
        "query", choices=catalog.queries(), metavar="query"
    )

    compact_parser = add_command("compact", _compact, with_store=True)
    compact_parser.add_argument(
        "--target", required=True, help="folder of the compacted store"
    )
    compact_parser.add_argument(
        "--quarantine", required=True, help="folder for damaged lines"
    )
    compact_parser.add_argument("--state", required=True, help=state_help)

    erase_parser = add_command("erase", _erase, with_store=True)
    erase_parser.add_argument(
        "--target", required=True, help="new folder for the cleaned store"
    )
    other_help = (
        "in place of a store: another folder of batch files, such as an archive"
    )
    erase_parser.add_argument(
        "--other", nargs=2, metavar=("FOLDER", "TABLE"), help=other_help
    )

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--table", required=True, help="folder of the table of current records"
    )
    refresh_parser.add_argument(
        "--cutoff", required=True, type=datetime.fromisoformat, help="UTC time"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("stream", choices=deployment.STREAMS)
    stream_parser.add_argument(
        "--folder", required=True, help="folder for the stream's state and tables"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser
