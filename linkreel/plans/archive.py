"""Batch file maintenance: archive imports and small-file compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import row_count, zero_if_null
from linkreel.operators import snippets, worklists
from linkreel.sources import files
from linkreel.sources.lines import validate_lines, parse_records
from linkreel.sources.quarantine import Quarantine
from linkreel.sources.store import FILE_SUFFIX, SnippetStore, batch_name


def import_lines(archive: DataFrame, store: SnippetStore) -> str:
    """Append the latest archived line of each video missing from the store, and publish the store.

    ``archive`` has ``file_name``, ``line_no``, ``line`` and ``creation_date``. Lines are copied
    verbatim and keep their date. The import is idempotent. Returns the batch name.
    """
    order = ("retrieved_at", "file_name", "line_no")
    records = parse_records(archive, "file_name", "line_no", "line")
    archived = snippets.flatten(records, "video_id", *order, "creation_date", "line")
    latest = snippets.max_row_per_key(archived, ["video_id"], order)
    store.finish_appends()
    batch = store.append_lines(worklists.exclude_stored(latest, store.ids.read()))
    store.publish()
    return batch


def compact(
    source: SnippetStore,
    target: SnippetStore,
    quarantine: Quarantine,
    state_dir: str,
    bytes_per_file: int = 512 * 2**20,
) -> DataFrame:
    """Deduplicate each day's valid lines, compact them into a new store, and publish it.

    Malformed lines are quarantined. The source is only read, so an interrupted run loses no data
    and resumes when rerun with the same ``state_dir``. Give the target the source's table name to
    switch SQL users over. Files hold about ``bytes_per_file`` before compression, but a day's file
    count never increases. Returns a report of line and file counts per day.
    """
    spark = source.spark
    if files.qualify_path(spark, source.path) == files.qualify_path(spark, target.path):
        raise ValueError("a store cannot be compacted into its own folder")
    # Materialize as Parquet so the slow bzip2 files are read once for all the steps below.
    validated = files.materialize_once(
        spark,
        f"{state_dir}/lines",
        lambda: validate_lines(source.lines()).drop("id", "is_tombstone"),
    )
    is_malformed = F.col("reason").isNotNull()
    source_stats = validated.groupBy("creation_date").agg(
        F.count_distinct("file_name").alias("files_before"),
        row_count().alias("lines_before"),
        F.count_if(is_malformed).alias("lines_quarantined"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )
    # The stats have one row per calendar day, so they are small enough to broadcast.
    file_count = F.least("files_before", F.ceil(F.col("bytes") / bytes_per_file))
    source_stats, totals = cluster.checkpoint_with_metrics(
        source_stats, files=F.sum(file_count)
    )
    files_per_day = F.broadcast(
        source_stats.select("creation_date", file_count.alias("files"))
    )

    batch = batch_name(files.qualify_path(spark, state_dir))
    file_index = F.pmod(F.xxhash64("line"), "files")
    deduplicated = (
        validated.filter(~is_malformed)
        .select("creation_date", "line")
        .distinct()
        .join(files_per_day, "creation_date")
        .withColumn(
            "file_name", F.format_string(f"{batch}%08x{FILE_SUFFIX}", file_index)
        )
    )
    quarantine.append(validated.filter(is_malformed), batch)
    target.append_files(deduplicated, batch, "line", file_count=totals["files"] or 0)
    target.publish(replace=True)
    return _compaction_report(source_stats, target)


def _compaction_report(source_stats: DataFrame, target: SnippetStore) -> DataFrame:
    target_stats = (
        target.lines()
        .groupBy("creation_date")
        .agg(
            row_count().alias("lines_kept"),
            F.count_distinct("file_name").alias("files_after"),
        )
    )
    joined = source_stats.join(target_stats, "creation_date", "left").select(
        *source_stats.columns, *zero_if_null("lines_kept", "files_after")
    )
    duplicate_count = (
        F.col("lines_before") - F.col("lines_quarantined") - F.col("lines_kept")
    )
    return joined.select(
        "creation_date",
        "files_before",
        "lines_before",
        "lines_kept",
        duplicate_count.alias("repeats_dropped"),
        "lines_quarantined",
        "files_after",
    )
