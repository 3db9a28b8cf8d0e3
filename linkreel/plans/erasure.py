"""Erase the metadata of removed videos while keeping their ids in the store.

An erased record is still a hit, so worklists are unaffected and collectors do not request it again.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import documents
from linkreel.functions.columns import row_count
from linkreel.operators import skew, snippets
from linkreel.sources import files
from linkreel.sources.lines import validate_lines
from linkreel.sources.store import SnippetStore, batch_name
from linkreel.sources.tables import empty_table

# Fields retained in an erased hit, in addition to an empty snippet.
RETAINED_FIELDS = ("kind", "etag", "id", "retrieved_at")


def find_removed_videos(stored: DataFrame) -> DataFrame:
    """Return ids whose latest record is a tombstone, materialized for consistency across stores."""
    removed_ids = (
        snippets.get_latest_records(stored).filter("is_tombstone").select("video_id")
    )
    return cluster.materialize_with_count(removed_ids)[0]


def erase_lines(lines: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Redact each ``line`` that is a hit for a removed video, keeping only `RETAINED_FIELDS`.

    ``removed_ids`` must be distinct. All other lines, including malformed ones, are unchanged.
    The operation is idempotent.
    """
    hit_id = F.when(~F.col("is_tombstone"), F.col("id")).alias("video_id")
    keyed_lines = validate_lines(lines).select(*lines.columns, hit_id)
    removal_flags = removed_ids.select("video_id", F.lit(True).alias("is_removed"))
    line = F.when(F.col("is_removed"), _redact_line(F.col("line"))).otherwise(
        F.col("line")
    )
    flagged = skew.salted_join(keyed_lines, removal_flags, ["video_id"], "left")
    return flagged.withColumn("line", line).select(*lines.columns)


def erase(
    source: SnippetStore, target: SnippetStore, removed_ids: DataFrame
) -> DataFrame:
    """Copy a store file by file to a new directory, applying `erase_lines`, and publish the copy.

    Source files are only read, so an interrupted run loses no data and resumes when rerun. A target
    containing anything other than this copy is rejected. Give it the source's table name to switch
    SQL users over. Returns the ``path`` and ``length`` of the superseded files. The metadata still
    exists until their owner deletes them.
    """
    spark = source.spark
    if files.qualify_path(spark, source.path) == files.qualify_path(spark, target.path):
        raise ValueError("a store cannot be erased into its own folder")
    source.finish_appends()
    target.finish_appends()
    superseded = empty_table(spark, "path string, length bigint")
    line_position = F.lit(0)
    if source.has_files():
        source_files = spark.read.format("binaryFile").load(
            files.escape_glob(source.path)
        )
        superseded = source_files.select("path", "length")
        line_position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )

    lines = source.lines().withColumn("place", line_position)
    compressed_name = F.concat(
        F.regexp_replace("file_name", r"\.bz2\z", ""), F.lit(".bz2")
    )
    redacted = erase_lines(lines, removed_ids).withColumn("file_name", compressed_name)
    if not target.has_files():
        target.append_files(
            redacted, batch_name(), "place", file_count=superseded.count()
        )
    elif _compute_checksum(target.lines()) != _compute_checksum(redacted):
        raise ValueError(
            f"{target.path} holds other lines already; erase into a new folder"
        )
    target.publish(replace=True)
    return superseded


def _redact_line(line: Column) -> Column:
    retained = F.filter(
        documents.parts(line),
        lambda member: documents.member_has_name(member, *RETAINED_FIELDS),
    )
    return documents.to_json_object(F.array_append(retained, '"snippet":{}'))


def _compute_checksum(lines: DataFrame) -> Row:
    row_hash = F.xxhash64("creation_date", "file_name", "line").cast("decimal(38,0)")
    return lines.agg(row_count(), F.sum(row_hash)).first()
