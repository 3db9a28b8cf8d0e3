"""Video metadata version history and point-in-time enrichment of shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel.functions import times
from linkreel.inputs import Inputs
from linkreel.operators import discovery, snippets
from linkreel.operators.ordered import OrderedRows

_STATE_COLUMNS = ("is_tombstone", "title", "channel_title", "category_id")


def snippet_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each video's version history: renames, category changes, removals and restorations."""
    return versions(Inputs.open(spark, location).stored())


def versions(stored: DataFrame) -> DataFrame:
    """Collapse consecutive retrievals with the same state into numbered versions (SCD Type 2).

    A new version starts when a video is renamed, recategorised, removed or restored. It is valid
    until the next one starts.
    """
    retrievals = _deduplicate_retrievals(stored, *_STATE_COLUMNS).select(
        "video_id", "retrieved_at", F.struct(*_STATE_COLUMNS).alias("state")
    )
    is_new_version = ~F.col("state").eqNullSafe(F.col("previous.state"))
    numbered = (
        OrderedRows.of(retrievals, ["video_id"], ["retrieved_at"])
        .with_max_before("previous", F.struct("retrieved_at", "state"))
        .with_sum_before("earlier_versions", is_new_version.cast("int"))
        .rows()
    )
    # A retrieval that starts a version also closes the previous one, so emit a row for both.
    prev_version = F.col("earlier_versions")
    row_version = prev_version + is_new_version.cast("int")
    exploded = numbered.withColumn(
        "version", F.explode(F.sequence(prev_version, row_version))
    )
    in_version = F.col("version") == row_version
    retrieved_at = F.col("retrieved_at")
    return (
        exploded.filter(F.col("version") > 0)
        .groupBy(F.col("video_id").alias("id"), "version")
        .agg(
            F.min(F.when(in_version, retrieved_at)).alias("valid_from"),
            F.min(F.when(~in_version, retrieved_at)).alias("valid_to"),
            F.max(F.when(in_version, F.col("state"))).alias("state"),
            F.count_if(in_version).alias("retrievals"),
        )
        .select(
            "id",
            F.col("version").cast("int"),
            "valid_from",
            "valid_to",
            "state.*",
            "retrievals",
        )
    )


def enriched_shares(spark: SparkSession, location: str) -> DataFrame:
    """Enrich each share with its video's metadata as of the time the link was shared."""
    inputs = Inputs.open(spark, location)
    return with_metadata_as_of(inputs.shares(), inputs.stored())


def with_metadata_as_of(shares: DataFrame, stored: DataFrame) -> DataFrame:
    """As-of join each share to the latest record at or before ``shared_at``, or else the earliest.

    Shares and records are unioned into one timeline per video, so the cost scales with the sum of
    their row counts rather than the product. A copy of the earliest record sorts first in each
    timeline as the fallback.
    """
    fields = ("is_tombstone", "title", "channel_id", "published_at")
    records = _deduplicate_retrievals(stored, *fields).select(
        "video_id",
        F.col("retrieved_at").alias("time"),
        F.struct("retrieved_at", *fields).alias("record"),
    )
    earliest = records.groupBy("video_id").agg(F.min("record").alias("record"))
    timeline = discovery.union_all(
        [earliest, records, shares.withColumnRenamed("shared_at", "time")]
    )
    # Nulls sort first, so a record (null link_id) precedes shares with the same timestamp.
    matched = (
        OrderedRows.of(timeline, ["video_id"], ["time", "link_id"])
        .with_max_before("known", F.col("record"))
        .rows()
        .filter(F.col("record").isNull())
        .select("link_id", "video_id", F.col("time").alias("shared_at"), "known.*")
    )
    return matched.select(
        "link_id",
        "video_id",
        "shared_at",
        snippets.collection_status().alias("status"),
        "retrieved_at",
        "title",
        "channel_id",
        times.seconds_between(F.col("published_at"), F.col("shared_at")).alias(
            "age_seconds"
        ),
    )


def _deduplicate_retrievals(stored: DataFrame, *columns: str) -> DataFrame:
    """Keep the row with the greatest etag for each non-null video id and retrieval time."""
    flattened = snippets.flatten(stored, "video_id", "retrieved_at", "etag", *columns)
    keys = ["video_id", "retrieved_at"]
    return snippets.max_row_per_key(flattened.dropna(subset=keys), keys, ("etag",))
