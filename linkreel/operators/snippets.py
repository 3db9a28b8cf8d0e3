"""Flatten stored records and select the latest record for each video."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each flattened column name to the SQL expression that reads it from a stored record.
_FIELD_EXPRESSIONS = {
    "video_id": "id",
    "is_tombstone": "snippet IS NULL",
    "published_at": "snippet.publishedAt",
    "title": "snippet.title",
    "description": "snippet.description",
    "channel_id": "snippet.channelId",
    "channel_title": "snippet.channelTitle",
    "category_id": "snippet.categoryId",
    "tags": "snippet.tags",
    "tag_count": "array_size(snippet.tags)",
    "default_language": "snippet.defaultLanguage",
    "audio_language": "snippet.defaultAudioLanguage",
    "localized_title": "snippet.localized.title",
    "default_width": "snippet.thumbnails.`default`.width",
    "maxres_url": "snippet.thumbnails.maxres.url",
    "maxres_width": "snippet.thumbnails.maxres.width",
}

# The latest record is the maximum by these columns; "primary" sorts after "complementary".
RECENCY_ORDER = ("retrieved_at", "etag", "store")


def flatten(records: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from stored records, by top-level or flattened field name."""
    return records.select(
        *(F.expr(_FIELD_EXPRESSIONS.get(name, name)).alias(name) for name in columns)
    )


def max_row_per_key(
    df: DataFrame, keys: list[str], order: tuple[str, ...]
) -> DataFrame:
    """Return the maximum row per key by the ``order`` columns, with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic. Unlike a window, the
    aggregate reduces the rows of a hot key before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order, *other_cols)).alias("best"))
    return max_rows.select(*keys, "best.*").select(*df.columns)


def get_latest_records(stored: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each video. The input must have a ``store`` column.

    Outputs ``video_id``, ``store``, ``retrieved_at``, ``etag``, ``is_tombstone`` and the additional
    flattened ``columns``. Only these columns are shuffled.
    """
    records_with_id = stored.filter(F.col("id").isNotNull())
    flattened = flatten(
        records_with_id, "video_id", *RECENCY_ORDER, "is_tombstone", *columns
    )
    return max_row_per_key(flattened, ["video_id"], RECENCY_ORDER)


def collection_status() -> Column:
    """Map ``is_tombstone`` to ``hit`` or ``tombstone``, or ``pending`` for an outer join's null."""
    is_tombstone = F.col("is_tombstone")
    return (
        F.when(is_tombstone, "tombstone")
        .when(~is_tombstone, "hit")
        .otherwise("pending")
    )
