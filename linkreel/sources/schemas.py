"""Explicit schemas, which avoid an extra schema inference pass and prevent schema drift."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _post_schema(**link_fields: DataType) -> StructType:
    return _struct(
        post_id=LongType(),
        user_id=LongType(),
        screen_name=_STRING,
        posted_at=_TIMESTAMP,
        post_text=_STRING,
        **link_fields,
        creation_date=_STRING,
    )


# The record fields exposed by the published tables. Field names match the API's.
THUMBNAIL = _struct(url=_STRING, width=IntegerType(), height=IntegerType())
SNIPPET = _struct(
    publishedAt=_TIMESTAMP,
    title=_STRING,
    description=_STRING,
    channelId=_STRING,
    channelTitle=_STRING,
    categoryId=_STRING,
    tags=ArrayType(_STRING),
    liveBroadcastContent=_STRING,
    defaultLanguage=_STRING,
    defaultAudioLanguage=_STRING,
    localized=_struct(title=_STRING, description=_STRING),
    thumbnails=_struct(
        default=THUMBNAIL,
        medium=THUMBNAIL,
        high=THUMBNAIL,
        standard=THUMBNAIL,
        maxres=THUMBNAIL,
    ),
)
RECORD = _struct(
    kind=_STRING, etag=_STRING, id=_STRING, retrieved_at=_TIMESTAMP, snippet=SNIPPET
)
STORE = StructType([*RECORD.fields, StructField("creation_date", _STRING)])

SCRAPED_POST = _post_schema(urls=ArrayType(_STRING))
API_POST = _post_schema(
    entities=_struct(
        hashtags=ArrayType(_struct(text=_STRING)),
        urls=ArrayType(_struct(url=_STRING, expanded_url=_STRING)),
    )
)

TABLES = {
    "validated_links": _struct(
        link_id=LongType(),
        url=_STRING,
        validated_url=_STRING,
        status_code=IntegerType(),
        shared_at=_TIMESTAMP,
        creation_date=_STRING,
    ),
    "related_videos": _struct(
        origin_video_id=_STRING,
        id=_struct(kind=_STRING, videoId=_STRING),
        result_rank=IntegerType(),
        retrieved_at=_TIMESTAMP,
        creation_date=_STRING,
    ),
    "scraped_account_posts": SCRAPED_POST,
    "scraped_search_posts": SCRAPED_POST,
    "api_account_posts": API_POST,
    "api_search_posts": API_POST,
    "primary_snippets": STORE,
    "complementary_snippets": STORE,
    "archive_lines": _struct(
        file_name=_STRING, line_no=IntegerType(), line=_STRING, creation_date=_STRING
    ),
    "api_responses": _struct(
        video_id=_STRING,
        answered_at=_TIMESTAMP,
        body=_STRING,
        faults=ArrayType(_STRING),
    ),
    "api_keys": _struct(
        key_id=LongType(), developer_key=_STRING, rejected=BooleanType()
    ),
}

POST_TABLES = (
    "scraped_account_posts",
    "scraped_search_posts",
    "api_account_posts",
    "api_search_posts",
)
SOURCE_TABLES = ("validated_links", "related_videos", *POST_TABLES)

# Each collector has a store of the same name.
PRIMARY = "primary"
COMPLEMENTARY = "complementary"
STORES = (PRIMARY, COMPLEMENTARY)
