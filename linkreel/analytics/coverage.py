"""Reports on source contributions, collection coverage and backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkreel.functions.columns import row_count
from linkreel.inputs import Inputs
from linkreel.operators import snippets
from linkreel.sources.schemas import PRIMARY, SOURCE_TABLES


def video_mentions(spark: SparkSession, location: str) -> DataFrame:
    """Report mention counts and time ranges per video, which worklist flags do not capture."""
    return count_mentions(Inputs.open(spark, location).mentions())


def count_mentions(mentions: DataFrame) -> DataFrame:
    """Count distinct shares, origins, posts and accounts per video, with first and last seen times.

    Four ``count_distinct`` aggregates would expand every row five times. Instead, a post's account
    is split into its own row so that each row holds one id, and the deduplicated ids are counted.
    """
    count_aliases = {
        "link_id": "shares",
        "origin_video_id": "origins",
        "post_id": "posts",
        "user_id": "accounts",
    }
    account_flags = F.when(F.col("user_id").isNull(), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    is_account_row = F.col("as_account")
    exploded = mentions.withColumn("as_account", F.explode(account_flags)).withColumns(
        {
            "post_id": F.when(~is_account_row, F.col("post_id")),
            "user_id": F.when(is_account_row, F.col("user_id")),
        }
    )
    return (
        exploded.groupBy("video_id", *count_aliases)
        .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
        .groupBy("video_id")
        .agg(
            *(F.count(column).alias(name) for column, name in count_aliases.items()),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def source_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count videos by the exact combination of the six source tables they appear in."""
    combinations = (
        _build_source_flags(Inputs.open(spark, location))
        .groupBy(*SOURCE_TABLES)
        .agg(row_count().alias("videos"))
    )
    names = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in sorted(SOURCE_TABLES)))
    )
    return combinations.select(
        F.array_join(names, ",").alias("sources"),
        F.size(names).alias("source_count"),
        "videos",
    )


def collection_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count collected, unavailable and pending videos per source table and overall."""
    inputs = Inputs.open(spark, location)
    videos = _build_source_flags(inputs).join(inputs.current(), "video_id", "left")
    status = snippets.collection_status()

    def count_by_status(name: str, in_source: Column) -> Column:
        return F.struct(
            F.lit(name).alias("source_table"),
            F.count_if(in_source).alias("videos"),
            F.count_if(in_source & (status == "hit")).alias("hits"),
            F.count_if(in_source & (status == "tombstone")).alias("tombstones"),
            F.count_if(in_source & (status == "pending")).alias("pending"),
        )

    source_counts = [
        *(count_by_status(name, F.col(name)) for name in SOURCE_TABLES),
        count_by_status("all", F.lit(True)),
    ]
    coverage = F.try_divide(F.col("hits") + F.col("tombstones"), "videos")
    report = videos.agg(F.array(*source_counts).alias("rows")).select(F.inline("rows"))
    return report.withColumn("coverage", coverage)


def daily_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Compute the daily primary backlog to show whether collection keeps up with discovery."""
    inputs = Inputs.open(spark, location)

    def get_earliest_dates(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("video_id").agg(F.min("creation_date").alias(alias))

    stored = snippets.flatten(inputs.stored(PRIMARY), "video_id", "creation_date")
    videos = get_earliest_dates(inputs.primary_mentions(), "found_on").join(
        get_earliest_dates(stored, "stored_on"), "video_id", "left"
    )
    resolved_on = F.when(
        F.col("stored_on").isNotNull(), F.greatest("found_on", "stored_on")
    )
    events = videos.select(
        F.col("found_on").alias("discovered"), resolved_on.alias("settled")
    )
    daily_counts = (
        events.unpivot([], events.columns, "event", "creation_date")
        .filter(F.col("creation_date").isNotNull())
        .groupBy("creation_date")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in events.columns
            )
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    backlog = F.sum(F.col("discovered") - F.col("settled")).over(
        Window.orderBy("creation_date")
    )
    return daily_counts.withColumn("backlog", backlog)


def collector_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile scraper and API records per post to find posts or URLs that either one missed."""
    is_scraped = F.col("source_table").startswith("scraped")
    in_scraped = F.col("scraped")
    in_api = F.col("api")
    has_url = F.col("url").isNotNull()
    grouped_posts = (
        Inputs.open(spark, location)
        .posts()
        .withColumn("url", F.explode_outer("urls"))
        .groupBy("post_id", "url")
        .agg(
            F.bool_or(is_scraped).alias("scraped"), F.bool_or(~is_scraped).alias("api")
        )
        .groupBy("post_id")
    )
    status = (
        F.when(~F.bool_or(in_api), "scraped_only")
        .when(~F.bool_or(in_scraped), "api_only")
        .when(F.bool_or(has_url & (in_scraped != in_api)), "different")
        .otherwise("same")
    )
    return grouped_posts.agg(
        status.alias("status"),
        F.count_if(has_url & in_scraped & in_api).alias("shared_urls"),
        F.count_if(has_url & ~in_api).alias("scraped_only_urls"),
        F.count_if(has_url & ~in_scraped).alias("api_only_urls"),
    )


def _build_source_flags(inputs: Inputs) -> DataFrame:
    """Return one row per mentioned video, with a boolean flag for each source table."""
    flags = [
        F.bool_or(F.col("source_table") == name).alias(name) for name in SOURCE_TABLES
    ]
    return inputs.mentions().groupBy("video_id").agg(*flags)
