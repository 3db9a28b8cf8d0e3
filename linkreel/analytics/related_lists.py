"""Channel-to-channel flows in related-video lists, and list churn between crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import row_count, zero_if_null
from linkreel.inputs import Inputs
from linkreel.operators import discovery
from linkreel.operators.ordered import OrderedRows
from linkreel.operators.skew import salted_join


def related_channel_flows(spark: SparkSession, location: str) -> DataFrame:
    """Count related-video edges per channel pair, with their share of the source's outflow."""
    inputs = Inputs.open(spark, location)
    video_channels = cluster.checkpoint(
        inputs.current_hits("channel_id").select("video_id", "channel_id").dropna()
    )
    edges = discovery.related_edges(inputs.related())
    edge_counts = (
        salted_join(edges, video_channels.toDF("source", "from_channel"), ["source"])
        .groupBy("from_channel", "target")
        .agg(row_count().alias("edges"))
    )
    flows, flow_count = cluster.checkpoint_with_count(
        salted_join(
            edge_counts, video_channels.toDF("target", "to_channel"), ["target"]
        )
        .groupBy("from_channel", "to_channel")
        .agg(F.sum("edges").alias("edges"), row_count().alias("target_videos"))
    )
    outflows = flows.groupBy("from_channel").agg(F.sum("edges").alias("outflow"))
    return salted_join(flows, outflows, ["from_channel"], fact_count=flow_count).select(
        *flows.columns, (F.col("edges") / F.col("outflow")).alias("outflow_share")
    )


def related_list_churn(spark: SparkSession, location: str) -> DataFrame:
    """Report related-list churn between crawls to assess whether recrawling is worthwhile."""
    return compute_list_churn(Inputs.open(spark, location).related())


def compute_list_churn(related: DataFrame) -> DataFrame:
    """Count the retained, added, dropped and first-seen videos in each recrawl.

    Lists are compared by joining individual entries and are never collected into a single row.
    """
    crawl_keys = ["origin_video_id", "retrieved_at"]
    mentions = (
        discovery.related_mentions(related)
        .dropna(subset=crawl_keys)
        .select(*crawl_keys, "video_id")
    )
    entries, entry_count = cluster.checkpoint_with_count(mentions.distinct())
    list_sizes = entries.groupBy(*crawl_keys).agg(F.count("video_id").alias("size"))
    recrawls = cluster.checkpoint(
        OrderedRows.of(list_sizes, ["origin_video_id"], ["retrieved_at"])
        .with_max_before("previous", F.struct("retrieved_at", "size"))
        .rows()
        .filter(F.col("previous").isNotNull())
        .withColumn("previous_at", F.col("previous.retrieved_at"))
    )
    valid_entries = discovery.drop_null_ids(entries)
    previous_entries = valid_entries.withColumnRenamed("retrieved_at", "previous_at")
    retained_counts = (
        salted_join(
            valid_entries,
            recrawls.select(*crawl_keys, "previous_at"),
            crawl_keys,
            fact_count=entry_count,
        )
        .join(previous_entries, previous_entries.columns, "left_semi")
        .groupBy(*crawl_keys)
        .agg(row_count().alias("kept"))
    )
    first_seen_counts = (
        valid_entries.groupBy("origin_video_id", "video_id")
        .agg(F.min("retrieved_at").alias("retrieved_at"))
        .groupBy(*crawl_keys)
        .agg(row_count().alias("first_time"))
    )
    recrawl_stats = (
        recrawls.join(retained_counts, crawl_keys, "left")
        .join(first_seen_counts, crawl_keys, "left")
        .select(*recrawls.columns, *zero_if_null("kept", "first_time"))
    )
    return recrawl_stats.select(
        *crawl_keys,
        "previous_at",
        "kept",
        (F.col("size") - F.col("kept")).alias("added"),
        (F.col("previous.size") - F.col("kept")).alias("dropped"),
        "first_time",
    )
