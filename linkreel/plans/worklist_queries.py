"""Queries over source mentions and collector worklists. None of them calls the service.

Like all queries, each takes a Spark session and a location accepted by `Inputs.open`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import urls
from linkreel.functions.columns import row_count
from linkreel.inputs import Inputs
from linkreel.operators import discovery, worklists
from linkreel.sources import worklist_csv
from linkreel.sources.schemas import COMPLEMENTARY, PRIMARY, STORES


def url_fields(spark: SparkSession, location: str) -> DataFrame:
    """Parse each validated URL's host, path and id parameter, and extract ids by the link rules."""
    inputs = Inputs.open(spark, location)
    rules, url = inputs.rules, F.col("validated_url")
    links = inputs.links().select("link_id", url).distinct()
    parsed = links.withColumns(
        {
            "host": urls.url_host(url),
            "path": urls.url_path(url),
            "v_param": rules.parameter_id(url),
        }
    )
    watch_id = F.when(F.col("host") == rules.watch_host, F.col("v_param"))
    short_id = F.when(rules.is_short_link(url), rules.path_id(F.col("path")))
    return parsed.withColumns({"watch_id": watch_id, "short_id": short_id}).drop(url)


def unnest_post_urls(spark: SparkSession, location: str) -> DataFrame:
    """Explode the links of the flat and nested post tables into one row per array element."""
    links = discovery.explode_post_links(Inputs.open(spark, location).posts())
    return links.select(
        "source_table", "post_id", "user_id", "posted_at", "url_no", "url"
    )


def harvest_post_videos(spark: SparkSession, location: str) -> DataFrame:
    """Return all videos from watch links and short links in posts, including stored videos."""
    return discovery.drop_null_ids(
        Inputs.open(spark, location).complementary_candidates()
    )


def primary_worklist(spark: SparkSession, location: str) -> DataFrame:
    """The linked or related videos that the primary store lacks, and which sources name them."""
    return Inputs.open(spark, location).primary_worklist()


def complementary_worklist(spark: SparkSession, location: str) -> DataFrame:
    """Return the videos linked in posts that are missing from both stores."""
    return Inputs.open(spark, location).complementary_worklist()


def backlog_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each collector's candidate count and the exact number of ids it would request."""
    inputs = Inputs.open(spark, location)
    return discovery.union_all(
        worklists.flag_stored(discovery.drop_null_ids(candidates), stored_ids).agg(
            F.lit(job).alias("job"),
            row_count().alias("candidates"),
            F.count_if(~F.col("is_held")).alias("video_count"),
        )
        for job, candidates, stored_ids in [
            (PRIMARY, inputs.primary_candidates(), inputs.stored_ids(PRIMARY)),
            (COMPLEMENTARY, inputs.complementary_candidates(), inputs.stored_ids()),
        ]
    )


def strict_worklists(spark: SparkSession, location: str) -> DataFrame:
    """Build worklists with SQL ``NOT IN`` semantics: a null stored id empties a job's worklist."""
    inputs = Inputs.open(spark, location)
    id_sets = {
        "linked": worklists.tagged_mentions(
            inputs.links(), inputs.related(), inputs.rules
        ),
        "posted": discovery.post_mentions(inputs.posts(), inputs.rules),
    } | {name: inputs.stored_ids(name).toDF("video_id") for name in STORES}
    worklist_specs = {
        "first_run": ("linked", []),
        PRIMARY: ("linked", [PRIMARY]),
        COMPLEMENTARY: ("posted", STORES),
    }
    return worklists.build_not_in_worklists(
        worklists.build_memberships(id_sets), worklist_specs
    )


def worklist_csv_roundtrip(spark: SparkSession, location: str) -> DataFrame:
    """Export the primary worklist as CSV and read it back."""
    path = cluster.new_work_dir(spark, "worklist")
    worklist_csv.write_worklist(primary_worklist(spark, location), path)
    return worklist_csv.read_worklist(spark, path, worklists.PRIMARY_WORKLIST_SCHEMA)


def prioritized_worklist(spark: SparkSession, location: str) -> DataFrame:
    """Rank the primary worklist by shares, then related-list origins, for quota-limited runs."""
    return Inputs.open(spark, location).prioritized_worklist()


def description_worklist(spark: SparkSession, location: str) -> DataFrame:
    """Return the videos linked in collected videos' descriptions but missing from both stores."""
    inputs = Inputs.open(spark, location)
    links = discovery.extract_description_links(F.col("description"))
    hits_with_links = inputs.current_hits("description").withColumn("links", links)
    linked_videos = (
        discovery.extract_linked_videos(hits_with_links, inputs.rules)
        .groupBy("video_id")
        .agg(
            F.count_distinct("referrer").alias("referrers"),
            F.min("referrer").alias("first_referrer"),
        )
    )
    return worklists.exclude_stored(linked_videos, inputs.stored())
