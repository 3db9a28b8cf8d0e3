"""Audit the link parsing rules for missed and malformed video ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel.functions import urls
from linkreel.functions.columns import prevent_inlining
from linkreel.functions.urls import LinkRules
from linkreel.inputs import Inputs
from linkreel.operators import discovery, worklists
from linkreel.operators.skew import salted_join
from linkreel.sources.schemas import COMPLEMENTARY, PRIMARY


def link_rule_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Count validated links by host and primary rule outcome (id extracted or failure reason)."""
    inputs = Inputs.open(spark, location)
    rules, url = inputs.rules, F.col("validated_url")
    outcome = (
        F.when(url.isNull(), "no_url")
        .when(~urls.is_valid_url(url), "invalid")
        .when(rules.watch_id(url).isNotNull(), "watch_id")
        .when(rules.is_watch_link(url), "watch_without_id")
        .when(rules.short_id(url).isNotNull(), "short_link")
        .otherwise("other")
    )
    link_counts = (
        inputs.links().groupBy(url).agg(F.count_distinct("link_id").alias("links"))
    )
    return link_counts.groupBy(
        urls.url_host(url).alias("host"), outcome.alias("outcome")
    ).agg(F.sum("links").alias("links"), F.count(url).alias("distinct_urls"))


def missed_video_ids(spark: SparkSession, location: str) -> DataFrame:
    """Extract ids from links that the primary rule skips: host variants, embeds and short links.

    ``is_new`` flags ids that appear in neither a watch link nor the primary store.
    """
    inputs = Inputs.open(spark, location)
    rules, url = inputs.rules, F.col("validated_url")
    recovered = (
        inputs.links()
        .filter(rules.watch_id(url).isNull())
        .withColumn(
            "video_id",
            prevent_inlining(rules.cut(_extract_lenient_id_text(url, rules))),
        )
        .filter(rules.is_well_formed(F.col("video_id")))
        .groupBy("video_id")
        .agg(F.count_distinct("link_id").alias("links"))
    )
    watch_link_ids = inputs.link_videos().select(F.col("video_id").alias("id"))
    flagged = worklists.flag_stored(recovered, watch_link_ids, inputs.stored(PRIMARY))
    return flagged.select("video_id", "links", (~F.col("is_held")).alias("is_new"))


def malformed_id_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report malformed worklist ids, each of which would waste a request.

    ``repaired_id`` is set when truncation yields a well-formed id.
    """
    inputs = Inputs.open(spark, location)
    rules, video_id = inputs.rules, F.col("video_id")
    pending = discovery.union_all(
        worklist.select(F.lit(job).alias("job"), video_id)
        for job, worklist in [
            (PRIMARY, inputs.primary_worklist()),
            (COMPLEMENTARY, inputs.complementary_worklist()),
        ]
    )
    failure_reason = (
        F.when(video_id == "", "empty")
        .when(F.length(video_id) < rules.id_length, "too_short")
        .when(F.length(video_id) > rules.id_length, "too_long")
        .otherwise("bad_character")
    )
    repaired_id = F.when(rules.is_well_formed(rules.cut(video_id)), rules.cut(video_id))
    malformed = pending.filter(~rules.is_well_formed(video_id)).withColumns(
        {"problem": failure_reason, "repaired_id": repaired_id}
    )
    stored_ids = worklists.distinct_stored_ids(inputs.stored()).select(
        video_id.alias("repaired_id"), F.lit(True).alias("repair_held")
    )
    report = salted_join(malformed, stored_ids, ["repaired_id"], "left").fillna(
        {"repair_held": False}
    )
    return report.select(*malformed.columns, "repair_held")


def _extract_lenient_id_text(url: Column, rules: LinkRules) -> Column:
    """Extract the substring starting at the id, matching any platform host case-insensitively."""
    domain = rules.watch_host.lower().removeprefix("www.")
    host = F.lower(urls.url_host(url))
    path = urls.url_path(url)
    path_id = F.regexp_extract(path, r"(?s)\A/(?:embed|shorts)/(.*)", 1)
    return F.when(
        host.isin(domain, f"www.{domain}", f"m.{domain}"),
        F.coalesce(rules.parameter_id(url), path_id),
    ).when(host == rules.short_marker.lower().rstrip("/"), F.substr(path, F.lit(2)))
