"""Redirect chain resolution for shortened URLs, based on the validated links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.inputs import Inputs
from linkreel.operators.discovery import union_all
from linkreel.operators.skew import salted_join


def resolve_redirect_chains(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each posted URL to its final target, finding videos a single validation missed."""
    inputs = Inputs.open(spark, location)
    final_url = F.col("final_url")
    return resolve_final_targets(inputs.links()).select(
        "*",
        inputs.rules.watch_id(final_url).alias("video_id"),
        final_url.isNull().alias("is_loop"),
    )


def resolve_final_targets(links: DataFrame) -> DataFrame:
    """Return each ``url`` with its ``final_url`` and ``hops``, both null if it leads into a loop.

    A URL initially points to the target of its latest successful validation. Each iteration of
    pointer jumping replaces a pointer with its target's pointer, doubling the distance covered.
    An iteration always resolves the shortest remaining chain that terminates, so if it resolves
    none, only loops are left.
    """
    url, is_open = F.col("url"), F.col("is_open")
    validation = F.when(
        F.col("validated_url").isNotNull(), F.struct("link_id", "validated_url")
    )
    pointers = (
        links.filter(url.isNotNull())
        .groupBy("url")
        .agg(F.coalesce(F.max(validation)["validated_url"], url).alias("final_url"))
        .withColumn("is_open", F.col("final_url") != url)
        .withColumn("hops", is_open.cast("long"))
    )
    resolved: list[DataFrame] = []
    prev_open_count = None
    while True:
        pointers, metrics = cluster.checkpoint_with_metrics(
            pointers, open=F.count_if(is_open)
        )
        resolved.append(pointers.filter(~is_open))
        unresolved = pointers.filter(is_open)
        if metrics["open"] in (0, prev_open_count):
            break
        prev_open_count = metrics["open"]
        pointers = _jump_pointers(
            unresolved, prev_open_count, union_all([unresolved, *resolved[1:]])
        )
    chains = union_all([*resolved, unresolved.select("url")])
    return chains.select("url", "final_url", F.col("hops").cast("int"))


def _jump_pointers(
    pointers: DataFrame, pointer_count: int, redirects: DataFrame
) -> DataFrame:
    next_hops = redirects.select(
        F.col("url").alias("final_url"),
        F.struct("final_url", "is_open", "hops").alias("onward"),
    )
    return salted_join(
        pointers, next_hops, ["final_url"], "left", fact_count=pointer_count
    ).select(
        "url",
        F.coalesce("onward.final_url", "final_url").alias("final_url"),
        F.coalesce("onward.is_open", F.lit(False)).alias("is_open"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
    )
