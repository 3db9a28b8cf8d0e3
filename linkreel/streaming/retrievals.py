"""Stream-stream interval join of shares to the video retrievals that follow them."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkreel import cluster
from linkreel.functions import times
from linkreel.functions.urls import LinkRules
from linkreel.operators import discovery, snippets
from linkreel.sources import files
from linkreel.streaming.runner import StreamRunner


def match_retrievals(
    links: DataFrame,
    stored_records: DataFrame,
    rules: LinkRules,
    path: str,
    runner: StreamRunner,
    within: timedelta = timedelta(hours=24),
    salts: int | None = None,
    slot: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Join the link and record streams with `interval_join_retrievals` and append to a table.

    ``salts`` defaults to a third of the number of state partitions. The state layout depends on
    ``salts``, ``within`` and ``slot``, so a restarted query reuses the values from its first run.
    """
    spark = links.sparkSession
    layout_path = f"{runner.state_folder}/layout.json"
    if not files.exists(spark, layout_path):
        partitions = runner.state_partitions or cluster.get_shuffle_partitions(spark)
        layout = [
            salts or math.ceil(partitions / 3),
            within.total_seconds(),
            slot.total_seconds(),
        ]
        files.create_json(spark, layout_path, layout)
    salts, *durations = files.read_json(spark, layout_path)
    within, slot = (timedelta(seconds=seconds) for seconds in durations)
    matches = interval_join_retrievals(
        links, stored_records, rules, within, salts, slot
    )
    return runner.append_to_table(matches, path)


def interval_join_retrievals(
    links: DataFrame,
    stored_records: DataFrame,
    rules: LinkRules,
    within: timedelta,
    salts: int,
    slot: timedelta,
) -> DataFrame:
    """Join each share to every distinct retrieval of its video up to ``within`` after the share.

    The join key is the video ID, a time bucket of length ``slot`` and a salt. This spreads a viral
    video's shares across many state partitions and compares only rows that are close in time.
    Retrievals, the much smaller side, are replicated to every key that could match.
    """
    shared_at = F.col("shared_at")
    retrieved_at = F.col("retrieved_at")
    shares = (
        discovery.shares(links.filter(shared_at.isNotNull()), rules)
        .withColumn("slot", times.time_slot(shared_at, slot))
        .withColumn("salt", F.pmod(F.hash("link_id"), F.lit(salts)))
    )
    first_slot, last_slot = (
        times.time_slot(t, slot) for t in (retrieved_at - within, retrieved_at)
    )
    retrievals = (
        snippets.flatten(stored_records, "video_id", "retrieved_at", "is_tombstone")
        .dropna()
        .distinct()
        .withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    return (
        shares.join(retrievals, ["video_id", "slot", "salt"])
        .filter(retrieved_at.between(shared_at, shared_at + F.lit(within)))
        .select("link_id", "video_id", shared_at, retrieved_at, "is_tombstone")
    )
