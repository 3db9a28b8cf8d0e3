"""Detect accounts that repeatedly post the same video within a short time window.

A self-join of all accounts posting a viral video in the same minute is quadratic, and almost none
of those pairs have another video in common. Prefix filtering avoids this: a pair with ``n`` videos
in common must have one outside both accounts' top ``n - 1`` videos by fan-out. Candidate pairs are
generated from the remaining videos only, and the high-fan-out videos are then looked up for those
candidates. The result is exact.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions import times
from linkreel.functions.columns import row_count
from linkreel.inputs import Inputs
from linkreel.operators.skew import block_join, salted_join

# A cell aggregates all postings of one video by one account in one time slot.
_CELL_KEYS = ["user_id", "video_id", "slot"]
_PAIR_KEYS = ["user_id", "partner"]


def co_sharing_accounts(
    spark: SparkSession,
    location: str,
    within: timedelta = timedelta(seconds=60),
    min_videos: int = 2,
) -> DataFrame:
    """Find account pairs that repeatedly post the same video together, a sign of coordination."""
    return find_co_sharing_pairs(
        Inputs.open(spark, location).post_videos(), within, min_videos
    )


def find_co_sharing_pairs(
    post_videos: DataFrame, within: timedelta, min_videos: int
) -> DataFrame:
    """Find account pairs that post at least ``min_videos`` common videos at most ``within`` apart.

    ``first_at`` and ``last_at`` are the earliest and latest timestamps of the matching postings.
    """
    postings, posting_count = cluster.checkpoint_with_count(
        post_videos.select("user_id", "video_id", "posted_at")
        .dropna()
        .distinct()
        .withColumn("slot", times.time_slot(F.col("posted_at"), within))
    )
    cells = cluster.checkpoint(_aggregate_posting_cells(postings))
    high_fanout = cluster.checkpoint(_select_high_fanout_videos(cells, min_videos - 1))
    low_fanout = cluster.checkpoint(
        salted_join(
            cells,
            high_fanout,
            high_fanout.columns,
            "left_anti",
            fact_count=posting_count,
        )
    )
    in_window = (F.col("a.first") - F.lit(within) <= F.col("b.last")) & (
        F.col("b.first") - F.lit(within) <= F.col("a.last")
    )
    candidates = cluster.checkpoint(
        block_join(
            _as_partner(low_fanout),
            _explode_adjacent_slots(low_fanout),
            ["video_id", "slot"],
        )
        .filter(in_window & (F.col("a.account") < F.col("b.account")))
        .select("video_id", "a", "b")
    )
    probe_cells = block_join(
        _attach_high_fanout_videos(candidates, high_fanout),
        cells,
        ["user_id", "video_id"],
    )
    partner_keys = ["partner", "video_id", "slot"]
    high_fanout_matches = (
        salted_join(
            _explode_adjacent_slots(probe_cells), _as_partner(cells), partner_keys
        )
        .filter(in_window)
        .select("video_id", "a", "b")
    )
    match_windows = _compute_match_windows(
        candidates.unionByName(high_fanout_matches), within
    )
    return (
        salted_join(postings, match_windows, _CELL_KEYS, fact_count=posting_count)
        .filter(F.col("posted_at").between(F.col("reach_from"), F.col("reach_to")))
        .groupBy(
            F.least(*_PAIR_KEYS).alias("user_a"),
            F.greatest(*_PAIR_KEYS).alias("user_b"),
        )
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.min("posted_at").alias("first_at"),
            F.max("posted_at").alias("last_at"),
        )
        .filter(F.col("videos") >= min_videos)
    )


def _aggregate_posting_cells(postings: DataFrame) -> DataFrame:
    """Aggregate postings into ``cell`` structs with the ``account`` and first and last timestamps.

    Accounts sort by posting count. Each pair is looked up from its less active account, so a
    high-volume account is not read once per partner.
    """
    time_ranges = postings.groupBy(*_CELL_KEYS).agg(
        F.min("posted_at").alias("first"), F.max("posted_at").alias("last")
    )
    posting_counts = postings.groupBy("user_id").agg(row_count().alias("postings"))
    cell = F.struct(
        F.struct("postings", "user_id").alias("account"), "slot", "first", "last"
    )
    return salted_join(time_ranges, posting_counts, ["user_id"]).select(
        *_CELL_KEYS, cell.alias("cell")
    )


def _explode_adjacent_slots(cells: DataFrame) -> DataFrame:
    """Replicate each cell as ``a`` across its own and adjacent slots, where matches can occur."""
    slots = F.sequence(F.col("slot") - 1, F.col("slot") + 1)
    return cells.withColumnRenamed("cell", "a").withColumn("slot", F.explode(slots))


def _as_partner(cells: DataFrame) -> DataFrame:
    return cells.withColumnsRenamed({"user_id": "partner", "cell": "b"})


def _select_high_fanout_videos(cells: DataFrame, top_n: int) -> DataFrame:
    """Select each account's ``top_n`` videos, using a global ordering by candidate pair count."""
    video_fanout = (
        cells.groupBy("video_id", "slot")
        .agg(row_count().alias("accounts"))
        .groupBy("video_id")
        .agg(F.sum(F.col("accounts") * F.col("accounts")).alias("load"))
    )
    account_videos = cells.select("user_id", "video_id").distinct()
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("load"), "video_id")
    return (
        salted_join(account_videos, video_fanout, ["video_id"])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("user_id", "video_id")
    )


def _attach_high_fanout_videos(
    candidates: DataFrame, high_fanout: DataFrame
) -> DataFrame:
    """Join each candidate pair to the high-fan-out videos of either account."""
    pairs = (
        candidates.select("a.account.user_id", "b.account.user_id")
        .toDF(*_PAIR_KEYS)
        .distinct()
    )
    pair_members = pairs.withColumn("end", F.explode(F.array(*_PAIR_KEYS)))
    pair_videos = salted_join(
        pair_members, high_fanout.toDF("end", "video_id"), ["end"]
    )
    return cluster.checkpoint(pair_videos.drop("end").distinct())


def _compute_match_windows(cell_pairs: DataFrame, within: timedelta) -> DataFrame:
    """Return both cells of each pair, each with the time window in which it matches the other.

    A cell spans less than ``within``, so every timestamp in the window is at most ``within`` from
    the other cell's first or last posting.
    """

    def build_window(side: str, other_side: str) -> Column:
        return F.struct(
            F.col(f"{side}.account.user_id").alias("user_id"),
            F.col(f"{side}.slot").alias("slot"),
            F.col(f"{other_side}.account.user_id").alias("partner"),
            (F.col(f"{other_side}.first") - F.lit(within)).alias("reach_from"),
            (F.col(f"{other_side}.last") + F.lit(within)).alias("reach_to"),
        )

    return cell_pairs.select(
        "video_id", F.inline(F.array(build_window("a", "b"), build_window("b", "a")))
    )
