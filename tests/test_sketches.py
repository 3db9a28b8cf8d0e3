"""Test that sketch estimates stay within their stated error bounds of the exact values."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linkreel import sql
from linkreel.sketches import distinct, seen_filter, shares
from tests.support import (
    timestamp_at,
    multiset,
    make_df,
    make_video_record,
    rows,
    run_sql,
    table,
)


def numbered_ids(spark, start, end, column_name="video_id"):
    return spark.range(start, end).select(F.col("id").cast("string").alias(column_name))


def test_distinct_sketches_count_each_id_once_per_aggregation_level(spark):
    def make_mentions_df(source, date, start, end):
        group_columns = {"source_table": F.lit(source), "creation_date": F.lit(date)}
        return numbered_ids(spark, start, end).withColumns(group_columns)

    empty_id_df = make_mentions_df("c", "d1", 0, 3).withColumn("video_id", F.lit(""))
    mentions_df = make_mentions_df("a", "d1", 0, 50_000).union(
        make_mentions_df("a", "d2", 25_000, 75_000)
    )
    sketches_df = distinct.sketch_videos(mentions_df.union(empty_id_df))
    estimates = {
        (s, d): count for s, d, count in distinct.estimate_videos(sketches_df).collect()
    }
    exact_counts = {
        ("a", "d1"): 50_000,
        ("a", "d2"): 50_000,
        ("c", "d1"): 1,
        ("all", "all"): 75_001,
    }
    exact_counts |= {
        ("a", "all"): 75_000,
        ("c", "all"): 1,
        ("all", "d1"): 50_001,
        ("all", "d2"): 50_000,
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 20_000


def test_approx_distinct_counts_are_within_tolerance_on_sample(spark, sample):
    estimates = {
        (s, d): n
        for s, d, n in distinct.approx_distinct_videos(spark, sample).collect()
    }
    for source in run_sql(
        sample, sql.render_statement("collection_coverage")
    ).to_pylist():
        assert estimates[source["source_table"], "all"] == pytest.approx(
            source["videos"], rel=0.03
        )


def test_seen_filter_has_no_false_negatives_and_bounded_size(spark, tmp_path):
    path = tmp_path / "filter"
    edge_cases_df = make_df(spark, [("",), ("",), (None,)], "id string")
    seen_filter.write_filter(
        numbered_ids(spark, 0, 100_000, "id").union(edge_cases_df), str(path)
    )

    def count_positives(videos_df):
        return (
            seen_filter.flag_maybe_stored(videos_df, str(path))
            .filter("maybe_held")
            .count()
        )

    assert (
        count_positives(numbered_ids(spark, 0, 100_000).union(edge_cases_df.limit(1)))
        == 100_001
    )
    assert count_positives(numbered_ids(spark, 100_000, 200_000)) < 500
    assert sum(file.stat().st_size for file in Path(path).iterdir()) < 4 * 100_000


def test_seen_filter_negatives_are_in_sample_worklist(spark, sample):
    membership = dict(seen_filter.approx_seen_filter(spark, sample).collect())
    pending_ids = set(
        run_sql(sample, sql.render_statement("primary_worklist"))[
            "video_id"
        ].to_pylist()
    )
    unseen_ids = {
        video_id
        for video_id, maybe_stored in membership.items()
        if maybe_stored is False
    }
    assert unseen_ids <= pending_ids and len(unseen_ids) >= 0.98 * len(pending_ids)
    assert None not in membership.values()


def test_finds_heavy_hitters_when_cardinality_exceeds_counter_capacity(spark):
    counts = {"viral": 30_000, "": 500, "almost": 399}
    frequent_df = make_df(
        spark,
        [(video_id,) for video_id in Counter(counts).elements()],
        "video_id string",
    )
    shares_df = frequent_df.union(
        numbered_ids(spark, 0, 100_000 - sum(counts.values()))
    ).repartition(3)
    heavy_hitters = shares.find_heavy_hitters(shares_df, 0.005, 0.001).collect()
    assert {row.video_id for row in heavy_hitters} == {"viral", ""}
    assert all(abs(row.shares - counts[row.video_id]) <= 100 for row in heavy_hitters)
    assert {row.total_shares for row in heavy_hitters} == {100_000}


def test_lag_quantiles_are_within_rank_error(spark):
    rng = random.Random(5)
    videos = {
        f"v{n}": (86_400 * (n > 2), rng.uniform(-999, 99_999)) for n in range(4000)
    }
    share_rows = [
        (v, timestamp_at(start + delay))
        for v, (start, _) in videos.items()
        for delay in (0, 90_000)
    ]
    records = [
        make_video_record(v, timestamp_at(start + lag))
        for v, (start, lag) in videos.items()
    ]
    quantiles_df = shares.collection_lag(
        make_df(
            spark,
            [*share_rows, ("untimed", None)],
            "video_id string, shared_at timestamp_ntz",
        ),
        table(
            spark,
            "primary_snippets",
            [
                *records,
                make_video_record("untimed", timestamp_at(0)),
                make_video_record("v0"),
            ],
        ),
    )
    lags_by_date = defaultdict(list)
    for start, lag in sorted(videos.values()):
        lags_by_date[timestamp_at(start).date()].append(int(lag))
    assert rows(quantiles_df, "share_date", "videos") == multiset(
        *((d, len(v)) for d, v in lags_by_date.items())
    )
    for day, count, *estimates in quantiles_df.collect():
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((q - 0.01) * count)
            max_rank = math.ceil((q + 0.01) * count)
            assert estimate in lags_by_date[day][max(min_rank - 1, 0) : max_rank]
