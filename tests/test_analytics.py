"""Test the analytics reports on small tables with ties, nulls, duplicates and hot keys."""

import random
from datetime import timedelta
from itertools import combinations

import pytest

from linkreel import catalog, sql
from linkreel.analytics import coordination, duplicates, sharing
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    multiset,
    make_df,
    make_video_record,
    make_link,
    make_list_item,
    rows,
    run_sql,
    write_snapshot,
    make_tombstone,
    watch_url,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a snapshot with few distinct videos, accounts and timestamps, so most keys collide."""
    rng = random.Random(7)

    def random_video_id():
        return rng.choice(
            ["hot", "hot", "hot", "", "a", "b", "c", f"v{rng.randrange(30)}"]
        )

    def random_timestamp(step):
        return rng.choice(
            [
                None,
                *[timestamp_at(step * rng.randrange(40) + rng.choice([0, 0, 0.5]))] * 9,
            ]
        )

    def random_record(index):
        base_fields = (
            rng.choice([None, *[random_video_id()] * 9]),
            random_timestamp(3600),
            f"etag{index}",
        )
        extra_tags = [f"tag{tag}" for tag in range(rng.choice([0, 0, 0, 65, 150]))]
        if rng.random() < 0.2:
            return make_tombstone(*base_fields)
        return make_video_record(
            *base_fields,
            title=rng.choice(["one", "one", "one", "", None]),
            channelId=rng.choice(["x", "y", None]),
            categoryId=rng.choice(["1", "1", "1", None]),
            defaultLanguage=rng.choice(["EN-gb", "-", None]),
            publishedAt=random_timestamp(1800),
            tags=rng.choices([" A", "a", "b", "", None], k=3) + extra_tags,
        )

    def random_post():
        return {
            "post_id": rng.randrange(150),
            "user_id": rng.choice([None, 1, 1, *[rng.randrange(25)] * 5]),
            "posted_at": random_timestamp(30),
            "urls": rng.choice(
                [
                    None,
                    [],
                    [None],
                    *[[watch_url(random_video_id()), watch_url(random_video_id())]] * 5,
                ]
            ),
        }

    links = [
        make_link(i, random_video_id(), shared_at=random_timestamp(1800))
        for i in range(300)
    ]
    return write_snapshot(
        tmp_path_factory.mktemp("crowded"),
        validated_links=links + links[:40],
        related_videos=[
            make_list_item(
                random_video_id(),
                rng.choice([None, random_video_id(), random_video_id()]),
                retrieved_at=random_timestamp(3600),
            )
            for _ in range(500)
        ],
        scraped_account_posts=[random_post() for _ in range(120)],
        scraped_search_posts=[random_post() for _ in range(120)],
        api_search_posts=[{"post_id": i} for i in range(100, 160)],
        primary_snippets=[random_record(i) for i in range(150)],
        complementary_snippets=[random_record(i) for i in range(150, 200)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "snippet_history",
        "enriched_shares",
        "enriched_posts",
        "share_bursts",
        "co_sharing_accounts",
        "tag_cooccurrence",
        "related_list_churn",
        "related_channel_flows",
        "channel_reach",
        "category_language_rollup",
        "collector_reconciliation",
        "store_quality_report",
        "video_mentions",
        "prioritized_worklist",
    ],
)
def test_report_matches_reference_sql(spark, crowded, name):
    assert run_sql(crowded, sql.render_statement(name)).num_rows > 1
    assert_matches_sql(
        catalog.queries()[name](spark, crowded), crowded, sql.render_statement(name)
    )


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("backlog_counts", 2),
        ("collection_coverage", 7),
        ("store_quality_report", 14),
        ("category_language_rollup", 1),
    ],
)
def test_fixed_size_reports_keep_row_count_on_empty_input(
    spark, tmp_path, name, row_count
):
    empty_snapshot = write_snapshot(tmp_path)
    assert run_sql(empty_snapshot, sql.render_statement(name)).num_rows == row_count
    assert_matches_sql(
        catalog.queries()[name](spark, empty_snapshot),
        empty_snapshot,
        sql.render_statement(name),
    )


def test_session_gap_threshold_is_inclusive(spark):
    times = [
        timestamp_at(9),
        timestamp_at(19),
        timestamp_at(19),
        timestamp_at(29),
        timestamp_at(39.000001),
        None,
    ]
    shares_df = make_df(
        spark, [("a", t) for t in times], "video_id string, shared_at timestamp_ntz"
    )
    assert rows(
        sharing.sessionize_shares(shares_df, timedelta(seconds=10))
    ) == multiset(
        ("a", timestamp_at(9), timestamp_at(29), 4),
        ("a", timestamp_at(39.000001), timestamp_at(39.000001), 1),
    )


@pytest.mark.parametrize("min_videos", [1, 3])
def test_co_sharing_pairs_match_brute_force(spark, min_videos):
    rng = random.Random(min_videos)
    max_gap = timedelta(seconds=5)
    postings = [
        (rng.randrange(12), rng.choice("aaabbcde"), timestamp_at(rng.randrange(90)))
        for _ in range(220)
    ]
    matches_by_pair = {}
    for first, second in combinations(sorted(postings), 2):
        if (
            first[0] != second[0]
            and first[1] == second[1]
            and abs(first[2] - second[2]) <= max_gap
        ):
            matches_by_pair.setdefault((first[0], second[0]), []).extend(
                [first, second]
            )
    expected = [
        (*pair, len(set(videos)), min(times), max(times))
        for pair, matches in matches_by_pair.items()
        for _, videos, times in [zip(*matches)]
        if len(set(videos)) >= min_videos
    ]
    postings_df = make_df(
        spark, postings, "user_id bigint, video_id string, posted_at timestamp_ntz"
    )
    assert expected
    assert rows(
        coordination.find_co_sharing_pairs(postings_df, max_gap, min_videos)
    ) == multiset(*expected)


@pytest.fixture
def uploads(spark):
    long_text = " ".join(f"w{i}" for i in range(3000))
    videos = [
        ("copy1", "A b", "c\td", "x"),
        ("copy2", None, "d c\r\nb a a", "x"),
        ("copy3", "a b c d", None, None),
        ("longer", "a b c d e", "", None),
        ("longest", "a b c d e f", "", "y"),
        ("punctuated", "a b c d!", "", "x"),
        ("same start", long_text, long_text.replace("w", "x"), "x"),
        ("other end", long_text, long_text.replace("w", "y"), "x"),
        ("empty1", None, " ", "x"),
        ("empty2", "", None, "x"),
    ]
    schema = "video_id string, title string, description string, channel_id string"
    return make_df(spark, videos, schema)


def test_near_duplicate_similarity_uses_full_word_sets(uploads):
    assert rows(duplicates.find_similar_pairs(uploads, 0.8)) == multiset(
        ("copy1", "copy2", 1.0, True),
        ("copy1", "copy3", 1.0, False),
        ("copy2", "copy3", 1.0, False),
        *((f"copy{i}", "longer", 0.8, False) for i in (1, 2, 3)),
        ("longer", "longest", 5 / 6, False),
    )


def test_near_duplicates_are_grouped_transitively(uploads):
    members = ("copy1", "copy2", "copy3", "longer", "longest")
    assert rows(duplicates.find_similar_groups(uploads, 0.8)) == multiset(
        *((m, "copy1", 5) for m in members)
    )


def test_large_near_duplicate_group_needs_few_comparisons_per_video(
    spark, tmp_path, monkeypatch
):
    description = " ".join(f"w{i}" for i in range(40))
    uploads = [
        make_video_record(f"v{n:05d}", title=f"serial{n}", description=description)
        for n in range(20_000)
    ]
    candidate_counts = []
    original_verify = duplicates._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(duplicates, "_verified", verify_spy)
    groups_df = duplicates.reupload_groups(
        spark, write_snapshot(tmp_path, primary_snippets=uploads)
    )
    assert rows(groups_df, "group_id", "group_size") == {("v00000", 20_000): 20_000}
    assert sum(candidate_counts) < 3 * len(uploads)


def test_groups_are_connected_components_of_similar_pairs(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.sample("abcdefghijklmnop", 9)) for _ in range(150)]
    schema = "video_id string, title string, description string, channel_id string"
    videos_df = make_df(
        spark, [(f"v{n}", text, None, None) for n, text in enumerate(texts)], schema
    )
    component_by_video = {}
    for a, b, *_ in duplicates.find_similar_pairs(videos_df, 0.8).collect():
        merged = component_by_video.get(a, {a}) | component_by_video.get(b, {b})
        component_by_video |= dict.fromkeys(merged, merged)
    assert 20 < len(component_by_video) < 150
    assert rows(duplicates.find_similar_groups(videos_df, 0.8)) == multiset(
        *(
            (video, min(members), len(members))
            for video, members in component_by_video.items()
        )
    )


def test_sample_near_duplicates_have_no_false_positives_and_high_recall(spark, sample):
    actual = rows(duplicates.near_duplicate_videos(spark, sample))
    exact_pairs = run_sql(
        sample, sql.render_statement("all_similar_videos")
    ).to_pylist()
    assert actual <= multiset(*(tuple(pair.values()) for pair in exact_pairs))
    assert actual.total() >= 0.95 * len(exact_pairs) > 0
