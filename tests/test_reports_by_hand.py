"""Test reports against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date

import pytest

from linkreel import catalog
from tests.services import NOON, body
from tests.support import (
    timestamp_at,
    multiset,
    make_video_record,
    make_link,
    make_list_item,
    rows,
    write_snapshot,
    make_tombstone,
    watch_url,
)

SECONDS_PER_DAY = 86_400
SOUND_ID, OTHER_ID = "AAAAAAAAAA1", "BBBBBBBBBB2"


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *args, **tables):
        return rows(
            catalog.queries()[name](spark, write_snapshot(tmp_path, **tables), *args)
        )

    return run_report


def make_validated_links(*urls):
    return [
        {"link_id": link_id, "validated_url": url} for link_id, url in enumerate(urls)
    ]


def test_snippet_history_creates_new_version_when_state_recurs(report):
    primary_records = [
        make_video_record("a", timestamp_at(0), title="one"),
        make_video_record("a", timestamp_at(1), title="one"),
        make_video_record("a", title="never"),
    ]
    tied_records = [
        make_tombstone("a", timestamp_at(2), "z"),
        make_video_record("a", timestamp_at(2), "b", title="loses"),
        make_video_record("a", timestamp_at(2)),
    ]
    later_records = [
        make_video_record("a", timestamp_at(3), title="one"),
        make_video_record(None, timestamp_at(4)),
    ]
    assert report(
        "snippet_history",
        primary_snippets=primary_records * 2 + tied_records,
        complementary_snippets=later_records,
    ) == multiset(
        ("a", 1, timestamp_at(0), timestamp_at(2), False, "one", None, None, 2),
        ("a", 2, timestamp_at(2), timestamp_at(3), True, None, None, None, 1),
        ("a", 3, timestamp_at(3), None, False, "one", None, None, 1),
    )


def test_enriched_shares_use_as_of_record_or_fall_back_to_earliest(report):
    first_record = make_video_record(
        "a",
        timestamp_at(10),
        title="first",
        channelId="c",
        publishedAt=timestamp_at(5.5),
    )
    records = [
        first_record,
        make_tombstone("a", timestamp_at(20), "z"),
        make_video_record("a", timestamp_at(20), "b"),
        make_video_record("b", title="untimed"),
    ]
    share_times = {
        1: timestamp_at(0),
        2: None,
        3: timestamp_at(19.9),
        4: timestamp_at(20),
    }
    links = [
        *(make_link(n, "a", shared_at=time) for n, time in share_times.items()),
        make_link(5, "b"),
    ]
    assert report(
        "enriched_shares", validated_links=links * 2, primary_snippets=records
    ) == multiset(
        (1, "a", timestamp_at(0), "hit", timestamp_at(10), "first", "c", -5),
        (2, "a", None, "hit", timestamp_at(10), "first", "c", None),
        (3, "a", timestamp_at(19.9), "hit", timestamp_at(10), "first", "c", 14),
        (4, "a", timestamp_at(20), "tombstone", timestamp_at(20), None, None, None),
        (5, "b", None, "pending", None, None, None, None),
    )


def test_list_churn_counts_returning_video_as_added_but_not_new(report):
    crawls = {
        timestamp_at(0): ["a", "b", "b"],
        timestamp_at(1): [None],
        timestamp_at(2): ["a", "o"],
        timestamp_at(3): ["o"],
        None: ["x"],
    }
    entries = [
        make_list_item("o", v, retrieved_at=time)
        for time, videos in crawls.items()
        for v in videos
    ]
    single_crawl_entries = [
        make_list_item("p", "a", retrieved_at=timestamp_at(1)),
        make_list_item(None, "a", retrieved_at=timestamp_at(1)),
    ]
    assert report(
        "related_list_churn", related_videos=entries + single_crawl_entries
    ) == multiset(
        ("o", timestamp_at(1), timestamp_at(0), 0, 0, 2, 0),
        ("o", timestamp_at(2), timestamp_at(1), 0, 2, 0, 1),
        ("o", timestamp_at(3), timestamp_at(2), 1, 0, 1, 0),
    )


def test_tags_are_counted_once_per_available_video(report):
    tags_by_video = {
        "1": [" A", "a", "B "],
        "2": ["b", "a", None],
        "3": ["a", "c"],
        "4": ["d"],
        "5": [""],
    }
    removed_video_records = [
        make_video_record("6", timestamp_at(0), tags=["a", "c"]),
        make_tombstone("6", timestamp_at(1)),
    ]
    records = [
        *(make_video_record(video, tags=tags) for video, tags in tags_by_video.items()),
        *removed_video_records,
    ]
    assert report("tag_cooccurrence", primary_snippets=records) == multiset(
        ("a", "b", 2, 3, 2, 8 / 6)
    )


def test_daily_backlog_does_not_resolve_video_before_discovery(report):
    def with_creation_date(day, row):
        return row | {"creation_date": f"2024-01-0{day}"}

    assert report(
        "daily_backlog",
        validated_links=[
            with_creation_date(2, make_link(1, "early")),
            with_creation_date(3, make_link(2, "late")),
            with_creation_date(3, make_link(3, "never")),
        ],
        related_videos=[
            with_creation_date(2, make_list_item("o", "late")),
            with_creation_date(4, make_list_item("o", None)),
        ],
        primary_snippets=[
            with_creation_date(1, make_video_record("early")),
            with_creation_date(5, make_tombstone("late")),
            with_creation_date(6, make_video_record("unasked")),
        ],
    ) == multiset(
        ("2024-01-02", 2, 1, 1), ("2024-01-03", 1, 0, 2), ("2024-01-05", 0, 1, 1)
    )


def test_top_videos_break_rank_ties_by_smaller_id(report):
    shares = [
        ("z", 0),
        ("z", SECONDS_PER_DAY - 0.001),
        ("a", 1),
        ("B", 2),
        ("a", SECONDS_PER_DAY),
    ]
    links = [
        make_link(n, video, shared_at=timestamp_at(time))
        for n, (video, time) in enumerate(shares)
    ]
    assert report(
        "top_videos_per_day",
        2,
        validated_links=[*links, links[2], make_link(9, "a")],
        complementary_snippets=[make_video_record("z", title="Z"), make_tombstone("B")],
    ) == multiset(
        (date(2024, 1, 10), 1, "z", 2, "hit", "Z"),
        (date(2024, 1, 10), 2, "B", 1, "tombstone", None),
        (date(2024, 1, 11), 1, "a", 1, "pending", None),
    )


def test_missed_ids_are_extracted_from_alternate_url_formats(report):
    links = make_validated_links(
        f"https://M.videos.example/watch?v={SOUND_ID}junk",
        f"https://www.videos.example/embed/{SOUND_ID}",
        f"https://vd.example/{OTHER_ID}",
        watch_url(OTHER_ID),
        f"https://videos.example/shorts/{SOUND_ID}?v=short",
        f"https://elsewhere.example/embed/{SOUND_ID}",
    )
    assert report("missed_video_ids", validated_links=links * 2) == multiset(
        (SOUND_ID, 2, True), (OTHER_ID, 1, False)
    )


def test_malformed_id_audit_reports_first_failed_check(report):
    ids = ["", "short!", "é" * 11, f"{SOUND_ID},", f"{OTHER_ID}x", "!" * 12, OTHER_ID]
    assert report(
        "malformed_id_audit",
        related_videos=[make_list_item("o", video_id) for video_id in ids],
        scraped_account_posts=[{"post_id": 1, "urls": [watch_url("cut")]}],
        complementary_snippets=[make_tombstone(SOUND_ID)],
    ) == multiset(
        ("primary", "", "empty", None, False),
        ("primary", "short!", "too_short", None, False),
        ("primary", "é" * 11, "bad_character", None, False),
        ("primary", f"{SOUND_ID},", "too_long", SOUND_ID, True),
        ("primary", f"{OTHER_ID}x", "too_long", OTHER_ID, False),
        ("primary", "!" * 12, "too_long", None, False),
        ("complementary", "cut", "too_short", None, False),
    )


def test_every_link_has_one_outcome(report):
    host = "www.videos.example"
    urls = [
        None,
        "a b",
        "",
        watch_url(""),
        watch_url(""),
        f"https://{host}/?u=vd.example/x",
    ]
    links = make_validated_links(
        *urls, "https://vd.example/x", f"https://{host.upper()}/watch?v=x"
    )
    assert report("link_rule_outcomes", validated_links=links * 2) == multiset(
        (None, "no_url", 1, 0),
        (None, "invalid", 1, 1),
        (None, "other", 1, 1),
        (host, "watch_id", 2, 1),
        (host, "watch_without_id", 1, 1),
        ("vd.example", "short_link", 1, 1),
        (host.upper(), "other", 1, 1),
    )


def test_description_worklist_uses_only_latest_descriptions(report):
    records = [
        make_video_record(
            "b",
            description=f"{watch_url('new')}\t{watch_url('new')} ({watch_url('bracketed')} {watch_url('a')}",
        ),
        make_video_record(
            "a",
            description=f"see\nhttps://vd.example/new HTTPS://vd.example/loud {watch_url('x|y')}",
        ),
        make_video_record("c", timestamp_at(0), description=watch_url("outdated")),
        make_video_record("c", timestamp_at(1), description=watch_url(f"{SOUND_ID}.")),
    ]
    assert report("description_worklist", primary_snippets=records) == multiset(
        ("new", 2, "a"), (SOUND_ID, 1, "c")
    )


def test_request_repeats_unless_any_response_contains_its_id(report):
    # The malformed responses are synthetic test data.
    responses = {
        "a ": body("z", "a", "saved"),
        "saved": "<html>",
        "broken": None,
        "own": body("own"),
    }
    assert report(
        "repeating_requests",
        related_videos=[
            make_list_item("o", video_id) for video_id in [*responses, "unrecorded"]
        ],
        api_responses=[
            {"video_id": v, "answered_at": NOON, "body": b}
            for v, b in responses.items()
        ],
    ) == multiset(("a ", "other_id", 3, "z"), ("broken", "unreadable", 0, None))


def test_undeclared_field_census_covers_all_parseable_lines(report):
    lines = [
        ("2023-12-30", '{"id":"b","x":1,"y":{"k":1,"k":2}}'),
        (
            "2023-12-31",
            '{"id":"b", "x":"first", "\\u0078":-2e400, "snippet":"gone", "Kind":null}',
        ),
        (
            "2023-12-31",
            '{"id":"c","snippet":{"tags":[{"z":1}],"thumbnails":{"high":{"on":true}}}}',
        ),
        ("2023-12-29", '{"x":1}'),
    ]
    archive = [{"creation_date": day, "line": line} for day, line in lines]
    assert report("undeclared_field_census", archive_lines=archive) == multiset(
        ("x", "number", 2, "2023-12-30", "2023-12-31"),
        ("y", "object", 1, "2023-12-30", "2023-12-30"),
        ("Kind", "null", 1, "2023-12-31", "2023-12-31"),
        ("snippet.thumbnails.high.on", "boolean", 1, "2023-12-31", "2023-12-31"),
    )


def test_heavy_hitter_threshold_is_inclusive(report):
    video_ids = ["heavy"] * 5 + ["light"] * 3 + [f"v{i}" for i in range(992)]
    links = [make_link(link_id, video_id) for link_id, video_id in enumerate(video_ids)]
    assert report("approx_heavy_videos", validated_links=links * 2) == multiset(
        ("heavy", 5, 1000)
    )


def test_collection_lag_is_measured_from_first_share_to_first_lookup(report):
    shares = [
        ("a", timestamp_at(0)),
        ("a", timestamp_at(SECONDS_PER_DAY)),
        ("b", timestamp_at(SECONDS_PER_DAY)),
        ("c", timestamp_at(0)),
        ("d", None),
    ]
    records = [
        make_tombstone("a", timestamp_at(7.9)),
        make_video_record("a", timestamp_at(9)),
        make_video_record("b", timestamp_at(SECONDS_PER_DAY - 1.9)),
        make_video_record("c"),
    ]
    assert report(
        "approx_collection_lag",
        validated_links=[
            make_link(n, video, shared_at=time)
            for n, (video, time) in enumerate(shares)
        ],
        primary_snippets=records,
    ) == multiset((date(2024, 1, 10), 1, 7, 7, 7), (date(2024, 1, 11), 1, -1, -1, -1))
