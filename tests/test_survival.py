"""Test video lifetime calculations and Kaplan-Meier survival curves."""

import pytest

from linkreel import sql
from linkreel.analytics import survival
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    multiset,
    make_df,
    make_video_record,
    rows,
    table,
    make_tombstone,
)


def timestamp_at_day(day_offset: float):
    return timestamp_at(day_offset * 86_400)


def test_lifetime_ends_midway_to_first_later_tombstone_or_is_censored_at_last_hit(
    spark,
):
    records = [
        *(
            make_video_record("lost", timestamp_at_day(n), categoryId=category_id)
            for n, category_id in [(0, "1"), (2, "2"), (2, "2")]
        ),
        *(make_tombstone("lost", timestamp_at_day(n)) for n in (7, 9)),
        *(make_video_record("revived", timestamp_at_day(n)) for n in (0, 20)),
        make_tombstone("revived", timestamp_at_day(4)),
        *(
            make_video_record("tied", timestamp_at_day(1), categoryId=category_id)
            for category_id in ("10", "9", None)
        ),
        *(make_tombstone("tied", timestamp_at_day(n)) for n in (0, 1)),
        make_video_record("tied", timestamp_at_day(3.99)),
        *(make_video_record("both at once", timestamp_at_day(n)) for n in (0, 6)),
        make_tombstone("both at once", timestamp_at_day(6)),
        make_tombstone("never seen", timestamp_at_day(1)),
        make_video_record("undated"),
        make_video_record(None, timestamp_at_day(1)),
    ]
    assert rows(
        survival.compute_lifetimes(table(spark, "primary_snippets", records))
    ) == multiset(
        ("lost", "1", 4, True),
        ("revived", None, 2, True),
        ("tied", "9", 2, False),
        ("both at once", None, 3, True),
    )


def test_videos_remain_at_risk_until_censored(spark):
    lifetimes = [
        ("a", 0, False),
        ("a", 1, True),
        ("a", 1, False),
        ("a", 3, True),
        ("a", 5, False),
    ]
    lifetimes_df = make_df(
        spark, [*lifetimes, (None, 2, True)], "kind string, days int, is_lost boolean"
    )
    curve = (
        survival.kaplan_meier(lifetimes_df, "kind").orderBy("kind", "days").collect()
    )
    assert list(map(tuple, curve)) == [
        (None, 2, 1, 1, 0, 0.0),
        ("a", 0, 5, 0, 1, 1.0),
        ("a", 1, 4, 1, 1, 0.75),
        ("a", 3, 2, 1, 0, 0.375),
        ("a", 5, 1, 0, 1, 0.375),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_survival_curves_match_sql_when_skewed_keys_are_split(spark, sample):
    curves_df = survival.video_survival(spark, sample)
    assert_matches_sql(curves_df, sample, sql.render_statement("video_survival"))
