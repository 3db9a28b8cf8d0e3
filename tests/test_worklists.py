"""Tests for video ID discovery, worklist results and their query plans."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkreel import cluster
from linkreel.functions.urls import LinkRules
from linkreel.operators import worklists
from linkreel.plans import step_queries, worklist_queries
from tests.support import (
    multiset,
    make_df,
    make_video_record,
    make_link,
    make_list_item,
    get_executed_plan,
    rows,
    write_snapshot,
    table,
    watch_url,
)

IDS = st.lists(st.sampled_from(["a", "A", "b", "c", ""]), max_size=6)


@pytest.mark.parametrize(
    ("stored", "kept_by_sql", "kept_by_collectors"),
    [
        (["a"], ["b"], ["b"]),
        (["a", None], [], ["b"]),
        ([None], [], ["a", "b"]),
        ([], ["a", "b", None], ["a", "b"]),
    ],
)
def test_anti_joins_handle_null_keys_on_either_side(
    spark, stored, kept_by_sql, kept_by_collectors
):
    candidates_df = make_df(spark, [("a",), ("b",), (None,)], "video_id string")
    stored_df = make_df(spark, [(video_id,) for video_id in stored], "id string")
    assert rows(worklists.filter_not_in(candidates_df, stored_df)) == multiset(
        *zip(kept_by_sql)
    )
    assert rows(worklists.exclude_stored(candidates_df, stored_df)) == multiset(
        *zip(kept_by_collectors)
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(linked=IDS, related=IDS, stored=IDS)
def test_primary_worklist_flags_each_missing_id_once(spark, linked, related, stored):
    mentions_df = worklists.tagged_mentions(
        table(
            spark,
            "validated_links",
            [make_link(i, video_id) for i, video_id in enumerate(linked)],
        ),
        table(
            spark,
            "related_videos",
            [make_list_item("origin", video_id) for video_id in [*related, None]],
        ),
        LinkRules(),
    )
    stored_df = table(
        spark,
        "primary_snippets",
        [make_video_record(video_id) for video_id in [*stored, None]],
    )
    assert rows(
        worklists.exclude_stored(worklists.merge_flags(mentions_df), stored_df)
    ) == multiset(
        *(
            (video_id, int(video_id in linked), int(video_id in related), 0)
            for video_id in {*linked, *related} - set(stored)
        )
    )


def test_extracts_truncated_ids_from_posts_with_both_url_rules(spark, tmp_path):
    url_matching_both_rules = watch_url("AAAAAAAAAA1junk&u=vd.example/x")
    url_entity = {
        "url": watch_url("wrapper"),
        "expanded_url": "https://vd.example/BBBBBBBBBB2",
    }
    snapshot_dir = write_snapshot(
        tmp_path,
        scraped_search_posts=[
            {"post_id": 1, "urls": [url_matching_both_rules, None, "vd.example/ x"]}
        ],
        scraped_account_posts=[{"post_id": 2}],
        api_account_posts=[
            {"post_id": 3, "entities": {"urls": [None, url_entity]}},
            {"post_id": 4},
        ],
        primary_snippets=[make_video_record("AAAAAAAAAA1junk")],
        complementary_snippets=[make_video_record("watch")],
    )
    assert rows(worklist_queries.harvest_post_videos(spark, snapshot_dir)) == multiset(
        ("AAAAAAAAAA1",), ("watch",), ("BBBBBBBBBB2",)
    )
    assert rows(
        worklist_queries.complementary_worklist(spark, snapshot_dir)
    ) == multiset(("AAAAAAAAAA1",), ("BBBBBBBBBB2",))


@pytest.mark.usefixtures("as_if_large")
def test_primary_worklist_prunes_columns_and_shuffles_each_side_once(spark, sample):
    plan = get_executed_plan(worklist_queries.primary_worklist(spark, sample))
    assert plan.count("Exchange") == 2
    assert "StringContains(validated_url" in plan
    for schema in ("validated_url:string", "id:struct<videoId:string>", "id:string"):
        assert f"ReadSchema: struct<{schema}>" in plan


@pytest.mark.usefixtures("as_if_large")
def test_complementary_worklist_scans_each_table_once(spark, sample):
    plan = get_executed_plan(worklist_queries.complementary_worklist(spark, sample))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (6, 2)


@pytest.mark.usefixtures("as_if_large")
def test_strict_worklists_scan_each_table_once_without_broadcast(
    spark, sample, monkeypatch
):
    checkpoint_plans = []
    original_checkpoint = cluster.checkpoint
    monkeypatch.setattr(
        cluster,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_executed_plan(df))
        or original_checkpoint(df),
    )
    plan = get_executed_plan(
        worklist_queries.strict_worklists(spark, sample)
    ) + "".join(checkpoint_plans)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (8, 1)
    assert not any(
        operator in plan for operator in ("Broadcast", "Cartesian", "Python")
    )


def test_optional_sources_scan_each_table_once(spark, sample):
    assert (
        get_executed_plan(step_queries.optional_sources(spark, sample)).count(
            "FileScan"
        )
        == 3
    )


def test_url_fields_parse_each_component_once(spark, sample):
    optimized_plan = (
        worklist_queries.url_fields(spark, sample)._jdf.queryExecution().optimizedPlan()
    )
    plan_json = optimized_plan.toJSON()
    assert [
        plan_json.count(f'"value":"{component}"')
        for component in ("HOST", "PATH", "QUERY")
    ] == [1, 1, 1]
