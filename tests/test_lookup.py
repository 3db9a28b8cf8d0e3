"""Tests for the API lookup stage on Spark, with and without a quota."""

from dataclasses import replace
from datetime import date

import pytest

from linkreel import sql
from linkreel.plans.lookup_queries import enrich_rate_limited, enrich_resilient
from tests.services import NOON
from tests.support import (
    assert_matches_sql,
    multiset,
    make_df,
    make_link,
    rows,
    run_sql,
    write_snapshot,
)

SECONDS_PER_DAY = 86_400


def make_worklist(spark, size):
    data = [(f"v{i:03d}", i) for i in range(1, size + 1)]
    return make_df(spark, data, "video_id string, priority bigint"), size


def test_each_id_is_requested_once_across_multiple_actions(spark, service):
    responses_df = service.lookup(ids_per_task=10).answers(make_worklist(spark, 45)[0])
    assert responses_df.rdd.getNumPartitions() == 5
    assert responses_df.union(responses_df).count() == 90
    assert service.requested_ids() == sorted(
        row.video_id for row in responses_df.collect()
    )


def test_replay_raises_recorded_errors_and_handles_unknown_ids(spark, tmp_path):
    recorded_response = {
        "video_id": "a",
        "answered_at": NOON,
        "faults": ["503", None, "reset", "503"],
    }
    links = [make_link(1, "a"), make_link(2, "unknown")]
    snapshot_dir = write_snapshot(
        tmp_path, validated_links=links, api_responses=[recorded_response]
    )
    assert rows(enrich_resilient(spark, snapshot_dir).drop("key_id")) == multiset(
        ("a", None, 2, 1, 120), ("unknown", "{}", 0, 0, 0)
    )


def test_sample_responses_use_only_accepted_api_keys(spark, sample):
    responses_df = enrich_resilient(spark, sample)
    assert_matches_sql(
        responses_df.drop("key_id"), sample, sql.render_statement("retried_answers")
    )
    accepted_key_ids = run_sql(
        sample, "SELECT key_id FROM api_keys WHERE NOT rejected"
    )["key_id"]
    assert {row.key_id for row in responses_df.collect()} <= set(
        accepted_key_ids.to_pylist()
    )


def test_rate_limiting_does_not_change_responses(spark, sample):
    statement = (
        f"SELECT video_id, body FROM ({sql.render_statement('retried_answers')})"
    )
    responses_df = enrich_rate_limited(spark, sample).select("video_id", "body")
    assert_matches_sql(responses_df, sample, statement)
