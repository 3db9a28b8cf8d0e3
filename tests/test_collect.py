"""Test the collectors end to end: initial runs, reruns, failures and restarts."""

import json
import re
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from linkreel.analytics.store_audits import audit_files
from linkreel.inputs import Inputs
from linkreel.operators import records
from linkreel.plans.backfill import backfill
from linkreel.sources.schemas import COMPLEMENTARY, PRIMARY
from linkreel.sources.store import batch_name
from linkreel.sources.tables import MissingTableError
from tests.services import body
from tests.support import (
    multiset,
    make_df,
    make_link,
    make_list_item,
    rows,
    write_snapshot,
    read_stored_files,
    watch_url,
)


@pytest.fixture
def inputs(spark, tmp_path, store):
    folder = write_snapshot(
        tmp_path / "tables",
        validated_links=[
            make_link(1, "a"),
            make_link(1, "a"),
            make_link(2, "gone"),
            make_link(3, "garbled"),
        ],
        related_videos=[make_list_item("a", "alias"), make_list_item("a", None)],
        scraped_account_posts=[
            {"post_id": 1, "urls": [watch_url("a"), watch_url("posted")]}
        ],
    )
    return Inputs.open(spark, folder).with_store(PRIMARY, store)


@pytest.fixture
def service(service):
    return replace(
        service, bodies={"gone": "{}", "garbled": "<html>", "alias": body("a")}
    )


def test_write_task_count_scales_with_file_count(spark, store):
    lines = [("2024-02-01", f"{i}.json.bz2", "{}") for i in range(20)]
    sc = spark.sparkContext
    sc.setJobGroup(store.table, "")
    lines_df = make_df(
        spark, lines, "creation_date string, file_name string, line string"
    )
    store.append_files(lines_df, batch_name(), file_count=20)
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup(store.table)))
    assert tracker.getStageInfo(max(last_job.stageIds)).numTasks >= 20


def test_backfill_resumes_without_reprocessing_completed_days(
    spark, store, service, tmp_path
):
    ids_by_day = {"2024-01-02": ["a", "garbled"], "2024-01-01": ["a", "gone"]}
    mentions = [
        (video_id, day)
        for day, video_ids in ids_by_day.items()
        for video_id in video_ids
    ]
    mentions_df = make_df(spark, mentions, "video_id string, creation_date string")
    state_path = str(tmp_path / "state")
    failing_service = replace(service, broken_ids=frozenset({"garbled"}))
    with pytest.raises(PythonException):
        backfill(
            mentions_df, store, failing_service.lookup(), state_path, days_per_wave=1
        )
    first_day_files = read_stored_files(store.path)

    counts_df = backfill(
        mentions_df, store, service.lookup(), state_path, days_per_wave=5
    )
    assert rows(counts_df) == multiset(
        ("2024-01-01", 2, 1, 1, 0), ("2024-01-02", 1, 0, 0, 1)
    )
    assert service.requested_ids() == ["a", "garbled", "garbled", "gone"]
    assert read_stored_files(store.path) == first_day_files
