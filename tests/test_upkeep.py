"""Test import, compaction, refresh and tombstone rechecks. The malformed lines are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from linkreel.plans import archive, refresh
from linkreel.sources.quarantine import Quarantine
from linkreel.sources.store import SnippetStore
from tests.services import NOON, body
from tests.support import (
    timestamp_at,
    multiset,
    make_video_record,
    rows,
    read_stored_files,
    table,
    make_tombstone,
    write_lines,
)


def stored(spark, store_name, *records):
    return table(spark, "primary_snippets", records).withColumn(
        "store", F.lit(store_name)
    )


def test_import_copies_latest_line_for_each_missing_video(spark, store):
    store.append_records(stored(spark, "primary", make_tombstone("held")))
    latest_line = (
        '{"id": "a", "retrieved_at": "2023-12-01 10:00:00.5", "undeclared": [1]}'
    )
    lines = [
        ("z", 9, '{"id": "a", "retrieved_at": "unknown"}'),
        ("b", 1, '{"id": "a", "retrieved_at": "2023-12-01 10:00:00.500"}'),
        ("b", 2, latest_line),
        ("a", 3, '{"id": "a", "retrieved_at": "2023-12-01 10:00:00.500"}'),
        ("a", 4, '{"id": "held", "snippet": {}}'),
        ("a", 5, '{"id": "cut'),
    ]
    columns = ("file_name", "line_no", "line")
    archive_df = table(
        spark, "archive_lines", [dict(zip(columns, line)) for line in lines]
    )
    files_before = read_stored_files(store.path)
    archive.import_lines(archive_df, store)
    files_after = read_stored_files(store.path)
    assert [files_after[name] for name in files_after.keys() - files_before] == [
        [latest_line]
    ]
    assert store.published(archive.import_lines(archive_df, store)).count() == 0
    assert read_stored_files(store.path) == files_after


def test_compaction_resumes_without_data_loss(spark, store, tmp_path, monkeypatch):
    write_lines(
        store.path, "2024-01-01", "a.json.bz2", ['{"id":"a"}', '{"id": "a"}', "cut {"]
    )
    write_lines(store.path, "2024-01-01", "b.json.bz2", ['{"id":"a"}', "cut {"])
    write_lines(store.path, "2024-01-02", "c.json.bz2", ['{"id":"a"}'])
    write_lines(store.path, "2024-01-03", "d.json.bz2", [""])
    store.publish()
    files_before = read_stored_files(store.path)
    target_store = replace(store, path=str(tmp_path / "compacted"))
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    state_path = str(tmp_path / "state")

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(SnippetStore, "append_files", None)
        archive.compact(store, target_store, quarantine, state_path)
    assert rows(
        archive.compact(store, target_store, quarantine, state_path)
    ) == multiset(
        ("2024-01-01", 2, 5, 2, 1, 2, 1),
        ("2024-01-02", 1, 1, 1, 0, 0, 1),
        ("2024-01-03", 1, 1, 0, 0, 1, 0),
    )
    assert rows(quarantine.read(), "file_name", "reason") == multiset(
        ("a.json.bz2", "not_json"), ("b.json.bz2", "not_json"), ("d.json.bz2", "blank")
    )
    assert spark.table(store.table).count() == 3
    assert read_stored_files(store.path) == files_before


def test_compaction_splits_large_partition_without_increasing_file_count(
    spark, store, tmp_path
):
    for name in "abc":
        lines = [json.dumps({"id": f"{name}{i}"}) for i in range(30)]
        write_lines(store.path, "2024-01-01", f"{name}.json.bz2", lines)
    target_store = replace(store, path=str(tmp_path / "compacted"))
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    state_path = str(tmp_path / "state")
    report = archive.compact(
        store, target_store, quarantine, state_path, bytes_per_file=10
    ).first()
    assert (report.lines_kept, report.files_after) == (90, 3)
    assert quarantine.read().count() == 0
    with pytest.raises(ValueError, match="own folder"):
        archive.compact(store, store, quarantine, state_path)


def test_current_record_is_independent_of_merge_order(spark, tmp_path):
    primary_df = stored(
        spark,
        "primary",
        make_video_record("time", timestamp_at(1), "z"),
        make_video_record("etag", timestamp_at(1)),
        make_video_record("tie"),
        make_video_record(None),
    )
    complementary_df = stored(
        spark,
        "complementary",
        make_tombstone("time", timestamp_at(2), "a"),
        make_video_record("etag", timestamp_at(1), "a"),
        make_video_record("tie"),
    )
    for i, merge_order in enumerate(
        [[primary_df, complementary_df], [complementary_df, primary_df] * 2]
    ):
        current_table = refresh.current_table(spark, str(tmp_path / str(i)))
        for store_df in merge_order:
            refresh.merge_store(current_table, store_df)
        assert rows(current_table.read(), "id", "store", "is_tombstone") == multiset(
            ("time", "complementary", True),
            ("etag", "complementary", False),
            ("tie", "primary", False),
        )


def test_refresh_replaces_stale_hits_atomically(spark, service, tmp_path):
    stale_records = [
        make_video_record(i, timestamp_at(0), "old")
        for i in ("changed", "unchanged", "removed", "alias", "garbled")
    ]
    other_records = [
        make_video_record("undated"),
        make_video_record("fresh", timestamp_at(10), "old"),
        make_tombstone("tombstone", timestamp_at(0)),
    ]
    current_table = refresh.current_table(spark, str(tmp_path / "current"))
    refresh.merge_store(
        current_table, stored(spark, "primary", *stale_records, *other_records)
    )
    rows_before = rows(current_table.read())
    with pytest.raises(PythonException):
        failing_service = replace(
            service, log=tmp_path / "other", broken_ids=frozenset({"removed"})
        )
        refresh.refresh_stale(current_table, failing_service.lookup(), timestamp_at(10))
    assert rows(current_table.read()) == rows_before

    bodies = {
        "changed": body("fresh", "changed", "changed"),
        "unchanged": body("unchanged", etag="old"),
        "removed": "{}",
        "alias": body("fresh"),
        "garbled": None,
    }
    refreshed_df = refresh.refresh_stale(
        current_table, replace(service, bodies=bodies).lookup(), timestamp_at(10)
    )
    assert rows(refreshed_df, "id", "outcome", "retrieved_at", "title") == multiset(
        ("changed", "changed", NOON, "title 1"),
        ("undated", "changed", NOON, "title 0"),
        ("unchanged", "unchanged", NOON, "title 0"),
        ("removed", "removed", NOON, None),
        ("alias", "unanswered", timestamp_at(0), None),
        ("garbled", "unanswered", timestamp_at(0), None),
        ("fresh", "not_due", timestamp_at(10), None),
        ("tombstone", "not_due", timestamp_at(0), None),
    )
    assert service.requested_ids() == sorted([*bodies, "undated"])


def test_recheck_appends_revived_video_to_same_store_as_tombstone(
    spark, store, service
):
    stores = {
        "primary": store,
        "complementary": SnippetStore.in_work_folder(spark, "second"),
    }
    tombstones = [
        make_tombstone(i, timestamp_at(1))
        for i in ("alias", "garbled", "gone", "restored")
    ]
    all_records_df = stored(
        spark, "primary", make_video_record("back", timestamp_at(0)), *tombstones
    ).union(
        stored(
            spark,
            "complementary",
            make_tombstone("back", timestamp_at(1)),
            make_video_record("restored", timestamp_at(2)),
        )
    )
    bodies = {
        "back": body("x", "back", "back"),
        "alias": body("x"),
        "garbled": "",
        "gone": "{}",
    }
    lookup = replace(service, bodies=bodies).lookup()
    assert rows(
        refresh.recheck_tombstones(all_records_df, stores, lookup, "2024-02-01")
    ) == multiset(
        ("back", timestamp_at(1), True, "revived", "title 1"),
        ("alias", timestamp_at(1), False, "unavailable", None),
        ("gone", timestamp_at(1), False, "unavailable", None),
        ("garbled", timestamp_at(1), False, "unanswered", None),
    )
    assert rows(stores["complementary"].published(), "id", "creation_date") == multiset(
        ("back", "2024-02-01")
    )
    assert not read_stored_files(store.path)
