"""Tests for erasing removed videos from a store's files. The malformed lines are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from linkreel.plans import erasure
from linkreel.sources import files
from tests.support import (
    timestamp_at,
    multiset,
    make_df,
    make_video_record,
    rows,
    read_stored_files,
    table,
    make_tombstone,
    write_lines,
)

FULL_RECORD = '{"kind":"k","id":"gone","x":{"id":[1]},"snippet":{"title":"a, \\"b}"},"retrieved_at":"t"}'
ERASED_RECORD = '{"kind":"k","id":"gone","retrieved_at":"t","snippet":{}}'
UNCHANGED_LINES = [
    '{ "id": "Gone", "snippet": {"title": "stays"}, "n": 1.50 }',
    '{"id":"gone","description":"a tombstone"}',
    '{"id":"gone","snippet":{"title":"cut',
    "",
    '{"snippet":{"title":"no id"}}',
]
FILES_AFTER_ERASURE = {
    "creation_date=2024-01-01/a-7.json.bz2": [
        ERASED_RECORD,
        *UNCHANGED_LINES,
        ERASED_RECORD,
    ],
    "creation_date=2024-01-02/b-1.json.bz2": ['{"id":"gone","snippet":{}}'],
}


@pytest.fixture
def source(store):
    write_lines(
        store.path,
        "2024-01-01",
        "a-7.json.bz2",
        [FULL_RECORD, *UNCHANGED_LINES, FULL_RECORD],
    )
    write_lines(
        store.path, "2024-01-02", "b-1.json.bz2", ['{"id":"gone","snippet":"text"}']
    )
    return store


@pytest.fixture
def target(store, tmp_path):
    return replace(store, path=str(tmp_path / "cleaned"))


@pytest.fixture
def removed(spark):
    return make_df(spark, [("gone",)], "video_id string")


def test_video_is_removed_only_if_latest_record_is_tombstone(spark):
    removed_records = [
        make_video_record("gone", timestamp_at(0)),
        make_tombstone("gone", timestamp_at(1)),
    ]
    other_records = [
        make_tombstone("back", timestamp_at(0)),
        make_video_record("back", timestamp_at(1)),
        make_tombstone(None),
    ]
    stored_df = table(
        spark, "primary_snippets", removed_records + other_records
    ).selectExpr("*", "'primary' AS store")
    assert rows(erasure.find_removed_videos(stored_df)) == multiset(("gone",))


def test_erase_preserves_file_names_line_order_and_other_lines(
    source, target, removed, tmp_path
):
    original_files = read_stored_files(source.path)
    source.publish()
    superseded_df = erasure.erase(source, target, removed)
    assert read_stored_files(target.path) == FILES_AFTER_ERASURE
    assert read_stored_files(source.path) == original_files
    assert rows(superseded_df, "path") == multiset(
        *((f"file:{source.path}/{name}",) for name in original_files)
    )
    hits_df = source.published().filter("snippet IS NOT NULL")
    assert rows(hits_df, "id", "snippet.title") == multiset(
        *[("gone", None)] * 3, ("Gone", "stays")
    )

    rerun_target = replace(source, path=str(tmp_path / "again"))
    erasure.erase(target, rerun_target, removed)
    assert read_stored_files(rerun_target.path) == FILES_AFTER_ERASURE


def test_erase_resumes_after_failure_between_files(
    source, target, removed, monkeypatch
):
    original_move = files.move

    def failing_move(spark, staged_path, target_path):
        if Path(target_path).name == "b-1.json.bz2":
            raise OSError("stopped")
        original_move(spark, staged_path, target_path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", failing_move)
        erasure.erase(source, target, removed)
    erasure.erase(source, target, removed)
    assert read_stored_files(target.path) == FILES_AFTER_ERASURE


def test_erase_rejects_conflicting_target(source, target, removed):
    write_lines(target.path, "2024-01-01", "a-7.json.bz2", [FULL_RECORD])
    with pytest.raises(ValueError, match="other lines"):
        erasure.erase(source, target, removed)
    with pytest.raises(ValueError, match="own folder"):
        erasure.erase(source, source, removed)


@pytest.mark.usefixtures("as_if_large")
def test_each_line_of_hot_key_is_erased_exactly_once(spark, removed):
    lines_df = make_df(
        spark, enumerate([FULL_RECORD, "junk"] * 50), "place int, line string"
    )
    assert rows(erasure.erase_lines(lines_df, removed)) == multiset(
        *enumerate([ERASED_RECORD, "junk"] * 50)
    )
