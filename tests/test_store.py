"""Test reading, appending to and publishing a store. The malformed lines are synthetic."""

import json
import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from linkreel.analytics.store_audits import count_daily_records
from linkreel.operators import snippets
from linkreel.sources import files, schemas
from linkreel.sources.lines import filter_malformed_lines
from linkreel.sources.store import batch_name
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

MALFORMED_LINES = {
    "": "blank",
    " \t": "blank",
    "not json": "not_json",
    '{"id": "a", "snippet": {"title": "cut': "not_json",
    '{"id": "a"} trailing': "not_json",
    '{"id": "a"}{"id": "b"}': "not_json",
    '{"id": "a"}, {"id": "b"}': "not_json",
    "{'id': 'a'}": "not_json",
    "17 trailing": "not_json",
    "17": "not_object",
    "null": "not_object",
    '"text"': "not_object",
    '""': "not_object",
    '[{"id": "a"}]': "not_object",
    '[{"id": "b"}, {"id": "c"}]': "not_object",
    '[{"k": 1, "k": 2}]': "not_object",
    "{}": "no_id",
    '{"id": null}': "no_id",
    '{"ID": "a", "snippet": {"id": "a"}}': "no_id",
}


def make_lines_df(spark, *lines, date="2024-01-01"):
    return make_df(
        spark, [(date, line) for line in lines], "creation_date string, line string"
    )


def test_missing_store_is_empty_and_can_be_published(store):
    store.publish()
    assert store.records().count() == store.published().count() == 0


def test_every_line_is_parsed_or_flagged_as_malformed(store):
    lines = [*MALFORMED_LINES, '{"id": ""}', ' {"id": "a"} ']
    write_lines(store.path, "2024-01-01", "a b+c.json.bz2", lines)
    assert rows(store.records(), "id") == multiset(("",), ("a",))
    assert store.records().select("creation_date").count() == 2
    assert rows(filter_malformed_lines(store.lines()), "line", "reason") == multiset(
        *MALFORMED_LINES.items()
    )
    assert store.lines().first().file_name == "a b+c.json.bz2"


def test_published_table_matches_store_records(store):
    valid_lines = [
        '{"id": "a", "snippet": {}}',
        '{"id": "e", "snippet": "gone"}',
        '{"id": "t"}',
    ]
    write_lines(
        store.path, "2024-01-01", "a.json.bz2", [*MALFORMED_LINES, *valid_lines]
    )
    store.publish()
    assert rows(store.published()) == rows(store.records())
    assert rows(
        count_daily_records(store.published()), "records", "tombstones"
    ) == multiset((3, 1))


def test_id_index_stays_in_sync_with_data_files(store):
    def get_scanned_bz2_files():
        return {
            Path(path).name
            for path in index.read().inputFiles()
            if path.endswith(".bz2")
        }

    index = replace(store.ids, max_parts=2)
    for name in "abc":
        write_lines(
            store.path,
            "2024-01-01",
            f"{name}.json.bz2",
            [f'{{"id": "{name}"}}', *MALFORMED_LINES],
        )
        assert get_scanned_bz2_files() == {f"{name}.json.bz2"}
        index.update()
    assert get_scanned_bz2_files() == set()
    assert rows(index.read()) == multiset(("a",), ("b",), ("c",))

    write_lines(store.path, "2024-01-01", "b.json.bz2", ['{"id": "repaired"}'])
    assert rows(index.read()) == multiset(("a",), ("repaired",), ("c",))
    index.update()
    shutil.rmtree(Path(store.path, "_ids"))
    index.update()
    assert get_scanned_bz2_files() == set()
    assert rows(index.read()) == multiset(("a",), ("repaired",), ("c",))


def test_type_mismatch_nulls_only_the_affected_field(store):
    snippet = {
        "publishedAt": "2020-01-01",
        "tags": {"not": ["a list"]},
        "thumbnails": {"default": {"width": "120"}, "high": 5, "maxres": {"url": "u"}},
        "defaultlanguage": "en",
        "title": "kept",
    }
    records = [
        {"retrieved_at": 17, "snippet": snippet, "id": "a"},
        {"id": "b", "snippet": "gone", "retrieved_at": "2024-01-01 10:00:00"},
        {
            "id": "c",
            "snippet": None,
            "description": "x",
            "retrieved_at": "2024-01-01 10:00:00.5",
        },
    ]
    write_lines(store.path, "2024-01-01", "a.json.bz2", list(map(json.dumps, records)))
    null_columns = (
        "published_at",
        "tag_count",
        "default_width",
        "default_language",
        "description",
    )
    flattened_df = snippets.flatten(
        store.records(),
        "id",
        "retrieved_at",
        "is_tombstone",
        "title",
        "maxres_url",
        *null_columns,
    )
    assert rows(flattened_df, *null_columns) == {(None,) * len(null_columns): 3}
    assert rows(flattened_df.drop(*null_columns)) == multiset(
        ("a", None, False, "kept", "u"),
        ("b", datetime(2024, 1, 1, 10), False, None, None),
        ("c", datetime(2024, 1, 1, 10, 0, 0, 500000), True, None, None),
    )


def test_typed_records_round_trip(spark, store):
    thumbnails = {"maxres": {"url": "", "width": 1280, "height": None}}
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 5000)
    records = [
        make_video_record(
            "a",
            dst_gap_timestamp,
            title='"quoted"\r\n\u2028😀',
            tags=["", None],
            thumbnails=thumbnails,
        ),
        make_video_record(
            "", timestamp_at(0), "", tags=[], publishedAt=datetime(1969, 1, 1)
        ),
        make_video_record("bare"),
        make_tombstone("gone") | {"creation_date": "2024-01-11"},
    ]
    store.append_records(
        table(spark, "primary_snippets", [*records, make_tombstone(None)])
    )
    store.publish()
    expected = table(spark, "primary_snippets", records).orderBy("id").collect()
    assert store.records().orderBy("id").collect() == expected
    assert store.published().orderBy("id").collect() == expected
    assert store.published().schema.simpleString() == schemas.STORE.simpleString()


def test_append_adds_files_without_modifying_existing_ones(spark, store):
    store.append_lines(make_lines_df(spark, '{"id": "a"}'))
    files_before = read_stored_files(store.path)
    batch = store.append_lines(make_lines_df(spark, '{"id": "b"}'))
    store.publish()
    files_after = read_stored_files(store.path)
    assert files_before.items() < files_after.items()
    assert all(name.endswith(".json.bz2") for name in files_after)
    assert rows(store.published(batch), "id") == multiset(("b",))


def test_append_files_sorts_lines_by_order_column(spark, store):
    lines = [("2024-01-01", f"part {n % 2}=.json.bz2", -n, str(n)) for n in range(6)]
    schema = "creation_date string, file_name string, place int, line string"
    store.append_files(make_df(spark, lines, schema), batch_name(), "place")
    assert read_stored_files(store.path) == {
        "creation_date=2024-01-01/part 0=.json.bz2": ["4", "2", "0"],
        "creation_date=2024-01-01/part 1=.json.bz2": ["5", "3", "1"],
    }


def test_failed_write_leaves_no_visible_records(spark, store):
    failing_df = make_lines_df(spark, "{}").withColumn(
        "line", F.raise_error("line").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        store.append_lines(failing_df)
    assert store.records().count() == 0


def test_partially_committed_batch_resumes_idempotently(spark, store, monkeypatch):
    lines_df = make_lines_df(spark, '{"id": "a"}').union(
        make_lines_df(spark, '{"id": "b"}', date="2024-01-02")
    )
    batch, original_move = batch_name(), files.move

    def fail_on_second_partition(session, source, target):
        if "2024-01-02" in target:
            raise OSError("stopped")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_on_second_partition)
        store.append_lines(lines_df, batch)
    store.append_lines(lines_df, batch)
    store.append_lines(lines_df, batch)
    assert rows(store.records(), "id") == multiset(("a",), ("b",))


def test_partitions_are_visible_after_recovery(spark, store):
    store.append_lines(make_lines_df(spark, '{"id": "a"}', "cut {"))
    store.register()
    assert store.published().count() == 0
    store.recover_partitions()
    assert store.published().count() == 1
    store.append_lines(make_lines_df(spark, '{"id": "b"}'))
    store.append_lines(make_lines_df(spark, '{"id": "c"}', date="2024-01-02"))
    store.publish()
    assert store.published().count() == 3
    store.publish(replace=True)
    assert store.published().count() == 3


def test_store_path_supports_quotes_and_spaces(spark, store, tmp_path):
    quoted_store = replace(
        store, path=str(tmp_path / "it's a store"), table=f"default.`{store.table}`"
    )
    quoted_store.append_lines(make_lines_df(spark, '{"id": "a"}'))
    quoted_store.publish()
    assert quoted_store.published().count() == quoted_store.records().count() == 1
    quoted_store.ids.update()
    assert rows(quoted_store.ids.read()) == multiset(("a",))


def test_publish_does_not_drop_managed_table_with_same_name(spark, store):
    spark.range(3).write.saveAsTable(store.table)
    with pytest.raises(ValueError, match="not external"):
        store.publish(replace=True)
    assert spark.table(store.table).count() == 3
