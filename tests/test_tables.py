"""Test source tables, keyed tables and CSV exports."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from linkreel.inputs import Inputs
from linkreel.operators import worklists
from linkreel.sources import worklist_csv
from linkreel.sources.journal import Journal
from linkreel.sources.keyed_table import KeyedTable
from tests.support import multiset, make_df, rows, write_snapshot, watch_url

TOTALS_SCHEMA = "name string, total bigint"


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_name(changes_df):
        return changes_df.groupBy("name").agg(F.sum("total").alias("total"))

    return KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, sum_by_name, max_parts=2)


def test_journal_returns_latest_entry_and_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() == (0, {})
    for version in range(1, 19):
        journal.write(version, {"entry": version})
        assert journal.latest() == (version, {"entry": version})
    with pytest.raises(FileExistsError):
        journal.write(18, {})


def test_upserts_are_merged_and_compacted(spark, totals):
    assert totals.read().count() == 0
    for i in range(1, 5):
        totals.upsert(make_df(spark, [("a", 1), ("a", 1), (None, i)], TOTALS_SCHEMA))
    assert rows(totals.read()) == multiset(("a", 8), (None, 10))
    assert len(totals.unused_folders()) == 2


def test_replayed_batch_is_skipped(spark, totals):
    for batch in ("first", "first", "second"):
        totals.upsert(make_df(spark, [("a", 1)], TOTALS_SCHEMA), batch)
    assert rows(totals.read()) == multiset(("a", 2))


def test_failed_upsert_leaves_table_unchanged(spark, totals):
    changes_df = make_df(spark, [("a", 1)], TOTALS_SCHEMA)
    totals.upsert(changes_df)
    with pytest.raises(SparkRuntimeException):
        totals.upsert(
            changes_df.withColumn("total", F.raise_error("name").cast("long"))
        )
    assert rows(totals.read()) == multiset(("a", 1))


def test_replace_rows_overwrites_by_key_and_preserves_earlier_snapshot(spark, totals):
    totals.upsert(make_df(spark, [("a", 5), ("b", 5)], TOTALS_SCHEMA))
    snapshot_df = totals.read()
    totals.replace_rows(make_df(spark, [("a", 1)], TOTALS_SCHEMA), "name")
    assert rows(totals.read()) == multiset(("a", 1), ("b", 5))
    assert rows(snapshot_df) == multiset(("a", 5), ("b", 5))


def test_sources_accept_catalog_tables_with_only_required_columns(spark, tmp_path):
    make_df(spark, [(watch_url("a"),)], "validated_url string").createOrReplaceTempView(
        "bare_links"
    )
    related_videos_df = make_df(
        spark, [({"videoId": "b"},)], "id struct<videoId string>"
    )
    related_videos_df.createOrReplaceTempView("lists")
    tables = {"validated_links": "bare_links", "related_videos": "lists"}
    inputs = Inputs.open(spark, write_snapshot(tmp_path)).with_settings(tables=tables)
    assert rows(inputs.primary_worklist()) == multiset(("a", 1, 0, 0), ("b", 0, 1, 0))


def test_csv_round_trips_edge_case_ids_with_spark_and_stdlib_readers(spark, tmp_path):
    ids = [
        "",
        '""',
        '"',
        " a ",
        "a,b",
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#a",
        "…😀",
    ]
    ids += ["video_id", "null", "\ufeffa", "\ta", "a\x00b"]
    worklist_df = make_df(
        spark, [(i, 1, 0, 0) for i in ids], worklists.PRIMARY_WORKLIST_SCHEMA
    )
    path = str(tmp_path / "export")
    worklist_csv.write_worklist(worklist_df.repartition(3), path)
    assert rows(worklist_csv.read_worklist(spark, path, worklist_df.schema)) == rows(
        worklist_df
    )
    exported_ids = []
    for part_file in Path(path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            exported_ids += [row["video_id"] for row in csv.DictReader(csv_file)]
    assert sorted(exported_ids) == sorted(ids)
