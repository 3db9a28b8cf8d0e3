"""Test streaming queries on incremental input, replaying batches to simulate crash recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linkreel.config import StreamSettings
from linkreel.inputs import Inputs
from linkreel.sources import tables
from linkreel.sources.quarantine import Quarantine
from linkreel.sources.schemas import PRIMARY, SOURCE_TABLES
from linkreel.streaming import collectors, deployment, live_tables
from linkreel.streaming.runner import StreamRunner, read_parquet_stream
from tests.services import body
from tests.support import (
    timestamp_at,
    multiset,
    make_df,
    make_video_record,
    make_link,
    make_list_item,
    get_executed_plan,
    rows,
    write_snapshot,
    table,
    make_tombstone,
    watch_url,
    write_lines,
    write_table,
)

SECONDS_PER_DAY = 86_400


class StreamingDeployment:
    """Test deployment whose source tables are directories that receive new Parquet files."""

    def __init__(self, spark, root: Path, store):
        self.root, self.deliveries = root, 0
        self.folder = str(root / "stream")
        self.table = str(root / "stream" / "table")
        inputs = Inputs.open(spark, write_snapshot(root / "tables")).with_store(
            PRIMARY, store
        )
        source_dirs = {name: str(root / name) for name in SOURCE_TABLES}
        self.inputs = inputs.with_settings(tables=inputs.config.tables | source_dirs)
        self.deliver(**{name: [] for name in SOURCE_TABLES})

    def deliver(self, **tables):
        self.deliveries += 1
        for name, records in tables.items():
            write_table(self.root / name / f"{self.deliveries}.parquet", name, records)

    def run(self, start_query):
        """Process available data, then delete the last checkpoint commit and replay that batch."""
        start_query(self.inputs, self.folder, None).awaitTermination()
        commits_dir = Path(self.folder, "state", "checkpoint", "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        start_query(self.inputs, self.folder, None).awaitTermination()


@pytest.fixture
def feeds(spark, tmp_path, store):
    return StreamingDeployment(spark, tmp_path, store)


def test_each_new_video_is_requested_and_stored_once(spark, feeds, store, service):
    def make_collector(service):
        def start_query(inputs, stream_dir, _):
            links_df = read_parquet_stream(
                spark, "validated_links", inputs.location("validated_links")
            )
            lookup = service.lookup()
            runner = StreamRunner(f"{stream_dir}/state")
            return collectors.collect_linked_videos(
                links_df, inputs.rules, store, lookup, runner
            )

        return start_query

    service = replace(service, bodies={"alias": body("b"), "garbled": "<html>"})
    store.append_records(table(spark, "primary_snippets", [make_tombstone("held")]))
    feeds.deliver(
        validated_links=[
            make_link(1, "alias"),
            make_link(2, "garbled"),
            make_link(3, "held"),
        ]
    )
    feeds.run(make_collector(service))

    feeds.deliver(
        validated_links=[
            make_link(4, "alias"),
            make_link(5, "garbled"),
            make_link(6, "b"),
        ]
    )
    keys_exhausted_service = replace(
        service, log=feeds.root / "other", rejected_key_ids=frozenset({1, 2, 3})
    )
    with pytest.raises(StreamingQueryException):
        feeds.run(make_collector(keys_exhausted_service))
    feeds.run(make_collector(service))
    assert service.requested_ids() == ["alias", "b", "garbled"]
    assert rows(store.published(), "id") == multiset(("held",), ("b",), ("b",))


def test_post_queue_deduplicates_videos_across_feeds(spark, feeds, store):
    store.append_records(table(spark, "primary_snippets", [make_tombstone("held")]))
    feeds.deliver(
        scraped_account_posts=[
            {"post_id": 1, "urls": [watch_url("a"), watch_url("held")]}
        ]
    )
    feeds.run(deployment.post_queue)
    entities = {
        "urls": [{"expanded_url": f"https://vd.example/{name}"} for name in "ab"]
    }
    feeds.deliver(api_search_posts=[{"post_id": 2, "entities": entities}])
    feeds.run(deployment.post_queue)
    assert rows(spark.read.parquet(feeds.table)) == multiset(("a",), ("b",))


def test_late_arriving_row_updates_first_seen_timestamp(spark, feeds):
    feeds.deliver(
        validated_links=[
            make_link(1, "a", shared_at=timestamp_at(9 * SECONDS_PER_DAY)),
            make_link(2, "untimed"),
        ]
    )
    feeds.run(deployment.provenance)
    feeds.deliver(
        related_videos=[
            make_list_item("x", "a", retrieved_at=timestamp_at(0)),
            make_list_item("x", None),
        ]
    )
    feeds.run(deployment.provenance)
    assert rows(live_tables.provenance_table(spark, feeds.table).read()) == multiset(
        ("a", 1, 1, timestamp_at(0), timestamp_at(9 * SECONDS_PER_DAY)),
        ("untimed", 1, 0, None, None),
    )


def test_ingest_keeps_latest_record_and_quarantines_malformed_lines_once(
    spark, feeds, store
):
    def make_json_line(etag, seconds):
        return json.dumps(
            {"id": "a", "etag": etag, "retrieved_at": str(timestamp_at(seconds))}
        )

    # The truncated line is synthetic test data.
    write_lines(
        store.path,
        "2024-01-01",
        "first.json.bz2",
        [make_json_line("newer", 5), "cut {"],
    )
    feeds.run(deployment.ingest)
    write_lines(
        store.path, "2024-01-02", "second.json.bz2", [make_json_line("older", 0)]
    )
    feeds.run(deployment.ingest)
    assert rows(
        live_tables.latest_records_table(spark, feeds.table).read()
    ) == multiset(("a", "newer", timestamp_at(5), True, None, "2024-01-01"))
    assert rows(Quarantine(spark, f"{feeds.folder}/quarantine").read()) == multiset(
        ("first.json.bz2", None, "2024-01-01", "not_json", "cut {")
    )


def test_hourly_shares_deduplicate_links_and_count_late_data_by_event_time(
    spark, feeds, store
):
    records = [make_video_record("a", channelId="x"), make_tombstone("b")]
    store.append_records(table(spark, "primary_snippets", records))
    first_link = make_link(1, "a", shared_at=timestamp_at(10))
    feeds.deliver(
        validated_links=[
            first_link,
            make_link(2, "a", shared_at=timestamp_at(99 * SECONDS_PER_DAY)),
            make_link(3, "a"),
        ]
    )
    feeds.run(deployment.hourly_shares)
    late_links = [
        make_link(4 + n, video, shared_at=timestamp_at(3599))
        for n, video in enumerate("abc")
    ]
    feeds.deliver(validated_links=[first_link, *late_links])
    feeds.run(deployment.hourly_shares)
    assert rows(live_tables.hourly_shares_table(spark, feeds.table).read()) == multiset(
        (timestamp_at(0), "x", 2),
        (timestamp_at(0), None, 2),
        (timestamp_at(99 * SECONDS_PER_DAY), "x", 1),
    )


def test_join_does_not_shuffle_bucketed_table(spark, tmp_path, as_if_large):
    def get_bucketed_ids():
        return tables.materialize_bucketed_once(
            spark, str(tmp_path), "id", lambda: spark.range(100)
        )

    existing_tables = {
        t.name for t in spark.catalog.listTables(pattern="linkreel_buckets_*")
    }
    get_bucketed_ids()
    # After a restart the files still exist, but the catalog entry may not.
    [table_name] = {
        t.name for t in spark.catalog.listTables(pattern="linkreel_buckets_*")
    } - existing_tables
    spark.sql(f"DROP TABLE {table_name}")
    unmatched_df = make_df(spark, [(5,), (500,)], "id long").join(
        get_bucketed_ids(), "id", "left_anti"
    )
    assert get_executed_plan(unmatched_df).count("Exchange") == 1
    assert rows(unmatched_df) == multiset((500,))


def test_shares_join_retrievals_regardless_of_arrival_order(spark, feeds, store):
    def append_records(*records):
        store.append_records(table(spark, "primary_snippets", records))

    settings = StreamSettings(
        files_per_batch=1, state_partitions=4, salts=3, slot_minutes=420
    )
    feeds.inputs = feeds.inputs.with_settings(streams=settings)
    early_link = make_link(1, "a", shared_at=timestamp_at(100))
    feeds.deliver(
        validated_links=[
            early_link,
            make_link(9, "a", shared_at=timestamp_at(99 * SECONDS_PER_DAY)),
            make_link(8, "a"),
        ]
    )
    append_records(make_video_record("b", timestamp_at(100)), make_video_record("a"))
    feeds.run(deployment.share_retrievals)
    feeds.inputs = feeds.inputs.with_settings(streams=StreamSettings(salts=7))
    feeds.deliver(
        validated_links=[early_link, make_link(2, "b", shared_at=timestamp_at(100))]
    )
    out_of_window_records = [
        make_video_record("a", timestamp_at(101 + SECONDS_PER_DAY)),
        make_video_record("a", timestamp_at(99)),
    ]
    append_records(
        make_video_record("b", timestamp_at(100)),
        make_tombstone("a", timestamp_at(100 + SECONDS_PER_DAY)),
        *out_of_window_records,
    )
    feeds.run(deployment.share_retrievals)
    assert rows(spark.read.parquet(feeds.table)) == multiset(
        (1, "a", timestamp_at(100), timestamp_at(100 + SECONDS_PER_DAY), True),
        (2, "b", timestamp_at(100), timestamp_at(100), False),
    )
