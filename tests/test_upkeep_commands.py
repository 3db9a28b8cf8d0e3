"""End-to-end CLI tests for collect, crawl and erase with batched API requests."""

import json

import pytest

from linkreel import cli
from linkreel.config import Config, ConfigError
from linkreel.sources import schemas
from linkreel.sources.store import batch_name
from tests.services import NOON
from tests.support import (
    multiset,
    make_link,
    rows,
    write_snapshot,
    read_stored_files,
    watch_url,
    write_lines,
)


def make_response(video_id: str, description: str) -> dict:
    item = {
        "id": video_id,
        "snippet": {"title": f"of {video_id}", "description": description},
    }
    return {
        "video_id": video_id,
        "answered_at": NOON,
        "body": json.dumps({"items": [item]}),
    }


@pytest.fixture
def settings(tmp_path) -> dict:
    snapshot_dir = write_snapshot(
        tmp_path / "tables",
        validated_links=[make_link(1, "a"), make_link(2, "b"), make_link(3, "unknown")],
        api_responses=[
            make_response("a", watch_url("c")),
            make_response("b", ""),
            make_response("c", watch_url("a")),
        ],
    )
    stores = {
        name: {"path": str(tmp_path / name), "table": f"{name}_{batch_name()}"}
        for name in schemas.STORES
    }
    return {
        "tables": Config.for_snapshot(snapshot_dir).tables,
        "stores": stores,
        "service": {"replay": True, "workers": 1, "ids_per_request": 50},
        "run_log": str(tmp_path / "log"),
    }


def test_collect_then_crawl_then_erase(spark, settings, tmp_path, caplog):
    config_path = tmp_path / "config.json"
    config_path.write_text(json.dumps(settings))

    def read_titles(store_name: str):
        return rows(
            spark.table(settings["stores"][store_name]["table"]), "id", "snippet.title"
        )

    assert cli.main(["collect", "-c", str(config_path)]) == 0
    assert "Asked about 3 ids in 1 requests" in caplog.messages
    assert read_titles("primary") == multiset(
        ("a", "of a"), ("b", "of b"), ("unknown", None)
    )

    assert cli.main(["crawl", "-c", str(config_path)]) == 0
    assert read_titles("complementary") == multiset(("c", "of c"))

    tombstone = '{"id":"b","retrieved_at":"2024-02-02 00:00:00.000"}'
    write_lines(
        str(tmp_path / "complementary"), "2024-02-02", "x-1.json.bz2", [tombstone]
    )
    assert (
        cli.main(
            ["erase", "-c", str(config_path), "--target", str(tmp_path / "cleaned")]
        )
        == 0
    )
    assert read_titles("primary") == multiset(
        ("a", "of a"), ("b", None), ("unknown", None)
    )
    assert "of b" not in str(read_stored_files(str(tmp_path / "cleaned")))


def test_config_rejects_batching_with_quota_and_oversized_batches(settings):
    with pytest.raises(ConfigError, match="one id"):
        Config.parse(settings | {"quota": {}, "quota_ledger": "ledger"})
    with pytest.raises(ConfigError, match="from 1 to 50"):
        Config.parse(settings | {"service": {"replay": True, "ids_per_request": 51}})
