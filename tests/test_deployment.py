"""Tests for configuration parsing, the run log and the CLI."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from linkreel import cli
from linkreel.config import Config, ConfigError
from linkreel.plans import run
from linkreel.sources.store import batch_name
from tests.services import API_KEYS, NOON, body
from tests.support import (
    multiset,
    make_link,
    rows,
    write_snapshot,
    read_stored_files,
    watch_url,
    write_table,
)


@pytest.fixture
def settings(tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path / "tables",
        validated_links=[make_link(1, "a"), make_link(2, "b")],
        api_search_posts=[
            {"post_id": 1, "entities": {"urls": [{"expanded_url": watch_url("a")}]}}
        ],
        scraped_search_posts=[{"post_id": 2, "urls": [watch_url("c")]}],
        api_responses=[{"video_id": "a", "answered_at": NOON, "body": body("a")}],
        archive_lines=[
            {"file_name": "old.json.bz2", "line_no": 1, "line": '{"id": "old"}'}
        ],
    )
    return {
        "tables": Config.for_snapshot(snapshot_dir).tables,
        "stores": {
            name: {"path": str(tmp_path / name), "table": f"{name}_{batch_name()}"}
            for name in ("primary", "complementary")
        },
        "service": {"replay": True, "workers": 2},
        "run_log": str(tmp_path / "log"),
    }


def save_settings(settings) -> str:
    path = Path(settings["run_log"]).with_name("config.json")
    path.write_text(json.dumps(settings))
    return str(path)


def read_log_rows(spark, settings, *columns):
    return rows(
        run.read_run_log(spark, settings["run_log"]), "step", "status", *columns
    )


def test_complementary_collector_is_disabled_by_default(spark, settings):
    assert [
        report.job for report in run.run_collectors(spark, save_settings(settings))
    ] == ["primary"]


def test_both_collectors_run_in_order_and_are_logged(spark, settings):
    run.run_collectors(
        spark,
        save_settings(settings | {"complementary": True, "run_date": "2024-03-01"}),
    )
    assert read_log_rows(spark, settings, "run_date", "requested", "hits") == multiset(
        ("setup", "succeeded", None, None, None),
        ("primary", "succeeded", "2024-03-01", 2, 1),
        ("complementary", "succeeded", "2024-03-01", 1, 0),
    )


def test_quota_defers_remaining_backlog_to_next_run(spark, settings, tmp_path):
    links = [make_link(i, f"v{min(i, 9)}") for i in range(11)]
    write_table(Path(settings["tables"]["validated_links"]), "validated_links", links)
    quota_settings = {
        "quota": {"requests_per_day": 2},
        "quota_ledger": str(tmp_path / "ledger"),
    }
    [report] = run.run_collectors(spark, save_settings(settings | quota_settings))
    assert (report.backlog, report.requested) == (10, 2 * len(API_KEYS))
    assert ("primary", "incomplete", 4) in read_log_rows(spark, settings, "remaining")
    assert ("v9",) in rows(spark.table(settings["stores"]["primary"]["table"]), "id")


def test_missing_settings_are_reported_before_any_request(spark, settings):
    del settings["tables"]["api_keys"], settings["stores"]["complementary"]["table"]
    with pytest.raises(
        ConfigError, match="tables.api_keys, stores.complementary.table"
    ):
        run.run_collectors(spark, save_settings(settings | {"complementary": True}))
    assert read_log_rows(spark, settings) == multiset(("setup", "failed"))
    assert not read_stored_files(settings["stores"]["primary"]["path"])


@pytest.mark.parametrize(
    "wrong",
    [
        {"run_date": "20240201"},
        {"complementary": "no"},
        {"complimentary": True},
        {"service": {"workers": 2}},
        {"streams": {"salts": 0}},
        {"link_rules": {"host": "clips.test"}},
        {"quota": {"requests_per_day": 0}, "quota_ledger": "/ledger"},
    ],
)
def test_invalid_settings_are_rejected(settings, wrong):
    with pytest.raises(ConfigError):
        Config.parse(settings | wrong)


def test_failure_is_raised_and_logged_with_api_keys_redacted(spark, settings):
    response_with_secret = {
        "video_id": "a",
        "answered_at": NOON,
        "faults": [f"500 for {API_KEYS[0].secret}"],
    }
    write_table(
        Path(settings["tables"]["api_responses"]),
        "api_responses",
        [response_with_secret],
    )
    with pytest.raises(PythonException):
        run.run_collectors(spark, save_settings(settings))
    assert read_log_rows(spark, settings) == multiset(
        ("setup", "succeeded"), ("primary", "failed")
    )
    [log_file] = Path(settings["run_log"]).glob("*.json")
    assert (
        "500 for <key>" in log_file.read_text()
        and "made-up-key" not in log_file.read_text()
    )


def test_cli_runs_deployment_end_to_end(spark, settings, tmp_path):
    def run_command(*args):
        assert cli.main([*map(str, args), "--config", save_settings(settings)]) == 0

    def run_and_read_output(*args):
        output_path = tmp_path / batch_name()
        run_command(*args, "--output", output_path)
        return spark.read.parquet(str(output_path))

    run_command("export-worklist", tmp_path / "export")
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 2
    run_command("collect")
    assert run_and_read_output("query", "primary_worklist").count() == 0
    assert rows(run_and_read_output("audit"), "status") == multiset(("match",))
    assert rows(run_and_read_output("recheck"), "id", "outcome") == multiset(
        ("b", "unavailable")
    )
    refreshed_df = run_and_read_output(
        "refresh", "--table", tmp_path / "current", "--cutoff", "2024-03-01"
    )
    assert rows(refreshed_df, "id", "outcome") == multiset(
        ("a", "unchanged"), ("b", "not_due")
    )
    assert rows(run_and_read_output("import-archive"), "records") == multiset((1,))
    assert rows(run_and_read_output("publish"), "records") == multiset((1,), (2,))
    dir_args = [
        f"--{name}={tmp_path / name}" for name in ("target", "quarantine", "state")
    ]
    assert rows(run_and_read_output("compact", *dir_args), "lines_kept") == multiset(
        (1,), (2,)
    )


@pytest.mark.usefixtures("spark")
def test_cli_reports_missing_config(tmp_path, caplog):
    assert cli.main(["collect", "--config", str(tmp_path / "absent.json")]) == 2
    assert "no configuration" in caplog.text


def test_cli_lists_queries(capsys):
    assert cli.main(["list"]) == 0
    assert "primary_worklist: The linked or related videos" in capsys.readouterr().out
