"""Entry point for scheduled runs: load the config, run the collectors in order, write a run log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel.config import Config, read_settings
from linkreel.inputs import Inputs
from linkreel.operators.batched_lookup import BatchedLookup
from linkreel.operators.discovery import union_all
from linkreel.operators.throttled_lookup import ThrottledLookup
from linkreel.plans.collect import RunReport, collect_complementary, collect_primary
from linkreel.sources import files, schemas
from linkreel.sources.store import batch_name

RUN_LOG_SCHEMA = """
    run_id string, step string, status string, started_at timestamp_ntz, ended_at timestamp_ntz,
    run_date string, batch string, backlog bigint, requested bigint, hits bigint,
    tombstones bigint, unanswered bigint, remaining bigint, error string
"""


class RunLog:
    """Run log with one entry per step. Values in ``secrets`` are redacted from error messages."""

    def __init__(self) -> None:
        self.run_id = batch_name()
        self.secrets: list[str] = []
        self._entries: list[dict[str, Any]] = []

    @contextmanager
    def step(self, name: str) -> Iterator[dict[str, Any]]:
        """Record a step's outcome, yielding its log entry so the caller can add metrics.

        The status is ``failed``, ``incomplete`` if any ids are ``remaining``, or ``succeeded``.
        """
        entry = {
            "run_id": self.run_id,
            "step": name,
            "status": "failed",
            "started_at": _now(),
        }
        self._entries.append(entry)
        try:
            yield entry
            entry["status"] = "incomplete" if entry.get("remaining") else "succeeded"
        except Exception as error:
            entry["error"] = self._redact(f"{type(error).__name__}: {error}")
            raise
        finally:
            entry["ended_at"] = _now()

    def save(self, spark: SparkSession, log_dir: str) -> None:
        """Write the entries to a single JSON Lines file."""
        lines = "".join(f"{json.dumps(entry)}\n" for entry in self._entries)
        files.create(spark, f"{log_dir}/{self.run_id}.json", lines.encode())

    def _redact(self, text: str) -> str:
        for secret in sorted(filter(None, self.secrets), key=len, reverse=True):
            text = text.replace(secret, "<key>").replace(quote_plus(secret), "<key>")
        return text


def run_collectors(spark: SparkSession, config_location: str) -> list[RunReport]:
    """Run the primary collector, then the complementary collector if it is enabled.

    Settings and tables are validated before the first request. Exceptions propagate, and the run
    log is saved on both success and failure.
    """
    settings = read_settings(spark, config_location)
    run_log = RunLog()
    try:
        return _run_steps(spark, settings, run_log)
    finally:
        if settings.get("run_log"):
            run_log.save(spark, settings["run_log"])


def read_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the saved run logs, with one row per run and step."""
    return spark.read.schema(RUN_LOG_SCHEMA).json(log_dir)


def summarize_runs(inputs: Inputs, reports: list[RunReport]) -> DataFrame:
    """Return one row per run with its metrics and the distinct id count of its published store."""
    metrics = ("requested", "hits", "tombstones", "unanswered")

    def summarize_report(report: RunReport) -> DataFrame:
        published = inputs.store(report.job).published()
        return published.agg(
            F.lit(report.job).alias("job"),
            *(
                F.lit(getattr(report, name)).cast("long").alias(name)
                for name in metrics
            ),
            F.count_distinct("id").alias("stored_ids"),
        )

    return union_all(map(summarize_report, reports))


def _run_steps(
    spark: SparkSession, settings: dict[str, Any], run_log: RunLog
) -> list[RunReport]:
    collectors = {schemas.PRIMARY: collect_primary}
    with run_log.step("setup"):
        config = Config.parse(settings)
        inputs = Inputs(spark, config)
        if config.complementary:
            collectors[schemas.COMPLEMENTARY] = collect_complementary
            for name in schemas.POST_TABLES:
                inputs.location(name)
        lookup = inputs.lookup()
        run_log.secrets = [key.secret for key in lookup.keys]
        if config.quota:
            lookup = ThrottledLookup(
                lookup, config.quota, config.quota_ledger, wait_for_quota=False
            )
        elif config.service.ids_per_request > 1:
            lookup = BatchedLookup(lookup, config.service.ids_per_request)
    reports = []
    for job, collector in collectors.items():
        with run_log.step(job) as entry:
            reports.append(collector(inputs, lookup))
            entry.update(asdict(reports[-1]), remaining=reports[-1].remaining)
    return reports


def _now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(" ", "milliseconds")
