"""JSON deployment configuration. See the README for a complete example.

The configuration contains no secrets: API keys are read from the configured ``api_keys`` table.
"""

from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from linkreel.functions.urls import LinkRules
from linkreel.service.pacing import Quota
from linkreel.service.protocol import MAX_IDS_PER_REQUEST
from linkreel.service.retry import RetryPolicy
from linkreel.sources import files, schemas


class ConfigError(ValueError):
    """Raised when the configuration is unreadable or has missing, invalid or unknown settings."""


@dataclass(frozen=True)
class StoreSettings:
    """A store's file path and published table name."""

    path: str
    table: str


@dataclass(frozen=True)
class ServiceSettings:
    """API settings: either a live ``endpoint`` or a ``replay`` of ``api_responses``.

    ``recorded_at`` is when those responses were recorded, and sets the run date for a replay.
    The collectors batch up to ``ids_per_request`` ids into each request.
    """

    endpoint: str | None = None
    replay: bool = False
    recorded_at: str = "2024-02-01 12:00:00"
    workers: int = 8
    ids_per_request: int = 1

    def __post_init__(self) -> None:
        if bool(self.endpoint) == bool(self.replay):
            raise ValueError("give either an endpoint or replay")
        if self.ids_per_request not in range(1, MAX_IDS_PER_REQUEST + 1):
            raise ValueError(f"ids_per_request must be from 1 to {MAX_IDS_PER_REQUEST}")
        datetime.fromisoformat(self.recorded_at)


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size and the state partitioning applied when a stream first starts.

    ``state_partitions`` defaults to the session's shuffle partitions. When joining shares to
    retrievals, a video's shares in each ``slot_minutes`` bucket are salted across ``salts`` keys.
    The default is a third of the partition count, which offsets the skew from a video that
    accounts for a third of all shares.
    """

    files_per_batch: int = 1000
    state_partitions: int | None = None
    salts: int | None = None
    slot_minutes: int = 24 * 60

    def __post_init__(self) -> None:
        if any(value is not None and value < 1 for value in vars(self).values()):
            raise ValueError("the settings of the streams must be positive")


@dataclass(frozen=True)
class Config:
    """Deployment settings. The complementary collector is disabled by default."""

    tables: dict[str, str]
    service: ServiceSettings
    stores: dict[str, StoreSettings] = field(default_factory=dict)
    run_log: str | None = None
    run_date: str | None = None
    complementary: bool = False
    link_rules: LinkRules = LinkRules()
    retry: RetryPolicy = RetryPolicy()
    quota: Quota | None = None
    quota_ledger: str | None = None
    streams: StreamSettings = StreamSettings()

    def __post_init__(self) -> None:
        unknown = (self.tables.keys() - schemas.TABLES) | (
            self.stores.keys() - schemas.STORES
        )
        if unknown:
            raise ValueError(f"unknown tables or stores: {', '.join(sorted(unknown))}")
        if not isinstance(self.complementary, bool):
            raise ValueError("complementary must be true or false")
        if self.quota and self.service.ids_per_request > 1:
            raise ValueError("under a quota, each request names one id")
        if (
            self.run_date
            and date.fromisoformat(self.run_date).isoformat() != self.run_date
        ):
            raise ValueError("run_date must be written YYYY-MM-DD")

    @classmethod
    def for_snapshot(cls, snapshot_dir: str) -> "Config":
        """Build a replay config reading tables and stores at ``<snapshot_dir>/<name>.parquet``."""
        tables = {
            name: f"{snapshot_dir.rstrip('/')}/{name}.parquet"
            for name in schemas.TABLES
        }
        return cls(tables, ServiceSettings(replay=True))

    @classmethod
    def parse(cls, settings: dict[str, Any]) -> "Config":
        """Validate and parse the settings, reporting all missing keys in a single error."""
        missing = [
            name
            for name in _get_required_keys(settings)
            if not _get_setting(settings, name)
        ]
        if missing:
            raise ConfigError(f"missing settings: {', '.join(missing)}")
        sections = {
            "service": ServiceSettings,
            "link_rules": LinkRules,
            "retry": RetryPolicy,
            "quota": Quota,
            "streams": StreamSettings,
        }
        try:
            parsed = {
                name: sections[name](**settings[name])
                for name in sections.keys() & settings
            }
            stores = {
                name: StoreSettings(**store)
                for name, store in settings["stores"].items()
            }
            return cls(**(settings | parsed | {"stores": stores}))
        except (TypeError, ValueError) as error:
            raise ConfigError(f"wrong setting: {error}") from error


def read_settings(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a JSON settings object from any file system that Spark can access."""
    if not files.exists(spark, location):
        raise ConfigError(f"there is no configuration at {location}")
    try:
        settings = files.read_json(spark, location)
    except ValueError as error:
        raise ConfigError(f"{location} is not JSON: {error}") from error
    if not isinstance(settings, dict):
        raise ConfigError(f"{location} is not a JSON object")
    return settings


def _get_required_keys(settings: dict[str, Any]) -> list[str]:
    tables, stores = ["validated_links", "api_keys"], [schemas.PRIMARY]
    if settings.get("complementary"):
        tables += schemas.POST_TABLES
        stores.append(schemas.COMPLEMENTARY)
    if _get_setting(settings, "service.replay"):
        tables.append("api_responses")
    return [
        *(f"tables.{table}" for table in tables),
        *(f"stores.{store}.{name}" for store in stores for name in ("path", "table")),
        "service",
        "run_log",
        *(["quota_ledger"] if "quota" in settings else []),
    ]


def _get_setting(settings: Any, dotted_key: str) -> Any:
    for key in dotted_key.split("."):
        settings = settings.get(key) if isinstance(settings, dict) else None
    return settings
