"""Access to a deployment's tables, stores and service, plus input DataFrames shared by jobs."""

import logging
import os
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel.config import Config, ConfigError, StoreSettings, read_settings
from linkreel.functions import times
from linkreel.functions.urls import LinkRules
from linkreel.operators import discovery, snippets, worklists
from linkreel.operators.lookup import Lookup
from linkreel.service.clock import SystemClock, VirtualClock
from linkreel.service.http import HttpService
from linkreel.service.protocol import ApiKey
from linkreel.service.recorded import RecordedService
from linkreel.sources import files, schemas, tables
from linkreel.sources.lines import parse_records
from linkreel.sources.store import SnippetStore

logger = logging.getLogger(__name__)

# The whole API key pool is sent to every lookup task, so its size is limited.
MAX_KEYS = 10_000


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames over the configured sources. Each call reflects the current files."""

    spark: SparkSession
    config: Config

    @classmethod
    def open(cls, spark: SparkSession, location: str | os.PathLike) -> "Inputs":
        """Open a deployment from its ``.json`` configuration, or a snapshot from its directory."""
        location = os.fspath(location)
        if location.endswith(".json"):
            return cls(spark, Config.parse(read_settings(spark, location)))
        if not files.exists(spark, location):
            raise ConfigError(f"there is no snapshot at {location}")
        return cls(spark, Config.for_snapshot(location))

    def with_settings(self, **settings: object) -> "Inputs":
        """Return a copy with the given `Config` settings overridden."""
        return Inputs(self.spark, replace(self.config, **settings))

    def with_store(self, name: str, store: SnippetStore) -> "Inputs":
        """Return a copy with the named store replaced."""
        settings = StoreSettings(store.path, store.table)
        return self.with_settings(stores=self.config.stores | {name: settings})

    def without_table(self, name: str) -> "Inputs":
        """Return a copy with the named table removed from the configuration."""
        remaining = {
            table: path for table, path in self.config.tables.items() if table != name
        }
        return self.with_settings(tables=remaining)

    @property
    def rules(self) -> LinkRules:
        """The rules for extracting video ids from links."""
        return self.config.link_rules

    @property
    def run_date(self) -> str:
        """The date records are written under. Defaults to the replay recording date or today."""
        service = self.config.service
        default = service.recorded_at[:10] if service.replay else times.utc_today()
        return self.config.run_date or default

    def has_table(self, name: str) -> bool:
        """Check whether a table is configured and exists."""
        location = self.config.tables.get(name)
        return location is not None and tables.table_exists(self.spark, location)

    def location(self, name: str) -> str:
        """Return a table's path or catalog name, raising if the table is missing."""
        if not self.has_table(name):
            location = self.config.tables.get(name, "no location is configured")
            raise tables.MissingTableError(f"the table {name} is missing ({location})")
        return self.config.tables[name]

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return tables.read_table(self.spark, self.location(name), schemas.TABLES[name])

    def store(self, name: str) -> SnippetStore:
        """Return a configured store for appending records."""
        if name not in self.config.stores:
            raise ConfigError(f"missing settings: stores.{name}")
        settings = self.config.stores[name]
        return SnippetStore(self.spark, settings.path, settings.table)

    def lookup(self) -> Lookup:
        """Build the API lookup stage from the configured service and the ``api_keys`` pool."""
        key_rows = self.table("api_keys").orderBy("key_id").take(MAX_KEYS + 1)
        if len(key_rows) > MAX_KEYS:
            raise ConfigError(f"api_keys has more than {MAX_KEYS} rows")
        settings = self.config.service
        if settings.replay:
            recorded_at = datetime.fromisoformat(settings.recorded_at)
            rejected = frozenset(key.key_id for key in key_rows if key.rejected)
            service = RecordedService(
                self.config.tables["api_responses"], rejected, recorded_at
            )
            clock = VirtualClock(recorded_at.replace(tzinfo=UTC).timestamp())
        else:
            service = HttpService(settings.endpoint)
            clock = SystemClock()
        keys = [ApiKey(key.key_id, key.developer_key) for key in key_rows]
        return Lookup(service, keys, self.config.retry, clock, settings.workers)

    def links(self) -> DataFrame:
        """Read the validated links."""
        return self.table("validated_links")

    def related(self) -> DataFrame:
        """Read the related-video entries. The result is empty if the optional table is missing."""
        return self._or_empty("related_videos")

    def posts(self) -> DataFrame:
        """Union the four post tables."""
        return discovery.union_posts(
            {name: self.table(name) for name in schemas.POST_TABLES}
        )

    def shares(self) -> DataFrame:
        """Return one row per validated link that has a watch id."""
        return discovery.shares(self.links(), self.rules)

    def link_videos(self) -> DataFrame:
        """Return the link mentions with a non-null ``video_id``."""
        return discovery.drop_null_ids(
            discovery.link_mentions(self.links(), self.rules)
        )

    def related_videos(self) -> DataFrame:
        """Return the related-video entries with a non-null ``video_id``."""
        return discovery.drop_null_ids(discovery.related_mentions(self.related()))

    def post_videos(self) -> DataFrame:
        """Return one row per post link and ``video_id`` extracted from it."""
        return discovery.drop_null_ids(
            discovery.post_mentions(self.posts(), self.rules)
        )

    def primary_mentions(self) -> DataFrame:
        """Union `link_videos` and `related_videos`, adding ``source_table`` and ``seen_at``."""
        return discovery.union_all(
            df.withColumns(
                {"source_table": F.lit(table), "seen_at": F.col(timestamp_col)}
            )
            for table, df, timestamp_col in [
                ("validated_links", self.link_videos(), "shared_at"),
                ("related_videos", self.related_videos(), "retrieved_at"),
            ]
        )

    def mentions(self) -> DataFrame:
        """Union `primary_mentions` and `post_videos`, filling missing columns with nulls."""
        post_mentions = self.post_videos().withColumn("seen_at", F.col("posted_at"))
        return discovery.union_all([self.primary_mentions(), post_mentions])

    def stored(self, *names: str) -> DataFrame:
        """Read the named stores (both by default), tagging each row with its ``store``.

        A configured store is read from its files, any other from its ``<name>_snippets`` table.
        A missing store is treated as empty.
        """

        def read_store(name: str) -> DataFrame:
            if name in self.config.stores:
                return self.store(name).records()
            return self._or_empty(f"{name}_snippets")

        names = names or schemas.STORES
        return discovery.union_all(
            read_store(name).withColumn("store", F.lit(name)) for name in names
        )

    def archived(self) -> DataFrame:
        """Return the parseable records from legacy batch files; empty if the table is missing."""
        return parse_records(self._or_empty("archive_lines"))

    def stored_ids(self, *names: str) -> DataFrame:
        """Return the ``id`` column of `stored`, using a configured store's index if possible."""

        def read_ids(name: str) -> DataFrame:
            if name in self.config.stores:
                return self.store(name).ids.read()
            return self._or_empty(f"{name}_snippets").select("id")

        return discovery.union_all(map(read_ids, names or schemas.STORES))

    def current(self, *columns: str) -> DataFrame:
        """Return each video's latest record across both stores, with the given flat columns."""
        return snippets.get_latest_records(self.stored(), *columns)

    def current_hits(self, *columns: str) -> DataFrame:
        """Return the rows of `current`, excluding tombstones."""
        return self.current(*columns).filter(~F.col("is_tombstone"))

    def primary_candidates(self) -> DataFrame:
        """Return distinct ids from links and related lists, including null, with source flags."""
        tagged = worklists.tagged_mentions(self.links(), self.related(), self.rules)
        return worklists.merge_flags(tagged)

    def primary_worklist(self) -> DataFrame:
        """Return the primary candidates missing from the primary store."""
        return worklists.exclude_stored(
            self.primary_candidates(), self.stored_ids(schemas.PRIMARY)
        )

    def prioritized_worklist(self) -> DataFrame:
        """Return the primary worklist ids with a ``priority``, ranking the most mentioned first."""
        return worklists.prioritize(
            self.primary_mentions(), self.stored_ids(schemas.PRIMARY)
        )

    def complementary_candidates(self) -> DataFrame:
        """Return the distinct ids from links in posts, including null."""
        return (
            discovery.post_mentions(self.posts(), self.rules)
            .select("video_id")
            .distinct()
        )

    def complementary_worklist(self) -> DataFrame:
        """Return the complementary candidates missing from both stores."""
        return worklists.exclude_stored(
            self.complementary_candidates(), self.stored_ids()
        )

    def _or_empty(self, name: str) -> DataFrame:
        if self.has_table(name):
            return self.table(name)
        logger.info("Going on without the optional table %s", name)
        return tables.empty_table(self.spark, schemas.TABLES[name])
