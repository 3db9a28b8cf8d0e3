"""A Parquet table that has one row per key and supports upserts."""

from collections.abc import Callable
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkreel.sources import files
from linkreel.sources.journal import Journal
from linkreel.sources.tables import empty_table


@dataclass(frozen=True)
class _Version:
    number: int
    parts: list[str] = field(default_factory=list)
    batch: str | None = None


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of Parquet folders, with version files that list the active ones.

    ``merge`` reduces rows to one per key and must be commutative and associative. An upsert writes
    only its changes, which are merged at read time. Once there are ``max_parts`` folders, the next
    upsert compacts them into one. The version file is written last, so an interrupted write leaves
    the table unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 32

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).fieldNames()

    def read(self) -> DataFrame:
        """Return a snapshot with one row per key, unaffected by later writes."""
        parts = self._version().parts
        return self.merge(self._rows(parts)) if len(parts) > 1 else self._rows(parts)

    def upsert(self, changes: DataFrame, batch: str | None = None) -> None:
        """Merge rows into the table, unless ``batch`` is a replay of the latest upsert."""
        version = self._version()
        if batch is not None and batch == version.batch:
            return
        changes = changes.select(*self.columns)
        if len(version.parts) < self.max_parts:
            self._commit(version, version.parts, self.merge(changes), batch)
        else:
            all_rows = changes.unionByName(self._rows(version.parts))
            self._commit(version, [], self.merge(all_rows), batch)

    def replace_rows(self, rows: DataFrame, key: str) -> None:
        """Insert or overwrite rows by key, bypassing ``merge`` and keeping all other rows.

        The keys in ``rows`` must be unique.
        """
        version = self._version()
        unchanged = self.read().join(rows.select(key), key, "left_anti")
        self._commit(
            version,
            [],
            unchanged.unionByName(rows.select(*self.columns)),
            version.batch,
        )

    def unused_folders(self) -> list[str]:
        """List the folders left by old versions and interrupted writes, which can be cleaned up."""
        active_parts = self._version().parts
        all_parts = files.glob(self.spark, self.path, "parts/*")
        return [f"{self.path}/{part}" for part in all_parts if part not in active_parts]

    def _rows(self, parts: list[str]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{p}" for p in parts)
        )

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/versions")

    def _version(self) -> _Version:
        number, entry = self._journal().latest()
        return _Version(number, **entry)

    def _commit(
        self,
        base: _Version,
        retained_parts: list[str],
        rows: DataFrame,
        batch: str | None,
    ) -> None:
        part = f"parts/{uuid4().hex}"
        rows.write.parquet(f"{self.path}/{part}")
        self._journal().write(
            base.number + 1, {"parts": [*retained_parts, part], "batch": batch}
        )
