"""A Parquet index of a store's ids, which avoids decompressing its data files repeatedly.

The data files remain the source of truth. Each index part records the paths, sizes and modification
times of its source files and is valid only while they all exist unchanged. Files not covered by a
valid part are read directly, so a missing or stale index slows reads but never loses ids.
"""

from collections import ChainMap
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel.sources import files
from linkreel.sources.journal import Journal
from linkreel.sources.lines import filter_valid_lines
from linkreel.sources.tables import empty_table

_ID_SCHEMA = "id string"
# Maps a data file's path, relative to the store, to its size and modification time.
_FileSignatures = dict[str, str]


@dataclass(frozen=True)
class IdIndex:
    """The index in a store's ``_ids`` folder, compacted into one part at ``max_parts``."""

    spark: SparkSession
    store_path: str
    max_parts: int = 32

    def read(self) -> DataFrame:
        """Return the ``id`` of every valid line, possibly with duplicates. Writes nothing."""
        return self._ids(*self._state()[1:])

    def update(self) -> None:
        """Add any unindexed files to the index."""
        version, parts, unindexed = self._state()
        if not unindexed:
            return
        retained, to_compact = (
            (parts, {}) if len(parts) < self.max_parts else ({}, parts)
        )
        part_name = uuid4().hex
        self._ids(to_compact, unindexed).write.parquet(self._folder(part_name))
        signatures = dict(ChainMap(unindexed, *to_compact.values()))
        self._journal().write(version + 1, retained | {part_name: signatures})

    def _state(self) -> tuple[int, dict[str, _FileSignatures], _FileSignatures]:
        """Return the index version, its valid parts and the unindexed files."""
        version, parts = self._journal().latest()
        current = self._stamps()
        valid_parts = {
            name: signatures
            for name, signatures in parts.items()
            if signatures.items() <= current.items()
            and files.exists(self.spark, self._folder(name))
        }
        indexed = set().union(*valid_parts.values())
        return (
            version,
            valid_parts,
            {file: current[file] for file in current.keys() - indexed},
        )

    def _stamps(self) -> _FileSignatures:
        """Collect one signature per data file, no more than Spark lists when planning a scan."""
        if not files.exists(self.spark, self.store_path):
            return {}
        listing = self.spark.read.format("binaryFile").load(
            files.escape_glob(self.store_path)
        )
        signature = F.concat_ws("@", "length", F.unix_millis("modificationTime"))
        return dict(
            listing.select(F.substring_index("path", "/", -2), signature).collect()
        )

    def _ids(
        self, parts: dict[str, _FileSignatures], unindexed: _FileSignatures
    ) -> DataFrame:
        ids = empty_table(self.spark, _ID_SCHEMA)
        if parts:
            ids = ids.union(
                self.spark.read.schema(_ID_SCHEMA).parquet(*map(self._folder, parts))
            )
        if unindexed:
            paths = [
                files.escape_glob(f"{self.store_path}/{file}")
                for file in sorted(unindexed)
            ]
            ids = ids.union(
                filter_valid_lines(self.spark.read.text(paths).toDF("line")).select(
                    "id"
                )
            )
        return ids

    def _folder(self, part: str) -> str:
        return f"{self.store_path}/_ids/{part}"

    def _journal(self) -> Journal:
        return Journal(self.spark, self._folder("versions"))
