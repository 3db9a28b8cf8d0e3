"""An append-only journal that keeps small amounts of crash-safe state in immutable files."""

from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from linkreel.sources import files


@dataclass(frozen=True)
class Journal:
    """A log of JSON files numbered consecutively from 1. The latest holds the current state."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and entry, or ``(0, {})`` if the journal is empty.

        Uses binary search because a stream writes too many entries to list on every call.
        """
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_missing
        )
        return version, (
            files.read_json(self.spark, self._path(version)) if version else {}
        )

    def write(self, version: int, entry: dict[str, Any]) -> None:
        """Append an entry, failing if another writer has already written this version."""
        files.create_json(self.spark, self._path(version), entry)

    def _is_missing(self, version: int) -> bool:
        return not files.exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"
