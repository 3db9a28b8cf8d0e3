"""A quarantine table for malformed lines, so they are never silently dropped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkreel.sources import files
from linkreel.sources.store import batch_name
from linkreel.sources.tables import empty_table

_QUARANTINE_SCHEMA = (
    "file_name string, line_no int, creation_date string, reason string, line string"
)


@dataclass(frozen=True)
class Quarantine:
    """A Parquet table of malformed lines with their location and reason, partitioned by date."""

    spark: SparkSession
    path: str

    def append(self, malformed_lines: DataFrame, batch: str | None = None) -> None:
        """Append a batch of lines. Appends are idempotent per batch name.

        ``line_no`` is null for lines read from split files, where it is unavailable.
        """
        rows = malformed_lines.to(StructType.fromDDL(_QUARANTINE_SCHEMA)).hint(
            "rebalance", "creation_date"
        )
        write = rows.write.partitionBy("creation_date").parquet
        files.append_once(
            self.spark, self.path, batch or batch_name(), write, "*/part-*"
        )

    def read(self) -> DataFrame:
        """Return all quarantined lines."""
        schema = StructType.fromDDL(_QUARANTINE_SCHEMA)
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*schema.fieldNames())
        )
