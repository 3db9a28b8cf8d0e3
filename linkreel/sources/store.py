"""An append-only store of video records in bzip2 JSON Lines files, partitioned by date."""

import hashlib
import re
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from linkreel import cluster
from linkreel.sources import files, schemas
from linkreel.sources.id_index import IdIndex
from linkreel.sources.lines import (
    JSON_READ_OPTIONS,
    parse_records,
    parse_records_sql,
    serialize_record,
)
from linkreel.sources.tables import empty_table, sql_string

FILE_SUFFIX = ".json.bz2"

# Glob patterns for staged files in a date partition, without and with a file_name subpartition.
_UNNAMED_PARTS = "*/part-*"
_NAMED_PARTS = "*/*/part-*"
# Files are hash-partitioned across tasks; extra tasks make collisions rare.
_TASKS_PER_FILE = 3


def batch_name(*key_parts: object) -> str:
    """Return a 24-digit hex name, deterministic for ``key_parts`` or random if none are given."""
    seed = repr(key_parts) if key_parts else uuid4().hex
    return hashlib.sha256(seed.encode()).hexdigest()[:24]


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a store's ``creation_date``, ``file_name`` and ``line`` in batch or streaming mode."""
    text = reader.format("text").schema("value string, creation_date string").load(path)
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text.select(
        "creation_date", file_name.alias("file_name"), F.col("value").alias("line")
    )


@dataclass(frozen=True)
class SnippetStore:
    """The files ``<path>/creation_date=<date>/<name>.json.bz2`` and the catalog table over them.

    The files alone say what the store holds; the table is there for SQL users. Every append is a
    named batch that shows only once it is completely written, and repeating a name adds nothing.
    Earlier files are never changed or removed.
    """

    spark: SparkSession
    path: str
    table: str

    @classmethod
    def in_work_folder(cls, spark: SparkSession, label: str) -> "SnippetStore":
        """Create an empty store in the shared folder, for runs that must not modify a live one."""
        return cls(
            spark,
            cluster.new_work_dir(spark, label),
            f"{label}_snippets_{batch_name()}",
        )

    def has_files(self) -> bool:
        """Return whether any date partition contains a data file."""
        partitions = files.glob(self.spark, self.path, "creation_date=*")
        return any(
            files.glob(self.spark, f"{self.path}/{partition}", "[^_.]*")
            for partition in partitions
        )

    def lines(self) -> DataFrame:
        """Return all raw lines, including malformed ones. Empty if the store does not exist yet."""
        if self.has_files():
            return read_lines(self.spark.read, self.path)
        return empty_table(
            self.spark, "creation_date string, file_name string, line string"
        )

    def records(self) -> DataFrame:
        """Return one parsed record per valid line."""
        return parse_records(self.lines())

    @property
    def ids(self) -> IdIndex:
        """The index of record ids, which is much cheaper to read than `records`."""
        return IdIndex(self.spark, self.path)

    def append_records(self, records: DataFrame, batch: str | None = None) -> str:
        """Append the records with a non-null id to their ``creation_date`` partitions."""
        valid_records = records.filter(F.col("id").isNotNull())
        return self.append_lines(
            valid_records.withColumn("line", serialize_record()), batch
        )

    def append_lines(self, lines: DataFrame, batch: str | None = None) -> str:
        """Append each ``line`` to its ``creation_date`` partition and return the batch name.

        Rebalancing splits a large partition across files and keeps a small one in a single file.
        """
        batch = batch or batch_name()
        rows = lines.select("creation_date", "line").hint("rebalance", "creation_date")

        def write(path: str) -> None:
            rows.write.partitionBy("creation_date").text(path, compression="bzip2")

        destination = partial(_destination_path, batch)
        files.append_once(
            self.spark, self.path, batch, write, _UNNAMED_PARTS, destination
        )
        return batch

    def append_files(
        self, lines: DataFrame, batch: str, *sort_columns: str, file_count: int = 0
    ) -> None:
        """Write each ``line`` to the new file given by its ``creation_date`` and ``file_name``.

        Each file is written by a single task, so the caller controls file sizes. The task count
        scales with ``file_count``. Within a file, lines are sorted by ``sort_columns``.
        """
        partition_columns = ["creation_date", "file_name"]
        num_tasks = _TASKS_PER_FILE * file_count or cluster.get_shuffle_partitions(
            self.spark
        )
        rows = (
            lines.repartition(num_tasks, *partition_columns)
            .sortWithinPartitions(*partition_columns, *sort_columns)
            .select(*partition_columns, "line")
        )

        def write(path: str) -> None:
            writer = rows.write.option("maxRecordsPerFile", 0).partitionBy(
                *partition_columns
            )
            writer.text(path, compression="bzip2")

        destination = partial(_destination_path, batch)
        files.append_once(
            self.spark, self.path, batch, write, _NAMED_PARTS, destination
        )

    def finish_appends(self) -> None:
        """Complete interrupted appends by moving the remaining files of fully staged batches."""
        for pattern in (_UNNAMED_PARTS, _NAMED_PARTS):
            for batch in files.staged_batches(self.spark, self.path, pattern):
                files.deliver(
                    self.spark,
                    self.path,
                    batch,
                    pattern,
                    partial(_destination_path, batch),
                )

    @property
    def view(self) -> str:
        """The name of the view that exposes the same rows as `records`, plus ``file_name``."""
        return self._named("records")

    def register(self, replace: bool = False) -> None:
        """Create the store's catalog objects if missing, or recreate them if ``replace`` is set.

        ``table`` is a plain JSON table that other engines can read, but it parses malformed lines
        permissively. ``<table>_lines`` holds the raw lines, which the `view` parses strictly. Newly
        created tables return no rows until `recover_partitions` has run.
        """
        catalog = self.spark.catalog
        lines_table = self._named("lines")
        options = ", ".join(
            f"{name} '{value}'" for name, value in JSON_READ_OPTIONS.items()
        )
        table_definitions = {
            self.table: f"({schemas.STORE.toDDL()}) USING json OPTIONS ({options})",
            lines_table: "(line string, creation_date string) USING text",
        }
        location = sql_string(files.qualify_path(self.spark, self.path))
        for table, definition in table_definitions.items():
            if replace and catalog.tableExists(table):
                if catalog.getTable(table).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{table} is not external; dropping it could delete data"
                    )
                self.spark.sql(f"DROP TABLE {_identifier(table)}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {_identifier(table)} {definition} "
                f"PARTITIONED BY (creation_date) LOCATION {location}"
            )
        lines_sql = f"SELECT *, _metadata.file_name FROM {_identifier(lines_table)}"
        create_clause = (
            "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
        )
        records_sql = parse_records_sql(lines_sql, "file_name")
        self.spark.sql(f"{create_clause} {_identifier(self.view)} AS {records_sql}")

    def recover_partitions(self) -> None:
        """Register every date folder as a partition of the tables."""
        if files.exists(self.spark, self.path):
            for table in (self.table, self._named("lines")):
                self.spark.catalog.recoverPartitions(table)

    def publish(self, replace: bool = False) -> None:
        """Register the store and all its partitions so it can be queried through the catalog.

        Existing definitions are kept unless ``replace`` is set, so the table stays available.
        """
        self.register(replace)
        self.recover_partitions()

    def published(self, batch: str | None = None) -> DataFrame:
        """Read records from the published view, optionally filtered to one batch's files."""
        rows = self.spark.table(self.view)
        if batch is not None:
            rows = rows.filter(F.col("file_name").startswith(batch))
        return rows.drop("file_name")

    def _named(self, suffix: str) -> str:
        return re.sub(r"`?\Z", rf"_{suffix}\g<0>", self.table, count=1)


def _identifier(name: str) -> str:
    return f"IDENTIFIER({sql_string(name)})"


def _destination_path(batch: str, staged_name: str) -> str:
    """Return a staged file's final path, using its ``file_name`` partition or a generated name."""
    date_folder, *name_folder, part = staged_name.split("/")
    if name_folder:
        return f"{date_folder}/{unquote(name_folder[0].removeprefix('file_name='))}"
    return f"{date_folder}/{batch}{batch_name(part)}{FILE_SUFFIX}"
