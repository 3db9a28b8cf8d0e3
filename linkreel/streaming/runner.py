"""Streaming file sources and a runner for queries that resume from a checkpoint.

These streams have no watermark because late rows must never be dropped. State therefore grows
with the number of distinct keys and is stored off-heap in RocksDB.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from linkreel.sources import files, schemas
from linkreel.sources.store import batch_name, read_lines

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the named table's schema."""
    return (
        _stream_reader(spark, files_per_batch)
        .schema(schemas.TABLES[table])
        .parquet(folder)
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the batch files in a store's date partitions."""
    return read_lines(_stream_reader(spark, files_per_batch), folder)


@dataclass(frozen=True)
class StreamRunner:
    """Runner for a single streaming query, checkpointed under ``state_folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes the available data and terminates, which suits scheduled jobs. ``state_partitions``
    defaults to the session's shuffle partition count and cannot change after the first run.
    """

    state_folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def append_to_table(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet table with exactly-once semantics."""
        return self._start(df, df.writeStream.format("parquet").option("path", path))

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a unique name that is stable on replay."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = files.read_text(
                batch_df.sparkSession, f"{self._checkpoint}/metadata"
            )
            handler(batch_df, batch_name(stream_id, batch_id))

        return self._start(df, df.writeStream.foreachBatch(process_batch))

    @property
    def _checkpoint(self) -> str:
        return f"{self.state_folder}/checkpoint"

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        spark = df.sparkSession
        settings = {
            name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _override_conf(spark, settings):
            return (
                writer.option("checkpointLocation", self._checkpoint)
                .trigger(**trigger)
                .start()
            )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
