"""Cluster utilities: shared storage, partitioning, reliable checkpoints and code distribution."""

import io
import math
import tempfile
import threading
import zipfile
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkreel.functions.columns import row_count
from linkreel.sources import files

# Target number of narrow rows per task for in-memory sorts and aggregations.
ROWS_PER_TASK = 1_000_000

_PACKAGE_DIR = Path(__file__).resolve().parent
_PACKAGE_ARCHIVE = f"{_PACKAGE_DIR.name}.zip"
_SHIP_LOCK = threading.Lock()
_SAVED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="linkreel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, scoped to this application."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/linkreel-{app_id}/{label}-{uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys ahead of a step that is expensive relative to its input size.

    The partition count is explicit because adaptive query execution would otherwise coalesce
    small partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_row_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Like `repartition_by_keys`, but add partitions as ``count`` grows to limit task size."""
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(count / ROWS_PER_TASK)
    )
    return rows.repartition(num_partitions, *keys)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table or checkpoint scan across all cores for expensive per-row work.

    A DataFrame that already has at least one partition per core is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows, and compute the named aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return checkpoint(observed_df), observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the rows, and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, rows=row_count())
    return checkpointed_df, metrics["rows"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `checkpoint_with_count`, but write Parquet so the planner has accurate size statistics.

    Required for iterative self-joins. A checkpoint inherits its plan's size estimate, whose number
    of digits would double on every iteration until planning took longer than execution.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = new_work_dir(spark, "pass")
    rows.observe(observation, row_count().alias("rows")).write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _SAVED_PATHS[materialized_df] = path
    return materialized_df, observation.get["rows"]


def materialize_iteration(
    previous_df: DataFrame, rows: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize and count the rows, then delete the previous iteration's files.

    Files are deleted only if ``previous_df`` came from `materialize_with_count`. A loop therefore
    keeps at most two iterations in storage at a time.
    """
    result = materialize_with_count(rows)
    if path := _SAVED_PATHS.pop(previous_df, None):
        file_system, previous_dir = files.resolve(rows.sparkSession, path)
        file_system.delete(previous_dir, True)
    return result


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not any(path.endswith(f"/{_PACKAGE_ARCHIVE}") for path in sc.listFiles):
            path = f"{new_work_dir(spark, 'code')}/{_PACKAGE_ARCHIVE}"
            files.create(spark, path, _zip_package())
            sc.addPyFile(files.qualify_path(spark, path))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
