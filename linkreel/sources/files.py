"""File utilities and idempotent writes for any Hadoop-compatible file system.

These helpers handle only paths and small metadata files; rows are always written by Spark tasks.
"""

import json
import posixpath
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_PARALLEL_MOVES = 16


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, as required by the catalog."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a pattern, relative to that folder."""
    file_system, hadoop_path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/_{name}.{uuid4().hex}.draft"
    file_system, hadoop_path = resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file."""
    create(spark, path, json.dumps(value).encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system, failing if the target already exists."""
    file_system, target_path = resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether `write_once` has committed a write in this folder."""
    return exists(spark, f"{folder}/_DONE")


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Call ``write(path)`` unless a write is already committed, and return the committed path.

    Each attempt writes to a new subfolder and a commit marker records the one that succeeded, so
    partial output from an interrupted attempt is never read or overwritten.
    """
    marker_path = f"{folder}/_DONE"
    if not is_committed(spark, folder):
        attempt_id = uuid4().hex
        write(f"{folder}/{attempt_id}")
        create(spark, marker_path, attempt_id.encode())
    return f"{folder}/{read_text(spark, marker_path)}"


def materialize_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write ``compute()`` to Parquet once and read it back, reusing the result across restarts."""
    return spark.read.parquet(
        write_once(spark, folder, lambda path: compute().write.parquet(path))
    )


def append_once(
    spark: SparkSession,
    folder: str,
    batch: str,
    write: Callable[[str], None],
    pattern: str,
    destination: Callable[[str], str] = lambda staged_name: staged_name,
) -> None:
    """Idempotently append a named batch of files to a folder.

    ``write(path)`` stages the batch in a hidden subfolder. Files matching ``pattern`` are moved to
    their ``destination`` only after staging is committed. A retry moves any remaining files.
    """
    staging_dir = f"{folder}/_batches/{batch}"
    staged_by_this_call = not is_committed(spark, staging_dir)
    staged_path = write_once(spark, staging_dir, write)
    deliver(spark, folder, batch, pattern, destination)
    if staged_by_this_call:
        file_system, attempt_path = resolve(spark, staged_path)
        file_system.delete(attempt_path, True)


def staged_batches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the fully staged `append_once` batches that may still have files to move."""
    names = {
        path.split("/")[0]
        for path in glob(spark, f"{folder}/_batches", f"*/*/{pattern}")
    }
    return [
        name
        for name in sorted(names)
        if is_committed(spark, f"{folder}/_batches/{name}")
    ]


def deliver(
    spark: SparkSession,
    folder: str,
    batch: str,
    pattern: str,
    destination: Callable[[str], str],
) -> None:
    """Move the remaining files of a fully staged batch to their destination."""
    staging_dir = f"{folder}/_batches/{batch}"
    staged_path = f"{staging_dir}/{read_text(spark, f'{staging_dir}/_DONE')}"

    def move_file(name: str) -> None:
        move(spark, f"{staged_path}/{name}", f"{folder}/{destination(name)}")

    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(move_file, glob(spark, staged_path, pattern)))
