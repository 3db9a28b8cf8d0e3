"""Helpers for source tables identified by a Parquet path or a catalog name."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkreel import cluster
from linkreel.sources import files


class MissingTableError(LookupError):
    """Raised when a table required by a job does not exist."""


def is_path(location: str) -> bool:
    """Return whether a location is a path. Locations without a slash are catalog table names."""
    return "/" in location


def table_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a table exists at the location."""
    if is_path(location):
        return files.exists(spark, location)
    return spark.catalog.tableExists(location)


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, filling missing columns with nulls."""
    if is_path(location):
        return spark.read.schema(schema).parquet(location)
    return spark.table(location).to(schema)


def sql_string(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def materialize_bucketed_once(
    spark: SparkSession, folder: str, join_key: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like `files.materialize_once`, but bucket by ``join_key`` so joins do not shuffle these rows.

    Spark keeps bucketing metadata in the catalog, so the result is registered as an external table
    with a name derived from its path.
    """

    def get_table_name(path: str) -> str:
        return f"linkreel_buckets_{hashlib.sha256(path.encode()).hexdigest()[:24]}"

    def write(path: str) -> None:
        rows = compute()
        num_buckets = cluster.get_shuffle_partitions(spark)
        writer = (
            rows.repartition(num_buckets, join_key)
            .write.bucketBy(num_buckets, join_key)
            .sortBy(join_key)
        )
        writer.saveAsTable(get_table_name(path), "parquet", path=path)
        files.create_json(spark, f"{path}/_buckets", num_buckets)

    path = files.write_once(spark, files.qualify_path(spark, folder), write)
    if not spark.catalog.tableExists(get_table_name(path)):
        schema_ddl = spark.read.parquet(path).schema.toDDL()
        num_buckets = files.read_json(spark, f"{path}/_buckets")
        spark.sql(
            f"CREATE TABLE {get_table_name(path)} ({schema_ddl}) USING parquet CLUSTERED BY ({join_key}) "
            f"SORTED BY ({join_key}) INTO {num_buckets} BUCKETS LOCATION {sql_string(path)}"
        )
    return spark.table(get_table_name(path))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)
