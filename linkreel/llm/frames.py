"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster

# Row limit for broadcasting a lookup table. Its rows are a few dozen bytes each.
MAX_BROADCAST_ROWS = 500_000
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is configured.

    With Spark's default, a batch of documents is a whole scan partition, and both the executor and
    its Python worker hold off-heap copies of it. The batch size does not affect results. It is left
    set on the session because Spark reads it only when a plan executes.
    """
    cluster.ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a null-filled ``text``, to avoid column name collisions."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of its ``doc_id`` as a string.

    Rows with a null id are in every fold.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def saved(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to shared storage so that it survives executor loss."""
    return cluster.materialize_with_count(rows)[0]


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare a narrow DataFrame as the right side of a join whose left side may be skewed.

    The table is materialized and counted. A small table is broadcast to avoid shuffling the left
    side. A large one is returned without a hint, so that adaptive query execution can split the
    skewed partitions.
    """
    table, num_rows = cluster.materialize_with_count(rows)
    return F.broadcast(table) if num_rows <= MAX_BROADCAST_ROWS else table


def matching(
    rows: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``rows`` against a single-column table of keys, or anti-join with ``left_anti``."""
    key_name = unique_column_name(rows, "listed_key")
    return rows.join(
        prepare_lookup_table(keys.toDF(key_name)), key == F.col(key_name), how
    )
