"""Ordered running aggregates that avoid sending all rows of a key to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkreel import cluster

_RANGE_PARTITION_COLUMN = "range_slice"


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame range-partitioned by key and sort order into partitions of similar size.

    A window partitioned by key sends a hot key to one task. Here a hot key spans several
    partitions: a window runs within each, and is combined with the aggregate of the preceding ones.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedRows":
        """Range-partition the rows. Keys must be non-null and ``order`` unique within each key.

        Partition boundaries are sampled, so the result is checkpointed to keep them stable.
        """
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_PARTITION_COLUMN, F.spark_partition_id()
        )
        return cls(cluster.checkpoint(partitioned), keys, order)

    def with_sum_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the sum of a value over the key's preceding rows, or 0 if there are none."""

        def add(partition_sum: Column, offset: Column) -> Column:
            return F.coalesce(partition_sum, F.lit(0)) + F.coalesce(offset, F.lit(0))

        return self._with_running(name, value, F.sum, add)

    def with_max_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the maximum non-null value over the key's preceding rows, or null if there is none.

        If the value starts with the ordering column, this is the latest value.
        """
        return self._with_running(name, value, F.max, F.greatest)

    def rows(self) -> DataFrame:
        """Return the rows with the added columns, dropping the internal partition column."""
        return self.sliced.drop(_RANGE_PARTITION_COLUMN)

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedRows":
        partition_cols = [_RANGE_PARTITION_COLUMN, *self.keys]
        preceding_rows = _preceding_rows(
            Window.partitionBy(*partition_cols).orderBy(*self.order)
        )
        preceding_partitions = _preceding_rows(
            Window.partitionBy(*self.keys).orderBy(_RANGE_PARTITION_COLUMN)
        )
        # At most one row per partition: only its first key can appear in preceding partitions.
        prefix_aggregates = (
            self.sliced.groupBy(*partition_cols)
            .agg(aggregate(value).alias("slice_total"))
            .select(
                *partition_cols,
                aggregate(F.col("slice_total"))
                .over(preceding_partitions)
                .alias("carried")
            )
            .filter(F.col("carried").isNotNull())
        )
        result = (
            self.sliced.withColumn(name, aggregate(value).over(preceding_rows))
            .join(F.broadcast(prefix_aggregates), partition_cols, "left")
            .withColumn(name, combine(F.col(name), F.col("carried")))
            .drop("carried")
        )
        return replace(self, sliced=result)


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based global row number without a single-task sort. ``order`` must have no ties."""
    numbered = OrderedRows.of(df, [], order).with_sum_before(name, F.lit(1)).rows()
    return numbered.withColumn(name, F.col(name) + 1)
