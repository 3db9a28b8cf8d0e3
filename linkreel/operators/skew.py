"""Salted joins for data with skewed join keys.

Adaptive query execution (AQE) cannot split a hot key when the other side is an aggregate on that
key, or when the skew is in the join output rather than the input. Salting handles both cases.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import row_count

# Target rows per salt bucket for lookup joins and many-to-many joins, respectively.
ROWS_PER_SALT = 200_000
ROWS_PER_BLOCK = 500

# Every hot key is salted. Above this limit, the hot key table uses a sort-merge join instead of a
# broadcast join. That join is a plain lookup, so AQE can handle its skew.
MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class Salting:
    """Salting plan for a table's hot keys. A no-op when there are no hot keys."""

    keys: list[str]
    hot_keys: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: list[str],
        rows_per_salt: int | None = None,
        at_most: int | None = None,
    ) -> "Salting":
        """Build a salting plan for keys with more than ``rows_per_salt`` rows.

        Skips the scan if ``at_most``, an upper bound on the row count, rules out any hot keys.
        """
        rows_per_salt = rows_per_salt or ROWS_PER_SALT
        if at_most is not None and at_most <= rows_per_salt:
            return cls(keys, None)
        max_salts = F.lit(4 * cluster.get_shuffle_partitions(rows.sparkSession))
        num_salts = F.least(F.ceil(F.col("rows") / rows_per_salt), max_salts)
        hot_keys, hot_key_count = cluster.checkpoint_with_count(
            rows.groupBy(*keys)
            .agg(row_count().alias("rows"))
            .filter(F.col("rows") > rows_per_salt)
            .select(F.struct(*keys).alias("hot_key"), num_salts.alias("salts"))
        )
        if not hot_key_count:
            return cls(keys, None)
        return cls(
            keys,
            hot_keys.hint(
                "broadcast" if hot_key_count <= MAX_BROADCAST_KEYS else "merge"
            ),
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if there are hot keys."""
        return self.keys if self.hot_keys is None else [*self.keys, "salt"]

    def split(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing all columns."""
        return self._with_salt(rows, F.pmod(F.xxhash64(*rows.columns), _salt_count()))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with_salt(rows, F.explode(F.sequence(F.lit(0), _salt_count() - 1)))

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self.hot_keys is None:
            return rows
        is_hot_key = F.struct(*self.keys) == F.col("hot_key")
        joined = rows.join(self.hot_keys, is_hot_key, "left")
        return joined.select(*rows.columns, salt.alias("salt"))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    fact_count: int | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)``, salting the hot keys in ``facts``.

    ``facts`` is checkpointed because it is read twice. If it is already checkpointed, pass its
    row count, or an upper bound, as ``fact_count``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    if fact_count is None:
        facts, fact_count = cluster.checkpoint_with_count(facts)
    salting = Salting.of(facts, keys, at_most=fact_count)
    return (
        salting.split(facts)
        .join(salting.copy(lookup), salting.join_keys, how)
        .drop("salt")
    )


def block_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Perform a many-to-many inner join whose output is much larger than its input.

    Left rows with a hot key are salted into blocks and repartitioned across all cores, regardless
    of input size. Each block is joined to all right rows for its key. The left side is read twice.
    """
    salting = Salting.of(left, keys, ROWS_PER_BLOCK)
    salted_left = salting.split(left)
    if salting.hot_keys is not None:
        salted_left = cluster.repartition_by_keys(salted_left, *salting.join_keys)
    return salted_left.join(salting.copy(right), salting.join_keys).drop("salt")


def _salt_count() -> Column:
    return F.coalesce("salts", F.lit(1))
