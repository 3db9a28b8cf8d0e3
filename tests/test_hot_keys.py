"""Test that skew-handling operators match standard Spark results and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkreel.operators import skew
from linkreel.operators.ordered import OrderedRows, with_row_number
from linkreel.operators.skew import block_join, salted_join
from tests.support import make_df, get_executed_plan, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def max_partition_size(df) -> int:
    return max(rows(df.select(F.spark_partition_id())).values())


@pytest.fixture
def facts(spark):
    keys = ["hot"] * 600 + [None] * 300 + [f"cold{i}" for i in range(100)]
    return make_df(spark, enumerate(keys), "number bigint, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    dim_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("cold1", 3), (None, 4)], "name string, n int"
    )
    salted_df = salted_join(facts, dim_df, ["name"], how)
    unsalted_df = facts.join(dim_df, ["name"], how)
    assert salted_df.columns == unsalted_df.columns
    assert rows(salted_df) == rows(unsalted_df)
    assert max_partition_size(salted_df) < max_partition_size(unsalted_df) / 2


def test_block_join_spreads_hot_key_across_partitions(facts):
    right_df = facts.filter("number < 50").toDF("other", "name")
    joined_df = block_join(facts, right_df, ["name"])
    assert rows(joined_df) == rows(facts.join(right_df, "name"))
    assert max_partition_size(joined_df) < 600 * 50 / 2


def test_all_hot_keys_are_salted_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 2)
    input_df = make_df(
        spark, [(n, f"k{n % 20}") for n in range(400)], "number int, name string"
    )
    salted_df = skew.Salting.of(input_df, ["name"], rows_per_salt=3).split(input_df)
    assert min(rows(salted_df.select("name", "salt").distinct(), "name").values()) > 1
    joined_df = block_join(input_df, input_df.toDF("other", "name"), ["name"])
    assert joined_df.count() == 20 * 20 * 20
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_running_aggregates_match_window_partitioned_by_key(spark):
    rng = random.Random(1)
    data = [
        (rng.choice(["hot", "hot", "hot", f"cold{rng.randrange(9)}"]), position, value)
        for position in range(400)
        for value in [rng.choice([None, None, rng.randrange(-50, 50)])]
    ]
    input_df = make_df(spark, data, "name string, place int, value bigint")
    ordered = OrderedRows.of(input_df, ["name"], ["place"])
    aggregated = ordered.with_sum_before("sum", F.col("value")).with_max_before(
        "max", F.col("value")
    )
    preceding_window = (
        Window.partitionBy("name")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = input_df.select(
        "*",
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max("value").over(preceding_window),
    )
    assert rows(aggregated.rows(), *input_df.columns, "sum", "max") == rows(expected_df)
    assert max_partition_size(ordered.rows()) < 100


def test_row_numbers_are_consecutive(facts):
    numbered_df = with_row_number(facts, "position", [F.desc("number")])
    assert all(row.position == 1000 - row.number for row in numbered_df.collect())
