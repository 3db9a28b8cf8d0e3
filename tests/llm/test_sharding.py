"""Test rendezvous hashing: weighted distribution, minimal reassignment and contiguous slots."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkreel.llm import queries, sharding
from linkreel.llm.frames import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents
from tests.support import get_executed_plan, rows

NUM_KEYS = 20_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def assert_contiguous_slots(assignments) -> None:
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(records):
    assignments = sharding.assign_shards(records, {3: 1, 7: 2.0, 40: 5}).collect()
    shares = {
        shard: count / NUM_KEYS
        for shard, count in Counter(r.shard for r in assignments).items()
    }
    assert shares == pytest.approx({3: 1 / 8, 7: 2 / 8, 40: 5 / 8}, abs=0.015)
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (sharding.equal_shard_weights(9), "to_shard", 8, 1 / 9),
        ({n: 1 for n in range(8) if n != 2}, "from_shard", 2, 1 / 8),
        (sharding.equal_shard_weights(8) | {5: 3}, "to_shard", 5, 3 / 10 - 1 / 8),
    ],
)
def test_resharding_moves_keys_only_to_or_from_changed_shard(
    records, after, side, shard, share
):
    moves = rows(
        sharding.find_shard_moves(records, sharding.equal_shard_weights(8), after), side
    )
    assert moves.keys() == {(shard,)}
    assert moves.total() / NUM_KEYS == pytest.approx(share, abs=0.015)


def test_slots_are_independent_of_partitioning_and_key_type(spark, records):
    expected = rows(sharding.assign_shards(records, sharding.equal_shard_weights(3)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        string_keys_df = records.select(F.col("doc_id").cast("string")).repartition(5)
        sharded_df = sharding.assign_shards(
            string_keys_df, sharding.equal_shard_weights(3)
        )
        assert (
            rows(sharded_df.withColumn("doc_id", F.col("doc_id").cast("long")))
            == expected
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    documents = [*EDGE_CASE_ROWS, (None, None), (1, "long " * 200_000)]
    documents_df = make_documents(spark, documents).withColumn(
        "a.`map", F.create_map("slice", "first")
    )
    sharding.write_shards(
        documents_df, sharding.equal_shard_weights(3), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == Counter(documents)
    assert rows(written_df, "place", "first", "slice").keys() == {
        ("place", "first", "slice")
    }
    assert len(rows(written_df, "doc_id", "shard")) == len(dict(documents))
    assert_contiguous_slots(written_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(
            make_documents(spark, []), sharding.equal_shard_weights(2)
        ).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_weights_must_be_positive(records, weights):
    with pytest.raises(ValueError, match="positive"):
        sharding.assign_shards(records, weights)


def test_shards_every_sample_document(spark, sample):
    result_df = queries.document_shards(spark, sample)
    texts = {
        r.doc_id: r.text.encode()
        for r in read_table(spark, sample, "documents").collect()
    }
    assignments = result_df.collect()
    assert sorted(r[:3] for r in assignments) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {r.shard for r in assignments} == set(range(16))
    assert {r.grown_shard for r in assignments if r.grown_shard != r.shard} == {16}
    assert_contiguous_slots(assignments)
    assert "SinglePartition" not in get_executed_plan(result_df)


def test_hot_keys_are_split_across_tasks_and_preserve_slot_order(spark, as_if_large):
    remainder = F.col("id") % 3
    source = F.when(remainder == 0, "hot").when(
        remainder == 1, F.col("id").cast("string")
    )
    skewed_df = spark.range(6000).withColumn("source", source)
    assignments = (
        sharding.assign_shards(skewed_df, sharding.equal_shard_weights(2), key="source")
        .withColumn("task", F.spark_partition_id())
        .withColumn("key_hash", F.xxhash64("source"))
        .withColumn("content_hash", F.xxhash64(F.col("id").cast("string"), "source"))
        .collect()
    )
    assert sorted(row.id for row in assignments) == list(range(6000))
    assignments.sort(key=lambda row: (row.key_hash, row.content_hash))
    for shard in range(2):
        slots = [row.slot for row in assignments if row.shard == shard]
        assert slots == list(range(len(slots)))
    for hot_key in ("hot", None):
        assert len({row.shard for row in assignments if row.source == hot_key}) == 1
        assert len({row.task for row in assignments if row.source == hot_key}) > 4
