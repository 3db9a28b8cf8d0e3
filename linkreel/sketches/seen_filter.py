"""A Bloom filter over a store's ids that distinguishes most new candidates from stored ones.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a table with one row
per 256-bit block. All bits for an id fall in one block, so building the filter is an aggregation
and probing it is a join. The filter never has to fit on a single machine.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.inputs import Inputs
from linkreel.operators import discovery, worklists
from linkreel.sources import files
from linkreel.sources.schemas import PRIMARY

# One 40-byte row per 14 ids gives a false positive rate of about 0.1%.
_IDS_PER_BLOCK = 14
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def approx_seen_filter(spark: SparkSession, location: str) -> DataFrame:
    """Check each primary candidate against a Bloom filter of the primary store's ids."""
    inputs = Inputs.open(spark, location)
    path = cluster.new_work_dir(spark, "seen-filter")
    write_filter(inputs.stored(PRIMARY), path)
    candidates = discovery.drop_null_ids(inputs.primary_candidates()).select("video_id")
    return flag_maybe_stored(candidates, path)


def write_filter(stored: DataFrame, path: str) -> None:
    """Build a Bloom filter of the stored ids and write it to a new directory."""
    stored_ids, id_count = cluster.checkpoint_with_count(
        worklists.distinct_stored_ids(stored)
    )
    blocks = max(1, math.ceil(id_count / _IDS_PER_BLOCK))
    word_aggs = [F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
    stored_ids.groupBy(_block_index(blocks).alias("block")).agg(
        *word_aggs
    ).write.parquet(path)
    files.create_json(stored.sparkSession, f"{path}/_layout.json", {"blocks": blocks})


def flag_maybe_stored(videos: DataFrame, path: str) -> DataFrame:
    """Add ``maybe_held``, which is false only if the ``video_id`` is definitely not stored."""
    spark = videos.sparkSession
    blocks = files.read_json(spark, f"{path}/_layout.json")["blocks"]
    bloom_filter = spark.read.parquet(path)
    probed = videos.withColumn("block", _block_index(blocks)).join(
        bloom_filter, "block", "left"
    )
    bits_set = [
        F.col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks().items()
    ]
    return probed.select(*videos.columns, F.least(*bits_set).alias("maybe_held"))


def _block_index(blocks: int) -> Column:
    return F.pmod(F.xxhash64("video_id"), F.lit(blocks))


def _bit_masks() -> dict[str, Column]:
    """Return an id's mask for each word: two bits, each selected by six bits of a second hash."""
    second_hash = F.xxhash64("video_id", F.lit(1))

    def bit_mask(index: int) -> Column:
        position = F.shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
