"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkreel.llm import frames

TEXT_BYTES = 50_000


@pytest.mark.parametrize("chosen", [None, 1 << 20, 8 << 20])
def test_batch_size_uses_default_unless_set_in_session(spark, chosen):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(frames.BATCH_BYTES_SETTING)
    if chosen:
        spark.conf.set(frames.BATCH_BYTES_SETTING, chosen)
    try:
        frames.prepare_workers(spark)
        texts = spark.range(400, numPartitions=1).select(F.rpad("id", TEXT_BYTES, "x"))
        max_bytes = (
            texts.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
        )
    finally:
        spark.conf.unset(frames.BATCH_BYTES_SETTING)
    assert max_bytes == pytest.approx(chosen or frames.BATCH_BYTES, abs=2 * TEXT_BYTES)
