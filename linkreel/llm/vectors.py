"""Reduce fixed-size, per-task NumPy vectors without collecting them all on a single node."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "block int, content binary"
_VALUES_PER_BLOCK = 2048


def to_blocks(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's vector into `BLOCK_SCHEMA` rows, omitting all-zero blocks."""
    blocks = {
        offset: vector[offset : offset + _VALUES_PER_BLOCK]
        for offset in range(0, len(vector), _VALUES_PER_BLOCK)
    }
    return _rows({offset: values for offset, values in blocks.items() if values.any()})


def reduce_blocks(
    blocks: DataFrame, size: int, dtype: type, combine: np.ufunc = np.add
) -> np.ndarray:
    """Reduce the vectors from all tasks element-wise with ``combine``.

    Blocks are reduced on the executors, so the driver collects one vector regardless of task count.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, content in zip(batch["block"].to_pylist(), batch["content"]):
                totals[offset] = combine(
                    totals.get(offset, 0), np.frombuffer(content.as_buffer(), dtype)
                )
        yield _rows(totals)

    vector = np.zeros(size, dtype)
    for offset, content in (
        blocks.repartition("block").mapInArrow(reduce_partition, BLOCK_SCHEMA).collect()
    ):
        vector[offset : offset + _VALUES_PER_BLOCK] = np.frombuffer(content, dtype)
    return vector


def _rows(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    contents = pa.array([values.tobytes() for values in blocks.values()], pa.binary())
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int32()), "content": contents}
    )
