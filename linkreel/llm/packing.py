"""Pack documents into training sequences without unnecessary truncation (Ding et al., 2024).

Pieces are hash-partitioned into *pools* of bounded size, each a representative sample of piece
lengths, and every pool is packed by `bin_completion`. This requires one shuffle. Packing pools
independently adds less than one sequence per pool, out of thousands, provided that a pool can be
packed without wasted space.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linkreel.llm import arrays, bin_completion, tokenizing
from linkreel.llm.frames import prepare_workers, unique_column_name

_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, doc_ids array<long>, starts array<long>, "
    "lengths array<long>, ids binary"
)
_SEQUENCES_PER_BATCH = 64


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens, with ``end_id`` after each document.

    A pool holds up to roughly ``pool_pieces`` pieces. The search tries up to ``steps_per_piece``
    bin completions per piece, then returns the best packing found, which always covers all pieces.
    """

    capacity: int = 4096
    end_id: int = 1
    pool_pieces: int = 8192
    steps_per_piece: int = 2


def pack_sequences(
    documents: DataFrame, tokenizer: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into training sequences that contain every input token exactly once.

    Each row has ``sequence_id``, ``n_tokens`` and ``ids`` (token ids as little-endian uint32).
    ``doc_ids``, ``starts`` and ``lengths`` describe its pieces in order, for attention masks.
    Edge cases are handled as in `tokenizing.tokenize_into_pieces`. Empty input returns no rows.
    """
    pieces = tokenizing.tokenize_into_pieces(
        documents, tokenizer, config.capacity, config.end_id
    )
    max_pieces = tokenizing.estimate_max_pieces(documents, config.capacity)

    # Tokenization has finished by this stage. A pool's token ids are copied out in small batches.
    def pack_pool(
        pool_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tokenizing.clear_encoder_cache()
        pool = pa.concat_batches(list(batches))
        order, offsets = _bin_pack_pool(pool, config)
        for start in range(0, len(offsets) - 1, _SEQUENCES_PER_BATCH):
            bounds = offsets[start : start + _SEQUENCES_PER_BATCH + 1]
            sequence_ids = _make_sequence_ids(
                pool_key, start + np.arange(len(bounds) - 1)
            )
            yield _build_sequence_batch(
                sequence_ids,
                pool.take(order[bounds[0] : bounds[-1]]),
                bounds - bounds[0],
            )
        del pool
        arrays.release_unused_memory()

    return _group_into_pools(pieces, max_pieces, config).applyInArrow(
        pack_pool, _SEQUENCES_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, max_pieces: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous, zero-based ``offset`` in that sequence.

    ``max_pieces`` is an upper bound on the row count. The input requires ``doc_id``, ``repeat``,
    ``piece`` and ``length`` from `tokenizing.tokenize_into_pieces`; all columns are passed through.
    Pieces of equal length are assigned in id order, nulls last. Duplicate rows are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    input_columns = pieces.columns
    output_template = pieces.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(None).cast("long"))
    )

    def assign_positions(pool_key: tuple, pool: pa.Table) -> pa.Table:
        order, offsets = _bin_pack_pool(pool, config)
        pool = pool.select(input_columns).take(order)
        sequence_indices = arrays.offsets_to_parent_indices(offsets)
        token_offsets = arrays.lengths_to_offsets(pool["length"].to_numpy())
        pool = pool.append_column(
            "sequence_id", [_make_sequence_ids(pool_key, sequence_indices)]
        )
        return pool.append_column(
            "offset", [token_offsets[:-1] - token_offsets[offsets[sequence_indices]]]
        )

    return _group_into_pools(pieces, max_pieces, config).applyInArrow(
        assign_positions, output_template.schema
    )


def _group_into_pools(
    pieces: DataFrame, max_pieces: int, config: PackingConfig
) -> GroupedData:
    prepare_workers(pieces.sparkSession)
    num_pools = max(math.ceil(max_pieces / config.pool_pieces), 1)
    pool_col = unique_column_name(pieces, "pool")
    piece_hash = F.xxhash64("doc_id", "repeat", "piece", "length")
    return pieces.withColumn(pool_col, F.pmod(piece_hash, F.lit(num_pools))).groupBy(
        pool_col
    )


def _bin_pack_pool(
    pool: pa.Table | pa.RecordBatch, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack a pool and return its row indices in sequence order, plus the sequence offsets."""
    lengths = pool["length"].to_pylist()
    max_steps = config.steps_per_piece * max(len(lengths), config.pool_pieces)
    bins = bin_completion.pack_bins(lengths, config.capacity, max_steps)
    sort_keys = [
        (name, "ascending") for name in ("length", "doc_id", "repeat", "piece")
    ]
    order = np.empty(len(lengths), np.int64)
    positions = np.argsort(list(chain.from_iterable(bins)), kind="stable")
    order[positions] = pc.sort_indices(pool, sort_keys).to_numpy()
    return order, arrays.lengths_to_offsets([len(items) for items in bins])


def _build_sequence_batch(
    sequence_ids: np.ndarray, pieces: pa.RecordBatch, offsets: np.ndarray
):
    starts, lengths, doc_ids, token_ids = (
        arrays.to_list_array(offsets, pieces[name])
        for name in ("start", "length", "doc_id", "ids")
    )
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "n_tokens": np.add.reduceat(lengths.values.to_numpy(), offsets[:-1]),
            "doc_ids": doc_ids,
            "starts": starts,
            "lengths": lengths,
            "ids": pc.binary_join(token_ids, pa.scalar(b"", token_ids.type.value_type)),
        }
    )


def _make_sequence_ids(pool_key: tuple, sequence_indices: np.ndarray) -> np.ndarray:
    return (pool_key[0].as_py() << 32) + sequence_indices
