"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkreel.llm import arrays
from linkreel.llm.frames import select_id_and_text, prepare_workers, text_or_empty

_PIECES_SCHEMA = (
    "doc_id long, repeat long, piece int, start long, length long, ids binary"
)
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CHUNK_BYTES = 2 << 20
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
# Delimiter for batched words: encodes to a single token and is rare in real text.
_MARKER = "^"
_WHITESPACE_SAMPLE = " One  text,\nwith\t12 kinds\r\nof\vspace\f. "


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    ``tokenizer`` is the path to a ``tokenizers`` file, needed only on the driver. Each output row
    has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (packed little-endian uint32). Only a document's last piece may be under capacity.

    Null or empty text yields one piece containing only ``end_id``. Rows with a null or duplicate id
    are tokenized independently; ``repeat`` is a salt that is 0 unless an earlier row in the same
    chunk has the same id. Other columns are ignored, and empty input yields an empty result.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer).read_text(encoding="utf-8")
    )
    return select_id_and_text(documents).mapInArrow(
        partial(_tokenize_batches, definition, capacity, end_id), _PIECES_SCHEMA
    )


def estimate_max_pieces(documents: DataFrame, capacity: int) -> int:
    """Return an upper bound on the piece count without tokenizing (a token is at least 1 byte)."""
    max_pieces = F.floor(F.octet_length(text_or_empty()) / capacity) + 1
    return documents.agg(F.sum(max_pieces)).first()[0] or 0


def clear_encoder_cache() -> None:
    """Release the tokenizer and word cache that this worker reuses across tasks."""
    _get_encoder.cache_clear()
    arrays.release_unused_memory()


class Encoder:
    """Tokenizer wrapper that caches token ids per word when whitespace does not affect them."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = _WordCache()
        per_word_ids = list(chain.from_iterable(self._ids(_WHITESPACE_SAMPLE.split())))
        self.by_word = [per_word_ids] == self._ids([_WHITESPACE_SAMPLE])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        if not self.by_word:
            slices = arrays.iter_text_slices(texts, 1 << 16)
            encoded_slices = [self._each(texts[rows].to_pylist()) for rows in slices]
            return arrays.from_list_array(pa.concat_arrays(encoded_slices))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        word_ids = self.cache.ids(dict_encoded.dictionary, self._together)
        offsets, ids = arrays.from_list_array(word_ids.take(dict_encoded.indices))
        return offsets[words.offsets.to_numpy()], ids

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode the words as one marker-delimited string to amortize per-call overhead."""
        marker_ids, joined_ids = self._ids([_MARKER, f" {_MARKER} ".join([*words, ""])])
        ids = np.array(joined_ids, np.uint32)
        ends = np.flatnonzero(ids == marker_ids[0]) if len(marker_ids) == 1 else ()
        if len(ends) != len(words):
            return self._each(words)
        return arrays.to_list_array(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self._ids(texts), _TOKEN_IDS_TYPE)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _WordCache:
    """Cache of token ids by word, stored as flat arrays because workers retain it across tasks."""

    def __init__(self):
        self.words = pa.array([""])
        self.word_ids = pa.array([[]], _TOKEN_IDS_TYPE)
        # Word hashes in ascending order, and the matching indices into ``self.words``.
        self.hashes = np.array([hash("")])
        self.places = np.zeros(1, np.int32)

    def ids(
        self, distinct_words: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> pa.ListArray:
        """Return the token ids of each distinct word, calling ``encode`` only for cache misses."""
        if len(self.words) > _MAX_CACHED_WORDS:
            self._keep_first(_MAX_CACHED_WORDS * 3 // 4)
        words = distinct_words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, words), np.int64)
        order = np.argsort(hashes)
        slots = np.empty(len(words), np.int64)
        slots[order] = self.hashes.searchsorted(hashes[order])
        indices = self.places.take(slots, mode="clip")
        is_miss = pc.not_equal(self.words.take(indices), distinct_words).to_numpy(
            zero_copy_only=False
        )
        misses = order[is_miss[order]]
        indices[misses] = len(self.words) + np.arange(len(misses))

        batches = np.split(
            words[misses], range(_WORDS_PER_CALL, len(misses), _WORDS_PER_CALL)
        )
        self.word_ids, self.words, self.hashes, self.places = (
            pa.concat_arrays(
                [self.word_ids, *(encode(batch.tolist()) for batch in batches)]
            ),
            pa.concat_arrays([self.words, distinct_words.take(misses)]),
            np.insert(self.hashes, slots[misses], hashes[misses]),
            np.insert(self.places, slots[misses], indices[misses]),
        )
        return self.word_ids.take(indices)

    def _keep_first(self, count: int) -> None:
        """Evict all but the first ``count`` words; those seen earliest are most likely to recur."""
        keep_mask = self.places < count
        self.words, self.word_ids = self.words[:count], self.word_ids[:count]
        self.hashes, self.places = self.hashes[keep_mask], self.places[keep_mask]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism: a task gets one core regardless of the machine's core count.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_row_id = TaskContext.get().partitionId() << 32
    for chunk in arrays.chunks(batches, _CHUNK_BYTES):
        row_ids = next_row_id + np.arange(len(chunk))
        next_row_id = next_row_id + len(chunk)
        salts = np.where(
            chunk["doc_id"].fill_null(0).to_pandas().duplicated(), row_ids, 0
        )
        token_offsets, ids = _get_encoder(definition.value).encode(chunk["text"])
        tokens = np.insert(ids, token_offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(token_offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = arrays.offsets_to_parent_indices(
            arrays.lengths_to_offsets(piece_counts)
        )
        piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        byte_offsets = (arrays.lengths_to_offsets(lengths) * tokens.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "repeat": salts[doc_indices],
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )
