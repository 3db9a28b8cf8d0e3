"""Test bin completion against exhaustive search and sequence packing against the tokenizer."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkreel.llm import bin_completion, packing, queries, tokenizing
from linkreel.llm.frames import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import make_df


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by minimizing (bin count, last bin load) for every subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        previous = (
            (best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        )
        best.append(
            min(
                (b, used + s) if used + s <= capacity else (b + 1, s)
                for (b, used), s in previous
            )
        )
    return best[-1][0]


def reference_chunks(documents, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizing.default_tokenizer())
    chunks = Counter()
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        starts = range(0, len(ids), capacity)
        chunks.update(
            (doc_id, start, ids[start : start + capacity].tobytes()) for start in starts
        )
    return chunks


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([10, 21, 100])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        bins = bin_completion.pack_bins(sizes, capacity, max_steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes)
        assert max(map(sum, bins)) <= capacity
        assert len(bins) == optimal_bin_count(sizes, capacity)
        num_improved += len(bins) < len(
            bin_completion.best_fit_decreasing(sizes, capacity)
        )
    assert num_improved >= 10


@pytest.mark.parametrize("max_steps", [0, 50, 5000])
def test_returns_best_packing_so_far_at_step_limit(max_steps):
    sizes = np.random.default_rng(0).integers(300, 900, 2000).tolist()
    bins = bin_completion.pack_bins(sizes, 4096, max_steps)
    best_fit = bin_completion.best_fit_decreasing(sizes, 4096)
    assert sorted(chain(*bins)) == sorted(sizes)
    assert max(map(sum, bins)) <= 4096
    assert len(bins) < len(best_fit) if max_steps == 5000 else bins == best_fit


def test_waste_lower_bound_counts_space_small_items_cannot_fill():
    assert (
        bin_completion.waste_lower_bound(np.bincount([8, 8, 7, 3, 1], minlength=11))
        == 3
    )
    assert bin_completion.waste_lower_bound(np.bincount([5, 5, 4], minlength=11)) == 0


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_MAX_CACHED_WORDS", 40)
    monkeypatch.setattr(tokenizing, "_WORDS_PER_CALL", 8)
    path = Path(os.environ["TOKENIZER_DIR"], f"{name}.json")
    encoder = tokenizing.Encoder(path.read_text("utf-8"))
    reference = Tokenizer.from_file(str(path))
    assert encoder.by_word == by_word
    rng = random.Random(0)
    parts = [
        *" \n\t\v\x1c\xa0\u0301'sΣİe12.😀\0",
        "Word",
        "^",
        "'ll",
        "<|endoftext|>",
        "東京",
    ]
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(60)]
        bounds, ids = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    documents = [
        *EDGE_CASE_ROWS,
        *((n, random_text(n, n % 23)) for n in range(150)),
        (500, random_text(0, 5000)),
    ]
    documents += [(501, "a " * 63), (502, "a " * 64)]
    config = packing.PackingConfig(capacity=64, pool_pieces=200)
    sequences = packing.pack_sequences(
        make_documents(spark, documents), tokenizing.default_tokenizer(), config
    ).collect()
    chunks = Counter(
        (doc_id, start, bytes(row.ids[4 * (end - length) : 4 * end]))
        for row in sequences
        for doc_id, start, length, end in zip(*row[2:5], accumulate(row.lengths))
    )
    assert chunks == reference_chunks(documents, 64)
    assert all(len(row.ids) == 4 * row.n_tokens <= 4 * 64 for row in sequences)
    assert len({row.sequence_id for row in sequences}) == len(sequences)


def test_duplicate_rows_are_distributed_across_pools(spark):
    config = packing.PackingConfig(capacity=8, pool_pieces=100)
    duplicates_df = make_documents(spark, [(None, "a")] * 1000)
    sequences = packing.pack_sequences(
        duplicates_df, tokenizing.default_tokenizer(), config
    ).collect()
    pool_sizes = Counter(
        row.sequence_id >> 32 for row in sequences for _ in row.doc_ids
    )
    assert pool_sizes.total() == 1000 and max(pool_sizes.values()) < 200


def test_sequence_assignment_preserves_extra_columns(spark):
    schema = (
        "doc_id long, repeat long, piece int, length long, pool string, offset string"
    )
    pieces_df = make_df(
        spark, [(2, 0, 0, 3, "b", "old"), (1, 0, 0, 3, "a", "old")], schema
    )
    assigned_df = packing.assign_pieces_to_sequences(pieces_df, 2).select(
        "pool", "sequence_id", "offset"
    )
    assert sorted(map(tuple, assigned_df.collect())) == [("a", 0, 0), ("b", 0, 3)]


def test_empty_input_returns_no_sequences(spark):
    empty_df = make_documents(spark, [])
    assert (
        packing.pack_sequences(empty_df, tokenizing.default_tokenizer()).collect() == []
    )


def test_sample_is_packed_contiguously_into_fewest_sequences(spark, sample):
    pieces = (
        queries.packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    )
    documents = (
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    assert Counter(row[:5] for row in pieces) == Counter(
        (doc_id, start // 4096, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in reference_chunks(documents, 4096)
    )
    sequence_lengths = defaultdict(int)
    for row in pieces:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths.values()) / 4096)
