"""Detect benchmark contamination in training documents, tolerating word substitutions.

A *spaced seed* hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, 2002). Benchmark items and documents are joined on their seeds, and each hit is
verified by comparing the surrounding words. The masks are lossless (Kucherov, Noé and Roytberg,
2005): wherever the allowed substitutions fall in a window, at least one mask avoids them all, so
no overlap is missed.

Document seeds are prefiltered in each task with a Bloom filter of the benchmark seeds, so a clean
corpus is scanned once with almost no shuffle, and the benchmark can be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.columns import prevent_inlining
from linkreel.llm import arrays, vectors
from linkreel.llm.frames import (
    select_id_and_text,
    matching,
    prepare_workers,
    text_or_empty,
)
from linkreel.llm.words import Words, mix64

# Bloom filter sizing, capped at 128 MiB. Past the cap, more seeds only raise the false positive rate.
_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 30
_BLOOM_PROBES = 5
# Padding for positions outside a document or item. The values differ so that padding never matches.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = 0, 1
_ITEM_SEEDS_SCHEMA = (
    "item_id long, seed long, item_word long, item_context array<int>, item_words long"
)
_DOCUMENT_SEEDS_SCHEMA = (
    "doc_id long, text_hash long, seed long, word long, context array<int>"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    An item too short to meet this threshold must occur in full. Items with fewer than
    ``shortest_item`` words are not evidence of contamination and never match.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 5
    masks: tuple[str, ...] = ("11110111", "111101011", "11001001111")

    def __post_init__(self):
        if (
            not all(mask.startswith("1") for mask in self.masks)
            or self.shortest_item < 1
        ):
            raise ValueError(
                "a mask must start with 1, and an item needs at least one word"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - _mask_offsets(mask)[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask fits between substitutions at {mismatches}")

    @property
    def equal_words(self) -> int:
        """Minimum number of matching words in a window."""
        return self.window - self.substitutions

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(_mask_offsets(mask)[-1] for mask in self.masks)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between documents and the ``text`` of benchmark items.

    Returns one row per ``doc_id``, ``item_id`` and alignment, and no rows for clean documents.
    Document words from ``start`` to ``end`` (exclusive) align with item words from ``item_start``.
    ``substitutions`` counts mismatches among the verified words, and ``coverage`` is the fraction
    of the item spanned. Word positions are zero-based, and comparison ignores case and punctuation
    (`Words.of_letters`).

    Null and empty texts never match, and long texts are not truncated. Null ids are preserved.
    Duplicate rows in either table are reported once. Other columns are ignored, and the result is
    empty if either table is empty.
    """
    return _compute_overlaps(documents, benchmark, rule).drop("text_hash")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents flagged by `find_overlaps`, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    contaminated_keys = _compute_overlaps(documents, benchmark, rule).select(
        F.struct("doc_id", "text_hash")
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_hash())
    return matching(documents, join_key, contaminated_keys.distinct(), "left_anti")


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    spark = documents.sparkSession
    prepare_workers(spark)
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    item_seeds, num_seeds = cluster.materialize_with_count(
        items.mapInArrow(partial(_extract_item_seeds, rule), _ITEM_SEEDS_SCHEMA)
    )
    bloom_bytes = (
        min(1 << (_BITS_PER_SEED * (num_seeds + 1)).bit_length(), _MAX_FILTER_BITS) // 8
    )
    bloom_blocks = item_seeds.select("seed").mapInArrow(
        partial(_build_bloom_filter, bloom_bytes), vectors.BLOCK_SCHEMA
    )
    bloom = spark.sparkContext.broadcast(
        vectors.reduce_blocks(bloom_blocks, bloom_bytes, np.uint8, np.bitwise_or)
    )
    hits = (
        select_id_and_text(documents)
        .select("*", _text_hash())
        .mapInArrow(
            partial(_extract_document_seeds, rule, bloom), _DOCUMENT_SEEDS_SCHEMA
        )
        .join(item_seeds, "seed")
    )
    start, end = F.min("start"), F.max("end")
    return (
        _verified(hits, rule)
        .groupBy("doc_id", "text_hash", "item_id", "item_words", "shift")
        .agg(
            start.alias("start"),
            end.alias("end"),
            (start - F.col("shift")).alias("item_start"),
            F.size(F.array_distinct(F.flatten(F.collect_set("changed")))).alias(
                "substitutions"
            ),
            ((end - start) / F.col("item_words")).alias("coverage"),
        )
        .drop("item_words", "shift")
    )


def _verified(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the seed hits whose context has enough matching words, and add the matched span."""
    positions = F.lit(list(range(rule.lead + rule.window)))
    matches_expr = F.filter(
        positions, lambda pos: F.get("context", pos) == F.get("item_context", pos)
    )
    matches = F.col("equal")
    match_offset = F.least("item_words", F.lit(rule.equal_words)).cast("int") - 1
    first = F.array_min(
        F.filter(
            matches, lambda pos, i: F.get(matches, i + match_offset) - pos < rule.window
        )
    )
    last = F.array_max(
        F.filter(
            matches, lambda pos, i: pos - F.get(matches, i - match_offset) < rule.window
        )
    )
    mismatches = F.array_except(F.sequence("first", "last"), matches)
    context_start = F.col("word") - rule.lead
    return (
        hits.select("*", prevent_inlining(matches_expr).alias("equal"))
        .select(
            "*", F.inline(F.array(F.struct(first.alias("first"), last.alias("last"))))
        )
        .filter(F.col("first").isNotNull())
        .withColumns(
            {
                "shift": F.col("word") - F.col("item_word"),
                "start": context_start + F.col("first"),
                "end": context_start + F.col("last") + 1,
                "changed": F.transform(mismatches, lambda pos: context_start + pos),
            }
        )
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _compute_seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions where the mask fits within a text, and the seed at each."""
    positions = np.flatnonzero(words.remaining > _mask_offsets(mask)[-1])
    return positions, words.grams(_mask_offsets(mask))[positions]


def _build_seed_columns(
    words: Words,
    positions: np.ndarray,
    seeds: np.ndarray,
    rule: OverlapRule,
    pad_value: int,
) -> list:
    """Build columns for each seed, its first word's index, and its context as 32-bit word hashes."""
    word_indices = positions - words.bounds[words.owners[positions]]
    relative_positions = np.arange(-rule.lead, rule.window)
    in_bounds = (word_indices[:, None] + relative_positions >= 0) & (
        relative_positions < words.remaining[positions, None]
    )
    context_hashes = words.hashes.take(
        positions[:, None] + relative_positions, mode="clip"
    ).astype(np.int32)
    offsets = np.arange(len(positions) + 1) * len(relative_positions)
    contexts = arrays.to_list_array(
        offsets, np.where(in_bounds, context_hashes, pad_value).ravel()
    )
    return [seeds.view(np.int64), word_indices, contexts]


def _extract_item_seeds(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = ["item_id", "seed", "item_word", "item_context", "item_words"]
    for chunk in arrays.chunks(batches):
        words = Words.of_letters(chunk["text"])
        lengths = np.diff(words.bounds)[words.owners]
        is_long = lengths >= rule.equal_words
        is_short_item_start = ~is_long & (words.remaining == lengths)
        long_item_masks = [(mask, is_long) for mask in rule.masks]
        for mask, is_eligible in [
            *long_item_masks,
            ("1" * rule.shortest_item, is_short_item_start),
        ]:
            positions, seeds = _compute_seeds(words, mask)
            positions, seeds = (
                positions[is_eligible[positions]],
                seeds[is_eligible[positions]],
            )
            item_ids = chunk["item_id"].take(words.owners[positions])
            seed_columns = _build_seed_columns(
                words, positions, seeds, rule, _OUTSIDE_ITEM
            )
            yield pa.record_batch(
                [item_ids, *seed_columns, lengths[positions]], column_names
            )


def _extract_document_seeds(
    rule: OverlapRule, bloom: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        words = Words.of_letters(chunk["text"])
        candidates = []
        for mask in (*rule.masks, "1" * rule.shortest_item):
            positions, seeds = _compute_seeds(words, mask)
            for probe in range(_BLOOM_PROBES):
                byte_indices, bit_masks = _locate_bloom_bit(
                    seeds, probe, len(bloom.value)
                )
                hit_indices = np.flatnonzero(bloom.value[byte_indices] & bit_masks != 0)
                positions = positions[hit_indices]
                seeds = seeds[hit_indices]
            candidates.append((positions, seeds))
        positions, seeds = map(np.concatenate, zip(*candidates))
        keys = chunk.select(["doc_id", "text_hash"]).take(words.owners[positions])
        seed_columns = _build_seed_columns(
            words, positions, seeds, rule, _OUTSIDE_DOCUMENT
        )
        yield pa.record_batch(
            keys.columns + seed_columns, [*keys.column_names, "seed", "word", "context"]
        )


def _build_bloom_filter(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bloom = np.zeros(size, np.uint8)
    for batch in batches:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        for probe in range(_BLOOM_PROBES):
            np.bitwise_or.at(bloom, *_locate_bloom_bit(seeds, probe, size))
    yield vectors.to_blocks(bloom)


def _locate_bloom_bit(
    seeds: np.ndarray, probe: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(seeds + probe) if probe else seeds
    return (hashes >> 8).view(np.int64) & (size - 1), np.uint8(1) << (
        hashes.astype(np.uint8) & 7
    )
