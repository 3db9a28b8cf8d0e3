"""Vectorized word splitting and 64-bit hashing for text batches, with no per-word Python loop."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkreel.llm import arrays

_SPACE = ord(" ")
# Byte translation tables that map word separators to spaces.
_WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_PUNCTUATION_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)
# Matches a character from a script written without spaces (captured), or a non-ASCII separator.
_UNICODE_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. ``bounds`` holds the per-text word offsets."""

    content: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace and lowercase ASCII letters, preserving punctuation."""
        return cls._split(texts, _WHITESPACE_TRANSLATION)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Split into case-folded alphanumeric words. Each Han or kana character is its own word."""
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        delimited = pc.replace_substring_regex(
            casefolded, _UNICODE_BOUNDARY_PATTERN, r" \1 "
        )
        return cls._split(delimited, _PUNCTUATION_TRANSLATION)

    @classmethod
    def _split(cls, texts: pa.Array, translation: bytes) -> "Words":
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad with trailing spaces so that 8-byte reads of the last word stay in bounds.
        joined = b" ".join([b"", *encoded, b" " * 8])
        content = np.frombuffer(joined.translate(translation), np.uint8)
        boundaries = np.flatnonzero(arrays.run_start_mask(content == _SPACE))
        starts = boundaries[1::2].copy()
        stops = boundaries[2::2].copy()
        text_starts = arrays.lengths_to_offsets([len(text) + 1 for text in encoded])
        return cls(content, starts, stops, np.searchsorted(starts, text_starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.stops - self.starts
        hashes = mix64(
            self._eight_bytes(self.starts, lengths) + lengths.view(np.uint64) * _GOLDEN
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * arrays.concat_ranges(np.ones_like(long_words), extra_chunks + 1)
        chunks = self._eight_bytes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(
            hashes, word_indices, mix64(chunks + offsets.view(np.uint64) * _FIRST)
        )
        return hashes

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return arrays.offsets_to_parent_indices(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def grams(self, offsets: Sequence[int]) -> np.ndarray:
        """Hash the n-gram at ``offsets`` relative to each word, using the offsets as the seed.

        A hash is valid only where ``remaining`` exceeds the last offset.
        """
        num_words = len(self.starts)
        combined = np.full(
            num_words, sum(1 << offset for offset in offsets) % 2**64, np.uint64
        )
        for offset in offsets:
            combined *= _GOLDEN
            combined[: max(num_words - offset, 0)] += self.hashes[offset:]
        return mix64(combined)

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's ``size``-byte prefix hash and a mask of the words at least that long.

        Prefixes are limited to 8 bytes.
        """
        prefixes = self._eight_bytes(self.starts, np.full(1, size))
        return mix64(~prefixes), self.stops - self.starts >= size

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and hashes of ``width``-word shingles, including duplicates.

        A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
        """
        hashes = self.grams(range(width))
        word_counts = np.diff(self.bounds)
        is_shingle = self.remaining >= width
        for text_index in np.flatnonzero((word_counts > 0) & (word_counts < width)):
            start, stop = self.bounds[text_index : text_index + 2]
            positions = np.arange(stop - start, dtype=np.uint64)
            hashes[start], is_shingle[start] = (
                mix64(self.hashes[start:stop] + positions).sum(),
                True,
            )
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        return arrays.lengths_to_offsets(shingle_counts), hashes[is_shingle].view(
            np.int64
        )

    def shingle_sums(self, width: int, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` over each shingle returned by `shingles`."""
        is_shingle = self.remaining >= width
        is_shingle[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        starts = np.flatnonzero(is_shingle)
        prefix_sums = arrays.lengths_to_offsets(values)
        return (
            prefix_sums[starts + np.minimum(self.remaining[starts], width)]
            - prefix_sums[starts]
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
