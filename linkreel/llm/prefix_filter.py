"""Task-local kernels for adaptive prefix filtering of shingle sets (Wang, Li and Feng, 2012).

Every set is sorted in the same global order, rarest shingles first. If a set of size ``n`` must
share ``o`` shingles with any similar set, its *1-prefix* is its first ``n - o + 1`` shingles. Its
*l-prefix* is ``l - 1`` longer, and the l-prefixes of two similar sets share at least ``l``
shingles. A shingle's *level* is the smallest ``l`` whose prefix contains it, so a single index
supports every ``l``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from linkreel.llm import arrays
from linkreel.llm.words import Words

_FEW_MATCHES = 4
_UNIFORM_LEVELS = np.zeros(1, np.uint8)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``width``-word shingle sets meet a Jaccard ``threshold``.

    The other settings affect only performance. A prefix may be extended by a few shingles plus the
    ``extension`` fraction of its set, because longer texts share more shingles by chance. Shingles
    are ordered by a frequency table of size ``counters``, which must be a power of two. Each task
    compares blocks of about ``block_bytes`` of text.
    """

    width: int = 5
    threshold: float = 0.8
    extension: float = 0.04
    counters: int = 1 << 20
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1 or self.extension < 0:
            raise ValueError(
                "the threshold, the width or the extension is out of range"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap needed to meet the threshold, for each set size."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)

    def most_matches(self, sizes: np.ndarray) -> np.ndarray:
        """Return the match count that the longest prefix supports, for each set size."""
        return np.minimum(
            _FEW_MATCHES + (self.extension * sizes).astype(np.int64), sizes
        )

    def prefix_lengths(
        self, sizes: np.ndarray, match_counts: np.ndarray | int
    ) -> np.ndarray:
        """Return the prefix lengths within which similar sets share ``match_counts`` shingles."""
        return np.minimum(sizes - self.least_overlap(sizes) + match_counts, sizes)


def build_ordered_shingle_sets(
    texts: pa.Array,
    width: int,
    frequencies: np.ndarray,
    word_levels: np.ndarray = _UNIFORM_LEVELS,
) -> list[np.ndarray]:
    """Return each text's distinct shingles, sorted by bucket frequency, mean word level and hash.

    ``word_levels`` has one byte per word hash bucket, lower for rarer words. A shingle's mean level
    replaces the top byte of its hash, so the sort used for deduplication also breaks ties.
    """
    words = Words.between_spaces(texts)
    offsets, hashes = words.shingles(width)
    levels = word_levels[words.hashes.view(np.int64) & len(word_levels) - 1]
    shingles = (
        words.shingle_sums(width, levels) // width - 128
    ) << 56 | hashes & 2**56 - 1
    shingle_sets = []
    for shingle_set in deduplicate_shingles(offsets, shingles):
        sort_keys = frequencies[shingle_set & len(frequencies) - 1].astype(
            np.int64
        ) << 32 | np.arange(len(shingle_set))
        shingle_sets.append(shingle_set[np.sort(sort_keys) & 0xFFFFFFFF])
    return shingle_sets


def deduplicate_shingles(offsets: np.ndarray, shingles: np.ndarray) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text."""
    return [
        arrays.sorted_distinct(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


class PrefixIndex:
    """Inverted index over the longest prefixes of ordered sets, with postings sorted by level."""

    def __init__(self, shingle_sets: list[np.ndarray], similarity: SimilarityConfig):
        self.sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        max_matches = similarity.most_matches(self.sizes)
        self.ratio = similarity.ratio
        self.levels = max_matches.max() + 1
        self.least_overlap = similarity.least_overlap(self.sizes)
        self.shortest = similarity.prefix_lengths(self.sizes, 1)
        self.bounds = arrays.lengths_to_offsets(self.sizes)
        self.shingles, distinct_shingles = pd.factorize(np.concatenate(shingle_sets))
        self.marked = np.zeros(len(distinct_shingles), bool)

        starts = self.bounds[:-1]
        prefix_lengths = similarity.prefix_lengths(self.sizes, max_matches)
        positions = arrays.concat_ranges(starts, starts + prefix_lengths)
        set_ids = np.repeat(np.arange(len(shingle_sets)), prefix_lengths)
        levels = np.maximum(positions - (starts + self.shortest)[set_ids] + 2, 1)
        keys = self.shingles[positions] * self.levels + levels
        self.keys, self.postings = np.divmod(
            np.sort(keys * len(shingle_sets) + set_ids), len(shingle_sets)
        )

    def candidates(self, probe: int, match_count: int) -> np.ndarray:
        """Return sets after ``probe`` that pass the length filter and have enough prefix matches."""
        prefix_keys = (
            self._set(probe)[: self.shortest[probe] + match_count - 1] * self.levels
        )
        entries = arrays.concat_ranges(
            *self.keys.searchsorted([prefix_keys, prefix_keys + match_count + 1])
        )
        set_ids = np.flatnonzero(np.bincount(self.postings[entries]) >= match_count)
        meets_min_size = self.sizes[set_ids] >= self.least_overlap[probe]
        return set_ids[
            (set_ids > probe)
            & meets_min_size
            & (self.least_overlap[set_ids] <= self.sizes[probe])
        ]

    def verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold and their Jaccard similarity to the probe."""
        if not len(candidates):
            return candidates, np.zeros(0)
        self.marked[self._set(probe)] = True
        candidate_shingles = self.shingles[
            arrays.concat_ranges(self.bounds[candidates], self.bounds[candidates + 1])
        ]
        starts = arrays.lengths_to_offsets(self.sizes[candidates])[:-1]
        overlaps = np.add.reduceat(
            self.marked[candidate_shingles], starts, dtype=np.int64
        )
        self.marked[self._set(probe)] = False
        union_sizes = self.sizes[probe] + self.sizes[candidates] - overlaps
        is_similar = overlaps * self.ratio[1] >= union_sizes * self.ratio[0]
        return candidates[is_similar], overlaps[is_similar] / union_sizes[is_similar]

    def all_links(
        self, match_counts: list[int], first_partner: int
    ) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs of a leading set (one per match count) and a set >= ``first_partner``."""
        for probe, match_count in enumerate(match_counts):
            candidates = self.candidates(probe, match_count)
            for neighbor, jaccard in zip(
                *self.verified(probe, candidates[candidates >= first_partner])
            ):
                yield probe, neighbor, jaccard

    def merged(self, match_counts: list[int], labels: np.ndarray) -> np.ndarray:
        """Return the component labels after merging similar sets under their lowest label.

        Only the first ``len(match_counts)`` sets are probed. Sets that already share a label are
        not compared, so near-duplicates cost one verification each.
        """
        labels = labels.copy()
        for probe, match_count in enumerate(match_counts):
            if (labels[probe:] == labels[probe]).all():
                break
            candidates = self.candidates(probe, match_count)
            neighbors, _ = self.verified(
                probe, candidates[labels[candidates] != labels[probe]]
            )
            if len(neighbors):
                labels_to_merge = np.append(labels[neighbors], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _set(self, set_id: int) -> np.ndarray:
        return self.shingles[self.bounds[set_id] : self.bounds[set_id + 1]]
