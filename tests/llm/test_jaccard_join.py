"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkreel.llm import jaccard_join, queries
from linkreel.llm.prefix_filter import (
    PrefixIndex,
    SimilarityConfig,
    build_ordered_shingle_sets,
)
from linkreel.llm.prefix_routing import plan_join
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    random_words,
    reference_tokenize,
    random_text,
    sorted_rows,
    run_sql_statement,
)
from tests.support import rows

# Limit blocks to about three documents so that most buckets exceed the block size.
CONSTRAINED_SIMILARITY = SimilarityConfig(
    width=2, threshold=0.8, counters=64, block_bytes=7000
)


def shingles(text: str | None, width: int) -> set:
    words = reference_tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(
    texts: list, config: SimilarityConfig
) -> dict[tuple[int, int], float]:
    shingle_sets = [
        (doc_id, shingles(text, config.width)) for doc_id, text in enumerate(texts)
    ]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a & b and Fraction(len(a & b), len(a | b)) >= Fraction(str(config.threshold))
    }


def reference_cluster_labels(texts: list, config: SimilarityConfig) -> list[int]:
    labels = list(range(len(texts)))
    for pair in reference_similar_pairs(texts, config):
        low, high = sorted(labels[node] for node in pair)
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(
    seed: int, num_groups: int = 6, num_variants: int = 25
) -> list[str]:
    """Generate texts by editing earlier ones, forming chains of pairs near the threshold."""
    rng, texts = random.Random(seed), []
    for group in range(num_groups):
        variants = [random_words(f"{seed} {group}", rng.choice([1, 4, 12, 30, 60]), 40)]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                pos = rng.randrange(len(words) + 1)
                inserted = random_words(rng.random(), rng.randrange(2))
                words[pos : pos + rng.randrange(2)] = inserted
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_mixed_prefix_lengths_find_all_similar_pairs(threshold):
    config = SimilarityConfig(2, threshold, extension=0.2)
    rng = np.random.default_rng(0)
    texts = [text for text in generate_near_duplicates(1) if text]
    index = PrefixIndex(
        build_ordered_shingle_sets(pa.array(texts), 2, rng.integers(9, size=16)), config
    )
    matches = rng.integers(1, config.most_matches(index.least_overlap) + 1).tolist()
    actual = {(a, b): jaccard for a, b, jaccard in index.all_links(matches, 0)}
    assert actual == reference_similar_pairs(texts, config)
    assert index.merged(
        matches, np.arange(len(texts))
    ).tolist() == reference_cluster_labels(texts, config)


def test_requiring_more_prefix_matches_reduces_candidates():
    texts = pa.array([random_text(seed, 200, 600) for seed in range(200)])
    index = PrefixIndex(
        build_ordered_shingle_sets(texts, 1, np.zeros(1, int)), SimilarityConfig(1, 0.9)
    )
    counts = [len(index.candidates(0, matches)) for matches in (1, 4, 8)]
    assert counts[0] > counts[1] > counts[2]


def test_near_duplicates_are_verified_once_each(monkeypatch):
    texts = pa.array([f"{random_text(0, 100)} serial{i}" for i in range(500)])
    index = PrefixIndex(
        build_ordered_shingle_sets(texts, 5, np.zeros(1, int)), SimilarityConfig()
    )
    checked, real_verified = [], index.verified
    monkeypatch.setattr(
        index, "verified", lambda p, o: checked.extend(o) or real_verified(p, o)
    )
    assert not index.merged([1] * 500, np.arange(500)).any()
    assert len(checked) == 499


def test_prefix_length_adapts_to_posting_list_sizes(spark):
    footer = random_text("footer", 60)
    unrelated = [f"{random_text(seed, 40)} {footer}" for seed in range(300)]
    plain_pair = [f"{random_text('plain', 100)} {token}" for token in "ab"]
    # Their shortest prefix contains only non-footer words; a longer one would include the footer.
    pair_with_footer = [
        f"{token} {random_text('footed', 15)} {footer}" for token in "ab"
    ]
    footers = [f"{footer} mark{i}" for i in range(200)]
    texts = [*plain_pair, *pair_with_footer, *footers, *unrelated]
    config = SimilarityConfig(width=1, extension=0.06)
    routes = plan_join(make_documents(spark, enumerate(texts)), config).visits.collect()
    matches = {route.node_doc_id: route.matches for route in routes}
    assert (matches[0], matches[2]) == (8, 1)
    assert sum(route.node_doc_id in range(4, 204) for route in routes) < 4 * len(
        footers
    )


def test_long_documents_with_incidental_overlap_are_pruned(spark):
    texts = [random_text(seed, 5000, 4_000_000) for seed in range(60)]
    docs = make_documents(spark, enumerate([*texts, f"{texts[0]} more"]))
    routes = plan_join(docs, SimilarityConfig(width=1, counters=1)).visits
    assert rows(routes, "node_doc_id") == {(0,): 1, (60,): 1}


def test_word_rarity_breaks_ties_in_shingle_counts(spark):
    texts = [
        f"{random_text(seed, 300, 12)} {random_text(seed, 100, 10**9)}"
        for seed in range(60)
    ]
    docs = make_documents(spark, enumerate([*texts, f"{texts[0]} more"]))
    routes = plan_join(docs, SimilarityConfig(width=2, counters=1)).visits
    assert rows(routes, "node_doc_id") == {(0,): 1, (60,): 1}


def test_shingle_hash_is_independent_of_position():
    texts = pa.array(["", "a", "a b c d", None, "x a b c d y", "A", "a b"])
    levels = np.random.default_rng(0).integers(256, size=64, dtype=np.uint8)
    shingle_sets = [
        hashes.tolist()
        for hashes in build_ordered_shingle_sets(texts, 3, np.zeros(1, int), levels)
    ]
    assert list(map(len, shingle_sets)) == [0, 1, 2, 0, 4, 1, 1]
    assert shingle_sets[1] == shingle_sets[5] != shingle_sets[6]
    assert [
        shingle for shingle in shingle_sets[4] if shingle in shingle_sets[2]
    ] == shingle_sets[2]


def test_similar_groups_match_brute_force(spark):
    long_text = random_text("long", 50_000, 10**6)
    input_rows = [
        *enumerate(generate_near_duplicates(2)),
        *EDGE_CASE_ROWS,
        (900, long_text),
        (901, f"{long_text.upper()} more"),
    ]
    input_rows += [
        (None, "A ROW that comes twice"),
        (902, ""),
        (903, "x"),
        (904, "X\n"),
        (905, "x x"),
    ]
    labels = reference_cluster_labels(
        [text for _, text in input_rows], CONSTRAINED_SIMILARITY
    )
    ids_by_label = {
        label: [
            i for (i, _), row_label in zip(input_rows, labels) if row_label == label
        ]
        for label in labels
    }
    expected = Counter(
        (
            doc_id,
            len(shingles(text, 2)),
            min(set(ids_by_label[label]) - {None}, default=None),
        )
        for (doc_id, text), label in zip(input_rows, labels)
    )
    assert (
        rows(
            jaccard_join.find_similar_groups(
                make_documents(spark, input_rows), CONSTRAINED_SIMILARITY
            )
        )
        == expected
    )


def test_similar_pairs_match_brute_force_on_distinct_texts(spark, without_broadcasts):
    texts = generate_near_duplicates(3)
    pairs, membership = jaccard_join.find_similar_pairs(
        make_documents(spark, enumerate(texts)), CONSTRAINED_SIMILARITY
    )
    assert rows(membership) == Counter(
        (n, texts.index(t) if t else n) for n, t in enumerate(texts)
    )
    assert rows(pairs) == Counter(
        (a, b, jaccard)
        for (a, b), jaccard in reference_similar_pairs(
            texts, CONSTRAINED_SIMILARITY
        ).items()
        if (texts.index(texts[a]), texts.index(texts[b])) == (a, b)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(0, 80)
    duplicates = [
        (9, text),
        (8, f"{text} more"),
        (8, f"{text} more"),
        (None, text),
        (10, text.upper()),
    ]
    null_id_rows = [(None, "a text without an id")]
    result = jaccard_join.drop_near_duplicates(
        make_documents(spark, EDGE_CASE_ROWS * 2 + duplicates + null_id_rows)
    )
    assert rows(result, "doc_id", "text") == Counter(
        [*set(EDGE_CASE_ROWS), *EDGE_CASE_ROWS[:3], duplicates[1]]
    )
    assert_extra_columns_preserved(result)


def test_empty_corpus_returns_no_rows(spark):
    assert jaccard_join.find_similar_groups(make_documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    expected = run_sql_statement(sample, "near_duplicate_groups")
    assert sorted_rows(queries.near_duplicate_groups(spark, sample)) == expected
    assert sum(doc_id != component for doc_id, _, component in expected) > 50
