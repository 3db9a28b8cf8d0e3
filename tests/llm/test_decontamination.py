"""Test spaced-seed matching against a brute-force sliding window. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from linkreel.llm import decontamination, queries
from linkreel.llm.decontamination import OverlapRule
from linkreel.llm.frames import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    random_words,
    random_text,
)
from tests.support import multiset, make_df, rows

BENCHMARK_WORDS = random_words("item", 30)


def make_benchmark_df(spark, items):
    schema = "item_id long, text string, seed int, doc_id int"
    return make_df(spark, [(*item, 0, 0) for item in items], schema)


def reference_overlaps(words: list[str], item: list[str], rule: OverlapRule):
    matches_by_offset = defaultdict(list)
    for doc_pos, word in enumerate(words):
        for item_pos in (
            item_pos for item_pos, item_word in enumerate(item) if item_word == word
        ):
            matches_by_offset[doc_pos - item_pos].append(doc_pos)
    min_matches = min(rule.equal_words, len(item))
    for offset, matches in (
        matches_by_offset.items() if len(item) >= rule.shortest_item else ()
    ):
        spans = [
            (a, b)
            for a, b in zip(matches, matches[min_matches - 1 :])
            if b - a < rule.window
        ]
        if spans:
            mismatches = {doc_pos for a, b in spans for doc_pos in range(a, b)} - set(
                matches
            )
            yield spans[0][0], spans[-1][1] + 1, spans[0][0] - offset, len(mismatches)


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(7, 1, 3, ("11011",))])
def test_overlaps_match_brute_force(spark, without_broadcasts, rule):
    rng = random.Random(0)
    items = [
        random_words(seed, length, 12) for seed, length in enumerate(range(2, 40, 2))
    ]
    texts = []
    for i in range(300):
        item, edit_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.3])
        passage = [
            "other" if rng.random() < edit_rate else w for w in item[rng.randrange(3) :]
        ]
        prefix, suffix = (
            random_words(rng.random(), rng.choice([0, 9]), 12) for _ in "ab"
        )
        texts.append(prefix + passage + suffix)
    expected = Counter(
        (doc_id, item_id, *overlap)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(words, item, rule)
    )
    overlaps = decontamination.find_overlaps(
        make_documents(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
        rule,
    )
    assert rows(overlaps.drop("coverage")) == expected
    assert 100 < len({overlap[0] for overlap in expected}) < 280


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapRule(masks=("1111111",))


def test_finds_perturbed_passage_at_end_of_long_document(spark):
    perturbed = [
        "other" if i % 7 == 3 else word.upper()
        for i, word in enumerate(BENCHMARK_WORDS)
    ]
    text = random_text(0, 150_000) + " “" + ",\n".join(perturbed) + "”"
    items = make_benchmark_df(
        spark, [(None, " ".join(BENCHMARK_WORDS))] * 2 + [(1, None), (2, "")]
    )
    overlaps = decontamination.find_overlaps(
        make_documents(spark, [(5, text)] * 2), items
    )
    assert rows(overlaps) == multiset((5, None, 150_000, 150_030, 0, 4, 1.0))


def test_drops_only_contaminated_rows(spark):
    leak = " ".join(BENCHMARK_WORDS)
    clean = [
        *EDGE_CASE_ROWS,
        (1, " ".join(BENCHMARK_WORDS[:10])),
        (2, " ".join(BENCHMARK_WORDS[10:20])),
    ]
    docs = make_documents(
        spark, [*clean, (None, leak), (-5, leak), (3, leak), (3, leak)]
    )
    result = decontamination.drop_contaminated(
        docs, make_benchmark_df(spark, [(0, leak), (1, "a row")])
    )
    assert rows(result, "doc_id", "text") == Counter(clean)
    assert_extra_columns_preserved(result)


def test_handles_empty_benchmark_or_corpus(spark):
    result = decontamination.drop_contaminated(
        make_documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    )
    assert result.count() == len(EDGE_CASE_ROWS)
    items = make_benchmark_df(spark, [(0, " ".join(BENCHMARK_WORDS))])
    assert (
        decontamination.find_overlaps(make_documents(spark, []), items).collect() == []
    )


def test_finds_benchmark_leaks_in_sample(spark, sample):
    def normalize(text):
        return "".join(filter(str.isalnum, text.casefold()))

    items = {
        r.item_id: normalize(r.text)
        for r in read_table(spark, sample, "benchmark").collect()
    }
    texts = {
        r.doc_id: normalize(r.text)
        for r in read_table(spark, sample, "documents").collect()
    }
    expected = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    assert (
        rows(queries.benchmark_overlaps(spark, sample), "doc_id", "item_id").keys()
        == expected
    )
    assert expected
