"""Test word tokenization and hashing against a pure Python reference."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkreel.llm import arrays
from linkreel.llm.words import Words
from tests.llm.corpora import reference_tokenize

TEXTS = st.lists(
    st.none() | st.text("aAb \t\n\v\0é 😀", max_size=40), min_size=1, max_size=6
)


def decode_words(words: Words) -> list[list[str]]:
    tokens = [
        words.content[a:b].tobytes().decode() for a, b in zip(words.starts, words.stops)
    ]
    return [tokens[a:b] for a, b in pairwise(words.bounds)]


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    words = Words.between_spaces(pa.array(texts, pa.string()))
    assert decode_words(words) == list(map(reference_tokenize, texts))
    assert_one_to_one(sum(decode_words(words), []), words.hashes)


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 4))
def test_shingles_do_not_cross_text_boundaries(texts, width):
    expected = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in map(reference_tokenize, texts)
    ]
    bounds, hashes = Words.between_spaces(pa.array(texts, pa.string())).shingles(width)
    assert np.diff(bounds).tolist() == list(map(len, expected))
    assert_one_to_one(sum(expected, []), hashes)


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * 99,
        "a" * 99 + "\0",
        *("a" * i + "b" + "a" * (98 - i) for i in range(99)),
    ]
    assert_one_to_one(words, Words.between_spaces(pa.array([" ".join(words)])).hashes)


def test_of_letters_ignores_case_and_punctuation():
    texts = pa.array(["“ÉTÉ”—Straße, it's 42", None, "東京 ok"])
    assert decode_words(Words.of_letters(texts)) == [
        ["été", "strasse", "it", "s", "42"],
        [],
        ["東", "京", "ok"],
    ]


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aa", None, "b" * 50, "", "cc", "dd"])
    assert list(arrays.iter_text_slices(texts, 10)) == [slice(0, 3), slice(3, 6)]
    assert list(arrays.iter_text_slices(texts[:0])) == []
