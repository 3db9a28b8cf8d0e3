"""Test the GRU against a stepwise reference and the language model against a unigram baseline."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from linkreel.llm import arrays, queries
from linkreel.llm.gru import END_SYMBOL, Architecture, Gru, Trainer
from linkreel.llm.language_model import score_documents, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_tokenize,
    random_text,
    run_sql_statement,
)

SMALL_ARCHITECTURE = Architecture(hidden=5, classes=3, class_size=4, window=6)


def random_network(architecture: Architecture = SMALL_ARCHITECTURE) -> Gru:
    num_params = len(
        Gru.from_frequencies(architecture, np.ones(architecture.symbols)).vector
    )
    return Gru(architecture, np.random.default_rng(1).normal(0, 0.7, num_params))


def stepwise_log_likelihood(network: Gru, symbols: list[int]) -> float:
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    weights = network.weights
    state = np.zeros(SMALL_ARCHITECTURE.hidden)
    total = 0.0
    for previous, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj = (
            weights["from_input"] @ weights["embedding"][previous]
            + weights["gate_bias"][:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        state_proj = (weights["from_state"] @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(symbol, SMALL_ARCHITECTURE.class_size)
        total += log_softmax(weights["to_class"] @ [*state, 1])[class_id]
        total += log_softmax(weights["to_member"][class_id] @ [*state, 1])[member_id]
    return total


def flatten_texts(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts), arrays.lengths_to_offsets(list(map(len, texts)))


@pytest.mark.parametrize("window", [1, 6, 100])
def test_hidden_state_is_carried_across_windows(window):
    rng = random.Random(0)
    lengths = [0, 5, 6, 70, *(rng.randrange(9) for _ in range(300))]
    texts = [
        [*rng.choices(range(1, SMALL_ARCHITECTURE.symbols), k=length), END_SYMBOL]
        for length in lengths
    ]
    network = random_network(replace(SMALL_ARCHITECTURE, window=window))
    expected = [stepwise_log_likelihood(network, text) for text in texts]
    assert network.log_likelihoods(*flatten_texts(texts)) == pytest.approx(expected)


def test_symbol_probabilities_sum_to_one():
    network = random_network()
    state = np.full((SMALL_ARCHITECTURE.hidden, 1), 0.3)
    losses = [
        network.gradient(np.array([[4]]), np.array([[symbol]]), state)[0]
        for symbol in range(SMALL_ARCHITECTURE.symbols)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = random_network()
    symbols = np.array([3, 7, END_SYMBOL, 5, 11, 2, 9, 1, 1, END_SYMBOL])
    inputs, targets = next(
        network.windows(symbols, np.array([1, 7]), np.array([7, 10]))
    )
    state = np.random.default_rng(2).normal(size=(SMALL_ARCHITECTURE.hidden, 2))

    def loss(delta):
        return Gru(SMALL_ARCHITECTURE, network.vector + delta).gradient(
            inputs, targets, state
        )[0]

    expected = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(network.vector))
    ]
    assert network.gradient(inputs, targets, state)[1] == pytest.approx(
        expected, abs=1e-6
    )


def test_training_learns_dependency_on_first_token():
    architecture = replace(SMALL_ARCHITECTURE, hidden=12, window=12)
    rng = random.Random(0)

    def make_text(first, last):
        return [first, *rng.choices([5, 6], k=4), last, END_SYMBOL]

    network = Gru.from_frequencies(architecture, np.ones(architecture.symbols))
    trainer = Trainer(network, learning_rate=0.03)
    for learning_rate in np.linspace(0.03, 0.002, 24):
        trainer.learning_rate = learning_rate
        trainer.learn(
            flatten_texts(
                [make_text(marker, marker) for marker in rng.choices([1, 9], k=1000)]
            )[0]
        )
    scores = network.log_likelihoods(
        *flatten_texts(
            [make_text(1, 1), make_text(9, 9), make_text(1, 9), make_text(9, 1)]
        )
    )
    assert scores[:2].min() > scores[2:].max() + 3


def test_edge_case_scores_match_unigram_counts_and_ignore_broadcast_size(spark):
    train_rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, random_text(doc_id, 60, 300)) for doc_id in range(20)),
    ]
    input_rows = [*train_rows, (100, random_text("long", 30_000, 400))]
    model = train_language_model(
        make_documents(spark, train_rows),
        SMALL_ARCHITECTURE,
        mixings=2,
        common_words=20,
    )
    scored = score_documents(make_documents(spark, input_rows), model).collect()

    counts = Counter(
        token for _, text in train_rows for token in [*reference_tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*reference_tokenize(text), None]]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 4),
        )

    actual = Counter((*row[:3], round(row.base_score, 4)) for row in scored)
    assert actual == Counter(expected_row(*row) for row in input_rows)
    assert model.vocabulary.tokens == counts.total()
    assert all(-math.inf < row.score < 0 for row in scored)

    reduced_vocab = replace(
        model.vocabulary,
        common=model.vocabulary.common.head(SMALL_ARCHITECTURE.symbols),
    )
    rescored = score_documents(
        make_documents(spark, input_rows), replace(model, vocabulary=reduced_vocab)
    ).collect()
    assert sorted(r.score for r in rescored) == pytest.approx(
        sorted(r.score for r in scored)
    )


def test_empty_training_set_produces_uniform_model(spark):
    model = train_language_model(
        make_documents(spark, []), SMALL_ARCHITECTURE, mixings=1
    )
    assert score_documents(make_documents(spark, []), model).collect() == []
    [row] = score_documents(make_documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * math.log10(SMALL_ARCHITECTURE.symbols))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    scored = sorted(queries.language_model_scores(spark, sample).collect())
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in scored
    )
    training_ids = pa.table({"doc_id": [r.doc_id for r in scored if not r.held_out]})
    expected = run_sql_statement(sample, "unigram_scores", training_ids=training_ids)
    assert np.array([(r.doc_id, *r[2:6]) for r in scored]) == pytest.approx(
        np.array(expected)
    )
    held_out = [r for r in scored if r.held_out]
    gain = sum(r.score - r.base_score for r in held_out) / sum(
        r.n_tokens for r in held_out
    )
    assert gain > 0.1
