"""Test the toxicity classifier on held-out texts. All texts and insults are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkreel.llm import queries, toxicity
from linkreel.llm.frames import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    random_words,
    random_text,
)
from tests.support import make_df, rows

MULTI_SHARD_FTRL = toxicity.FtrlConfig(shard_bytes=100_000)


def make_example(number: int) -> tuple[int, str, int]:
    """Return (doc_id, text, label). Toxic texts have a unigram insult or a skip-gram insult."""
    words = random_words(number, 30, 300)
    kind = number % 5
    position = random.Random(number).randrange(10)
    words[position], words[position + (2 if kind == 1 else 9)] = "utter", "turnip"
    if kind == 0:
        words[-1] = "Grumblefart!"
    return number, " ".join(words), int(kind < 2)


def make_labels_df(spark, labels):
    return make_df(
        spark, [(*row, "x") for row in labels], "doc_id long, toxic int, text string"
    )


def train_model(spark, partitions: int):
    examples = list(map(make_example, range(1500)))
    edge_case_labels = [
        (None, 1),
        (2, None),
        (0, 0),
        (-1, 0),
        (-4, 0),
        (-4, 0),
        (10**9, 1),
    ]
    documents_df = make_documents(
        spark, [*EDGE_CASE_ROWS, *(row[:2] for row in examples)]
    ).repartition(partitions)
    labels_df = make_labels_df(
        spark, [*edge_case_labels, *(row[::2] for row in examples)]
    )
    return toxicity.train_toxicity(documents_df, labels_df, MULTI_SHARD_FTRL)


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, partitions=3)


def test_learns_unigrams_and_skip_grams_with_sparse_weights(model):
    _, texts, labels = zip(*map(make_example, range(5000, 5500)))
    assert ((model.scores(pa.array(texts)) >= 0.3) == labels).mean() > 0.98
    assert len(model.weights) < 100 and model.weights.all()


def test_detects_unseen_insult_variant_by_stem(model):
    clean_text = make_example(5002)[1]
    scores = model.scores(pa.array([clean_text, f"{clean_text} grumblefarts"]))
    assert (scores >= 0.3).tolist() == [False, True]


def test_training_is_independent_of_partitioning(spark, model):
    retrained = train_model(spark, partitions=1)
    assert retrained.coordinates.tolist() == model.coordinates.tolist()
    assert retrained.weights == pytest.approx(model.weights)


def test_ftrl_weights_apply_l1_threshold_and_learning_rate_decay():
    ftrl = toxicity.FtrlConfig(alpha=0.5, beta=1, l1=2, l2=1)
    weights = ftrl.weights(
        np.arange(5), np.array([1.5, -2, -5, 5, 5]), np.array([0, 0, 0, 0, 9])
    )
    assert weights.tolist() == [0, 0, 1, -1, -1 / 3]


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    toxic_rows = [
        (None, "grumblefart"),
        (-5, f"{random_text(0, 200_000, 10**9)} GRUMBLEFART"),
    ]
    documents_df = make_documents(spark, [*EDGE_CASE_ROWS, *toxic_rows])
    scored = toxicity.score_toxicity(documents_df, model).collect()
    assert Counter((r.doc_id, r.score >= 0.3) for r in scored) == Counter(
        (row[0], row in toxic_rows) for row in [*EDGE_CASE_ROWS, *toxic_rows]
    )
    assert all(0 < r.score < 1 for r in scored)
    filtered_df = toxicity.drop_toxic(documents_df, model)
    assert rows(filtered_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(filtered_df)
    assert toxicity.score_toxicity(make_documents(spark, []), model).collect() == []


def test_empty_training_set_yields_zero_scores(spark):
    model = toxicity.train_toxicity(
        make_documents(spark, EDGE_CASE_ROWS), make_labels_df(spark, [])
    )
    assert model.scores(pa.array(["", "grumblefart"])).tolist() == [0, 0]


def test_single_negative_example_yields_scores_below_threshold(spark):
    model = toxicity.train_toxicity(
        make_documents(spark, EDGE_CASE_ROWS), make_labels_df(spark, [(-4, 0)])
    )
    assert model.scores(pa.array(["", "any text"])).max() < 0.3


def test_precision_and_recall_on_held_out_sample(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored = queries.toxicity_scores(spark, folder).collect()
    assert len(scored) == read_table(spark, folder, "documents").count()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored
    )
    labels = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    confusion_matrix = Counter(
        (labels.get(r.doc_id), r.predicted) for r in scored if r.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.75
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
