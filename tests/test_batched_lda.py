"""Test that batched LDA reproduces MLlib's model without running MLlib's training iterations."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import IDF, HashingTF

from linkreel import cluster
from linkreel.models import batched_lda, topics
from tests.support import make_df


@pytest.mark.parametrize(("videos", "parts"), [(2, 3), (300, 20)])
def test_model_matches_mllib(spark, tmp_path, videos, parts):
    rng = random.Random(5)
    lengths = [0, 20_000, *rng.choices([0, 1, 5, 40], k=videos - 2)]
    documents = [
        (n, ["the", *(f"{n % 3}-{rng.randrange(30 * length)}" for _ in range(length))])
        for n, length in enumerate(lengths)
    ]
    words_df = make_df(spark, documents, "id long, words array<string>").repartition(
        parts, "id"
    )
    hashing_tf = HashingTF(numFeatures=1 << 15, inputCol="words", outputCol="counts")
    counts_df = hashing_tf.transform(cluster.checkpoint(words_df))
    tfidf_df = (
        IDF(inputCol="counts", outputCol="features").fit(counts_df).transform(counts_df)
    )
    lda = LDA(k=3, maxIter=4, subsamplingRate=1.0, learningOffset=1.0, seed=0)

    batched_lda.fit(lda, tfidf_df).save(str(tmp_path / "model"))
    actual = LocalLDAModel.load(str(tmp_path / "model"))
    expected = lda.fit(tfidf_df)
    assert (actual.getK(), actual.getMaxIter(), actual.getSeed()) == (3, 4, 0)
    for getter in (LocalLDAModel.topicsMatrix, LocalLDAModel.estimatedDocConcentration):
        np.testing.assert_allclose(
            getter(actual).toArray(), getter(expected).toArray(), rtol=1e-8
        )


def test_topic_fitting_runs_no_mllib_iterations(spark, monkeypatch):
    max_iters, original_fit = [], LDA._fit
    monkeypatch.setattr(
        LDA,
        "_fit",
        lambda lda, df: max_iters.append(lda.getMaxIter()) or original_fit(lda, df),
    )
    schema = "video_id string, title string, description string, tags array<string>"
    videos_df = make_df(
        spark, [(word, word, None, None) for word in ("cat", "car", "cab")], schema
    )
    assert (
        topics.fit_topic_distributions(videos_df, 2, features=64, passes=2).count() == 6
    )
    assert not any(max_iters)
