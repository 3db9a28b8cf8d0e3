"""Tests for model quality, absence of label leakage and inference from saved models."""

import random
import re
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.functions.urls import LinkRules
from linkreel.inputs import Inputs
from linkreel.models import availability, naive_bayes, text_labels, topics
from linkreel.models.metrics import read_metrics
from tests.support import (
    multiset,
    make_df,
    make_video_record,
    make_link,
    get_executed_plan,
    rows,
    write_snapshot,
)

EXAMPLE_SCHEMA = "video_id string, label string, features array<string>"


def fit_and_predict(train_df, test_df):
    predictions = naive_bayes.predict(naive_bayes.fit(train_df), test_df).collect()
    return {row.video_id: (row.prediction, row.confidence) for row in predictions}


def test_leave_one_out_prediction_matches_training_without_video(spark):
    rng = random.Random(2)
    labels = rng.choices(["a", "b", "", None], k=30)
    train_rows = [
        (f"v{n}", label, rng.sample("pqrstu", 3)) for n, label in enumerate(labels)
    ]
    holdout_df = make_df(spark, [("probe", None, ["p", "q", "own"])], EXAMPLE_SCHEMA)
    label, confidence = fit_and_predict(
        make_df(spark, train_rows, EXAMPLE_SCHEMA), holdout_df
    )["probe"]
    for probe_label in ("a", "unique"):
        examples_df = make_df(
            spark,
            [*train_rows, ("probe", probe_label, ["p", "q", "own"])],
            EXAMPLE_SCHEMA,
        )
        assert fit_and_predict(examples_df, examples_df)["probe"] == (
            label,
            pytest.approx(confidence),
        )


def test_prediction_is_null_only_without_other_labelled_videos(spark):
    examples_df = make_df(
        spark, [("labelled", "a", ["p"]), ("blank", None, [])], EXAMPLE_SCHEMA
    )
    assert fit_and_predict(examples_df, examples_df) == {
        "labelled": (None, None),
        "blank": ("a", 1.0),
    }


def test_scoring_scales_task_count_and_partitions_by_video_id(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(3)
    videos = [(f"v{n}", rng.choice("abc"), rng.sample("pqrstu", 3)) for n in range(110)]
    examples_df = make_df(spark, videos, EXAMPLE_SCHEMA)
    expected = fit_and_predict(examples_df, examples_df)
    monkeypatch.setattr(cluster, "ROWS_PER_TASK", 40)
    predictions_df = naive_bayes.predict(naive_bayes.fit(examples_df), examples_df)
    actual = {
        r.video_id: (r.prediction, pytest.approx(r.confidence))
        for r in predictions_df.collect()
    }
    assert actual == expected
    plan = re.sub(r"#\d+L?", "", get_executed_plan(predictions_df))
    assert "hashpartitioning(feature, own, salt, 11)" in plan
    assert "hashpartitioning(video_id, 11)" in plan
    assert "hashpartitioning(video_id, label" not in plan


def test_sample_category_model_beats_majority_class_baseline(spark, sample, tmp_path):
    model_path = str(tmp_path / "model")
    predictions = text_labels.predict_category(spark, sample, model_path).collect()
    label_counts = Counter(
        row.category_id for row in predictions if row.category_id is not None
    )
    accuracy = (
        sum(row.category_id == row.predicted_category for row in predictions)
        / label_counts.total()
    )
    assert accuracy > max(label_counts.values()) / label_counts.total() + 0.3
    assert all(
        row.predicted_category in label_counts and 0 < row.confidence <= 1
        for row in predictions
    )
    expected_metrics = {"labelled": label_counts.total(), "accuracy": accuracy}
    assert read_metrics(spark, model_path) == pytest.approx(expected_metrics)


def test_sample_language_model_is_accurate_and_classifies_new_videos(
    spark, sample, tmp_path
):
    model_path = str(tmp_path / "model")
    predictions_df = text_labels.infer_audio_language(spark, sample, model_path)
    labelled_df = predictions_df.dropna(subset="declared_language")
    correct_df = labelled_df.filter("declared_language = predicted_language")
    assert correct_df.count() > 0.9 * labelled_df.count()
    schema = "video_id string, title string, description string, audio_language string"
    unseen_df = text_labels.build_language_examples(
        make_df(spark, [("new", "НОВОЕ ВИДЕО", None, "en")], schema)
    )
    assert text_labels.predict_new(unseen_df, model_path).first().prediction == "ru"


@pytest.fixture(scope="module")
def risks(spark, sample, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("risks") / "model")
    return (
        availability.predict_unavailable(spark, sample, model_path).collect(),
        model_path,
    )


def test_sample_risk_scores_rank_tombstones_higher_and_are_calibrated(spark, risks):
    predictions, model_path = risks
    positive_scores = [row.risk for row in predictions if row.is_tombstone]
    negative_scores = [row.risk for row in predictions if row.is_tombstone is False]
    auc = (
        sum((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        / len(positive_scores)
        / len(negative_scores)
    )
    assert auc > 0.65
    assert (
        abs(sum(positive_scores + negative_scores) - len(positive_scores))
        / len(positive_scores + negative_scores)
        <= 0.03
    )
    assert read_metrics(spark, model_path)["auc"] == pytest.approx(auc, abs=0.01)


def test_saved_model_reproduces_scores_for_pending_videos(spark, sample, risks):
    predictions, model_path = risks
    mentions_df = Inputs.open(spark, sample).mentions()
    saved_model_scores = dict(
        availability.score_pending(mentions_df, LinkRules(), model_path).collect()
    )
    pending_scores = {
        row.video_id: row.risk for row in predictions if row.is_tombstone is None
    }
    assert pending_scores == pytest.approx(
        {video_id: saved_model_scores[video_id] for video_id in pending_scores}
    )


def test_risk_score_does_not_depend_on_own_label(spark, sample, risks, tmp_path):
    probe = min(row for row in risks[0] if row.is_tombstone)
    inputs = Inputs.open(spark, sample)
    is_probe = F.col("video_id") == probe.video_id
    flipped_df = inputs.current().withColumn(
        "is_tombstone", F.col("is_tombstone") & ~is_probe
    )
    rescored_df = availability.train(
        inputs.mentions(), flipped_df, LinkRules(), str(tmp_path / "model")
    )
    assert rescored_df.filter(is_probe).first()[1:] == (
        False,
        pytest.approx(probe.risk),
    )


def test_risk_model_trains_without_tombstones(spark, tmp_path):
    links = [make_link(1, "a"), make_link(2, "")]
    snapshot_dir = write_snapshot(
        tmp_path, validated_links=links, primary_snippets=[make_video_record("a")]
    )
    predictions_df = availability.predict_unavailable(spark, snapshot_dir)
    assert rows(predictions_df.filter("risk BETWEEN 0 AND 1").drop("risk")) == multiset(
        ("a", False), ("", None)
    )


@pytest.mark.parametrize("per_theme", [40, 400, 4000])
def test_topic_model_separates_videos_by_vocabulary(spark, tmp_path, per_theme):
    rng = random.Random(4)
    videos = [
        (f"{theme}{n}", " ".join(f"the {theme}{rng.randrange(12)}" for _ in range(15)))
        for theme in ("cat", "car")
        for n in range(per_theme)
    ]
    video_records = [
        make_video_record(video_id, description=description, tags=[None])
        for video_id, description in videos
    ]
    snapshot_dir = write_snapshot(
        tmp_path / "tables",
        primary_snippets=[*video_records, make_video_record("blank")],
    )
    model_path = str(tmp_path / "model")
    topic_weights_df = topics.video_topics(
        spark, snapshot_dir, topics=2, model_path=model_path
    )
    weight_totals = dict(topic_weights_df.groupBy("video_id").sum("weight").collect())
    assert weight_totals == pytest.approx(
        dict.fromkeys([*(video[0] for video in videos), "blank"], 1.0)
    )
    dominant_topics = topic_weights_df.filter("is_main").collect()
    assert len(dominant_topics) == len(videos)
    assert all(
        {word[:3] for word in r.leading_words.split()} == {r.video_id[:3]}
        for r in dominant_topics
    )
    assert len(PipelineModel.load(model_path).stages) == 3
