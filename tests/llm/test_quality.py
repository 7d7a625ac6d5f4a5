"""Tests for the quality classifier's held-out accuracy and SVM solver convergence."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tillwise.llm import quality, queries
from tillwise.llm.arrays import Ragged
from tillwise.llm.ngram_features import NUM_FEATURES
from tillwise.llm.quality import QualityModel, TrainingConfig

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.quality_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    labels, predicted = np.array(
        collect_rows(scored_df.where("held_out").select("quality", "predicted"))
    ).T
    assert predicted[labels == 1].mean() > 0.98 and predicted[labels == 0].mean() < 0.1


def test_learns_word_order_from_bounded_sample_and_scores_full_text(spark):
    rng = random.Random(13)
    texts = [
        f"{corpora.random_text(rng, 8)} {['now buy', 'buy now'][i % 2]} ok"
        for i in range(600)
    ]
    labels_df = corpora.create_stored_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(500)], LABELS_SCHEMA
    )
    padding = corpora.random_text(rng, 2) + " " * 400_000
    documents_df = corpora.documents(
        spark, [*texts, f"{padding} now buy ok", f"{padding} buy now ok"]
    )
    scored_df = QualityModel.fit(
        documents_df, labels_df, TrainingConfig(max_rows=150)
    ).score(documents_df)
    unlabelled_df = scored_df.where("doc_id >= 500").select("doc_id", "predicted")
    assert_same_rows(
        unlabelled_df, [(doc_id, doc_id % 2) for doc_id in range(500, 602)]
    )


def test_training_sample_respects_max_rows_with_duplicate_ids(spark, monkeypatch):
    rng, sample_sizes = random.Random(15), []
    rows = [
        (i % 4, f"{corpora.random_text(rng, 8)} {['bad', 'good'][i % 2]}")
        for i in range(400)
    ]
    documents_df = corpora.create_stored_df(spark, rows, "doc_id long, text string")
    labels_df = corpora.create_stored_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(4)], LABELS_SCHEMA
    )
    sample_examples = quality._examples

    def sample_and_count(*args):
        examples_df = sample_examples(*args)
        sample_sizes.append(examples_df.count())
        return examples_df

    monkeypatch.setattr(quality, "_examples", sample_and_count)
    model = QualityModel.fit(documents_df, labels_df, TrainingConfig(max_rows=60))
    assert sample_sizes == [60]
    assert_same_rows(model.keep_good(documents_df), rows[1::2])


def test_block_coordinate_descent_minimizes_hinge_loss(spark):
    rng = np.random.default_rng(14)
    feature_mask = rng.random((240, 12)) < 0.4
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[:12] = rng.normal(size=12)
    signs = np.sign(feature_mask @ ratios[:12] + rng.normal(size=240))
    features = [np.flatnonzero(row).tolist() for row in feature_mask]
    inputs = np.column_stack([np.zeros(feature_mask.shape), np.ones(240)])
    inputs[:, :12][feature_mask] = quality._normalize_features(
        Ragged.from_arrow(pa.array(features)), ratios
    )

    def compute_loss(weights):
        return (
            weights @ weights / 2 + np.maximum(1 - signs * (inputs @ weights), 0).sum()
        )

    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights
            - (signs * (signs * (inputs @ reference_weights) < 1)) @ inputs
        ) / step
    schema = "example long, sign double, features array<int>"
    examples_df = corpora.create_stored_df(
        spark, zip(range(240), signs, features), schema
    )
    weights = quality._fit_svm_dual(examples_df, ratios, TrainingConfig(tolerance=1e-4))
    assert compute_loss(np.append(weights[:12], weights[-1])) == pytest.approx(
        compute_loss(reference_weights), rel=0.02
    )


@pytest.mark.parametrize("known, predicted", [([], 1), ([1] * 30, 1), ([0] * 30, 0)])
def test_handles_edge_case_rows_with_no_labels_or_single_class(spark, known, predicted):
    rows = [(doc_id, "some text", "x") for doc_id in range(30)]
    rows += [
        (0, "some text", "x"),
        (None, None, None),
        (40, "", "x"),
        (41, " ", "x"),
        (42, "b", "x"),
    ]
    documents_df = corpora.create_stored_df(
        spark, rows, "doc_id long, text string, score string"
    )
    ignored_labels = [(None, 0), (40, None), (41, 7), (42, 0), (42, 1), (99, 0)]
    model = QualityModel.fit(
        documents_df,
        corpora.create_stored_df(
            spark, [*enumerate(known), *ignored_labels], LABELS_SCHEMA
        ),
    )
    scored_df = model.score(documents_df)
    assert_same_rows(scored_df.drop("score"), [(*row[:2], predicted) for row in rows])
    assert scored_df.where(F.col("score").between(0, 1)).count() == len(rows)
    assert_same_rows(model.keep_good(documents_df), rows * predicted)


@pytest.mark.parametrize("known", [0, NUM_FEATURES // 4])
def test_save_and_load_preserves_scores_and_rejects_overwrite(spark, tmp_path, known):
    ratios = np.zeros(NUM_FEATURES, np.float32)
    weights = np.full(NUM_FEATURES + 1, 0.25)
    ratios[:known], weights[:known] = np.random.default_rng(16).normal(size=(2, known))
    model = QualityModel(ratios, weights, (2.0, -0.5))
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    documents_df = corpora.documents(
        spark, [None, corpora.random_text(random.Random(16), 50)]
    )
    loaded_model = QualityModel.load(spark, model_dir)
    assert sorted(collect_rows(loaded_model.score(documents_df))) == sorted(
        collect_rows(model.score(documents_df))
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(spark, model_dir)


def test_empty_input(spark):
    documents_df = corpora.documents(spark, [])
    model = QualityModel.fit(
        documents_df, corpora.create_stored_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert collect_rows(model.score(documents_df)) == []
