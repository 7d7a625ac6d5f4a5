"""Tests for random forest training, holdout evaluation and feature drift."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import generate_long_tailed_points, measures
from tests.compare import assert_same_rows, collect_rows
from tillwise.errors import MissingColumnsError, MissingResultError
from tillwise.models.drift import compute_bin_edges, feature_drift
from tillwise.models.forest import Forest
from tillwise.operators.quintiles import score_customers
from tillwise.plans.materialize import create_small_df
from tillwise.schemas import DIMENSIONS, DOUBLE, INT, schema
from tillwise.settings import Settings

FEATURES = ["strong", "weak", "noise", "step"]


@pytest.fixture(scope="module")
def examples(spark):
    """Synthetic dataset with noisy labels, one strong predictor and one weak predictor."""
    rng = np.random.default_rng(2)
    values = np.column_stack([rng.normal(size=(2000, 3)), rng.integers(1, 6, 2000)])
    labels = 3 * values[:, 0] + values[:, 1] + rng.logistic(size=2000) > 0
    rows = [(i, int(label), *row) for i, (label, row) in enumerate(zip(labels, values))]
    return create_small_df(
        spark, rows, schema(id=INT, label=INT, **dict.fromkeys(FEATURES, DOUBLE))
    )


@pytest.fixture(scope="module")
def forest(examples):
    return _fit(examples.where("id < 1000"))


def _fit(df, trees=40):
    return Forest.fit(
        df, FEATURES, "label", "id", Settings(trees=trees, max_training_rows=800)
    )


def test_holdout_auc_and_feature_importance_order(examples, forest):
    scored = forest.predict(examples.where("id >= 1000")).toPandas()
    assert (
        len(scored) == 1000 and brute_force.auc(scored.label, scored.probability) > 0.85
    )
    importances = dict(forest.importances().select("feature", "importance").collect())
    assert list(importances)[:2] == ["strong", "weak"]
    assert sum(importances.values()) == pytest.approx(1)
    assert (forest.model.getNumTrees, forest.model.getMaxDepth()) == (40, 30)


def test_training_sample_is_capped_and_stratified(examples, monkeypatch):
    train_dfs = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: train_dfs.append(args[1]) or original_fit(*args),
    )
    _fit(examples.withColumn("label", (F.col("id") < 200).cast("int")), trees=1)
    assert_same_rows(train_dfs[0].groupBy("label").count(), [(0.0, 720), (1.0, 80)])


def test_training_is_independent_of_partitioning(examples, forest, like_a_cluster):
    refitted = _fit(examples.where("id < 1000").repartition(7))
    assert sorted(collect_rows(refitted.predict(examples))) == sorted(
        collect_rows(forest.predict(examples))
    )


def test_save_and_load_preserves_predictions(spark, examples, forest, tmp_path):
    with pytest.raises(MissingResultError, match="Run the churn stage first"):
        Forest.load(spark, str(tmp_path))
    _fit(examples.where("false")).save(str(tmp_path))
    assert Forest.load(spark, str(tmp_path)).model is None
    forest.save(str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    assert_same_rows(loaded.predict(examples), forest.predict(examples))
    with pytest.raises(MissingColumnsError, match="weak"):
        loaded.predict(examples.drop("weak"))


def test_predict_scores_out_of_range_values_and_propagates_nulls(spark, forest):
    rows = [(-1e9, -1e9, 0.0, 0.0), (1e9, 1e9, 0.0, 9.0), (None, 0.0, 0.0, 1.0)]
    df = create_small_df(spark, rows, schema(**dict.fromkeys(FEATURES, DOUBLE)))
    probabilities = dict(forest.predict(df).select("strong", "probability").collect())
    assert (
        probabilities[-1e9] < 0.2
        and probabilities[1e9] > 0.8
        and probabilities[None] is None
    )


@pytest.mark.parametrize(
    ("training", "expected"), [("label = 1", 1.0), ("label = 0", 0.0), ("false", 0.0)]
)
def test_single_class_or_empty_training_set_predicts_constant(
    examples, training, expected
):
    forest = _fit(examples.where(training), trees=3)
    assert_same_rows(
        forest.predict(examples).select("probability").distinct(), [(expected,)]
    )
    assert forest.importances().agg(F.max("importance")).first()[0] == 0


def test_drift_bins_have_similar_counts(examples):
    edges = compute_bin_edges(examples, ["strong"])["strong"]
    counts = np.histogram(examples.toPandas().strong, [-np.inf, *edges, np.inf])[0]
    assert len(counts) == 10 and max(counts) < 1.5 * min(counts)


def test_detects_recency_drift_when_quintile_scores_are_unchanged(spark):
    points = generate_long_tailed_points(1000)
    before, after = (
        score_customers(measures(spark, points * [scale, 1, 1])) for scale in (1, 2)
    )
    drift = feature_drift(before, after, ["r_score", *DIMENSIONS])
    assert_same_rows(
        drift.where("stability_index > 0.25").select("feature"), [("recency",)]
    )


def test_drift_matches_reference_population_stability_index(examples):
    before = examples.where("id < 1000").withColumn("noise", F.lit(1.0))
    shift = {
        "strong": F.col("strong") + 2,
        "weak": F.when(F.col("id") % 9 > 0, F.col("weak")),
    }
    after = examples.where("id >= 1000").withColumns(shift)
    pandas_dfs = [df.toPandas().dropna() for df in (before, after)]
    expected = []
    for name, edges in compute_bin_edges(before, FEATURES).items():
        counts = [
            np.histogram(pdf[name], [-np.inf, *edges, np.inf])[0] + 0.5
            for pdf in pandas_dfs
        ]
        dist_before, dist_after = (count / count.sum() for count in counts)
        psi = ((dist_after - dist_before) * np.log(dist_after / dist_before)).sum()
        expected.append((name, *[pdf[name].mean() for pdf in pandas_dfs], psi))

    assert_same_rows(feature_drift(before, after, FEATURES), expected)
    assert [row[0] for row in expected if row[3] > 0.25] == ["strong"]
