"""Tests for churn labels, features, the train/test split and evaluation metrics."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import day, line, lines, measures, build_small_shop, transactions
from tests.compare import assert_same_rows
from tillwise.models import churn as churn_model
from tillwise.operators import campaigns, churn, churn_rule, evaluation, rfm
from tillwise.operators.cleaning import clean_lines
from tillwise.plans.materialize import create_small_df
from tillwise.schemas import DOUBLE, INT, schema
from tillwise.settings import Settings

LABELS_AND_SCORES = [
    (1, 0.9),
    (1, 0.7),
    (0, 0.7),
    (1, 0.5),
    (0, 0.4),
    (0, 0.2),
    (0, 0.1),
]


def _make_predictions_df(spark, rows):
    df = create_small_df(spark, rows, schema(label=INT, score=DOUBLE))
    return df.withColumn("guess", (df.score > 0.5).cast("int"))


def test_builds_feature_table_for_small_shop(spark):
    transactions_df = clean_lines(build_small_shop(spark))
    features_df = churn.build_feature_table(transactions_df)
    result_df = features_df.select("customer_id", *churn.FEATURES[3:], "churned")
    # The last purchases of customers 3 and 4 are a minute apart, on either side of the cutoff.
    expected = [
        (1, 4, 58.75, 3, 0),
        (2, 2, 30.0, 1, 1),
        (3, 2, 15.0, 2, 1),
        (4, 1, 40.0, 1, 0),
    ]
    assert_same_rows(result_df.where("customer_id <= 4"), expected)


@pytest.mark.parametrize(
    ("sizes", "places"),
    [
        ({0: 70, 1: 30}, {0: 14, 1: 6}),
        ({0: 4, 1: 7}, {0: 1, 1: 2}),
        ({0: 7, 1: 7}, {0: 2, 1: 1}),
        ({1: 15}, {1: 3}),
        ({}, {}),
    ],
)
def test_allocates_test_counts_by_largest_remainder(sizes, places):
    assert churn.allocate_test_counts(sizes, 0.2) == places


def test_stratified_split_is_exact_randomized_and_reproducible(spark, like_a_cluster):
    points = [(10, 1, 1)] * 700 + [(100, 1, 1)] * 301 + [(None, 1, 1)]
    customers_df = churn.with_churn_label(measures(spark, points))
    split_df = churn.with_split(customers_df)

    expected = [(0, "test", 141), (0, "train", 559), (1, "test", 60), (1, "train", 241)]
    assert_same_rows(
        split_df.groupBy("churned", "split").count(), [*expected, (None, None, 1)]
    )
    assert_same_rows(churn.with_split(customers_df.repartition(7)), split_df)
    held_out_df = split_df.where("split = 'test' AND churned = 0")
    assert held_out_df.agg(F.avg("customer_id")).first()[0] == pytest.approx(
        350, abs=50
    )
    assert churn.with_split(customers_df, seed=1).exceptAll(split_df).count() > 0


def test_classification_report(spark):
    expected = [
        ("0", 3 / 4, 3 / 4, 3 / 4, 4),
        ("1", 2 / 3, 2 / 3, 2 / 3, 3),
        ("accuracy", None, None, 5 / 7, 7),
        ("macro avg", 17 / 24, 17 / 24, 17 / 24, 7),
        ("weighted avg", 5 / 7, 5 / 7, 5 / 7, 7),
    ]
    report_df = evaluation.classification_report(
        _make_predictions_df(spark, LABELS_AND_SCORES), "label", "guess"
    )
    assert_same_rows(report_df, expected)


def test_missing_class_has_zero_metrics_and_null_auc(spark):
    single_class_df = _make_predictions_df(spark, [(0, 0.1), (0, 0.2)])
    report_df = evaluation.classification_report(single_class_df, "label", "guess")
    assert_same_rows(report_df.where("label = '1'"), [("1", 0.0, 0.0, 0.0, 0)])
    assert evaluation.roc_auc(
        single_class_df, "label", {"auc": F.col("score")}
    ).first() == (0, 2, None)


def test_auc_matches_brute_force_with_tied_scores(spark, like_a_cluster):
    rng = np.random.default_rng(6)
    scores = np.round(rng.random(600) ** 3, 2)
    labels = (rng.random(600) < scores + 0.1).astype(int)
    predictions_df = _make_predictions_df(spark, [*zip(labels, scores), (None, 0.5)])
    result_df = evaluation.roc_auc(
        predictions_df, "label", {"high": F.col("score"), "low": -F.col("score")}
    )
    expected_auc = brute_force.auc(labels, scores)
    assert_same_rows(
        result_df, [(labels.sum(), 600 - labels.sum(), expected_auc, 1 - expected_auc)]
    )


def test_gains_table_compares_scores_with_outcomes_by_group(spark, like_a_cluster):
    predictions_df = _make_predictions_df(
        spark, [*LABELS_AND_SCORES[:6], (1, None)]
    ).withColumn("key", -F.col("label"))
    expected = [
        (1, 2, 2, 0.8, 1.0, 2 / 3),
        (2, 2, 1, 0.6, 0.5, 1.0),
        (3, 2, 0, 0.3, 0.0, 1.0),
    ]
    assert_same_rows(
        evaluation.gains_table(predictions_df, "label", "score", "key", groups=3),
        expected,
    )


def test_top_churn_risks_are_ranked_before_rounding(spark):
    probability = F.get(
        F.lit([0.9001, 0.9004, None, 0.0625, 0.0625]), F.col("customer_id").cast("int")
    )
    predictions_df = measures(spark, [(1, 1, 1)] * 5).withColumn(
        "churn_probability", probability
    )
    top_risks_df = campaigns.top_churn_risks(predictions_df, 3)
    result_df = top_risks_df.select("risk_rank", "customer_id", "churn_probability")
    assert_same_rows(result_df, [(1, 1, 0.9), (2, 0, 0.9), (3, 3, 0.062)])


def test_outcome_counts_only_repeat_purchases_within_horizon(spark):
    past_lines = [line(customer_id, day(0)) for customer_id in range(1, 5)] + [
        line(5, None)
    ]
    after_horizon = day(90) + timedelta.resolution
    future_lines = [
        line(1, day(0)),
        line(2, day(90)),
        line(3, after_horizon),
        line(4, day(5), quantity=-1),
    ]
    customers_df = rfm.compute_customer_metrics(transactions(spark, past_lines))
    outcomes_df = churn_rule.with_outcome(customers_df, lines(spark, future_lines * 2))
    result_df = outcomes_df.select("customer_id", "stayed_away")
    assert_same_rows(result_df, [(1, 1), (2, 0), (3, 1), (4, 1)])


def test_reorder_gaps_count_calendar_days_between_purchase_days(spark):
    timestamps = [day(0.1), day(0.9), day(1.1), day(2), day(9), None]
    gaps_df = churn_rule.count_reorder_gaps(
        transactions(spark, [line(1, ts) for ts in timestamps])
    )
    assert_same_rows(gaps_df, [(1, 2, 1, 2 / 3), (7, 1, 1, 1.0)])


def test_forecast_features_do_not_leak_data_after_cutoff(spark):
    past_lines = [line(1, day(0)), line(2, day(10)), line(3, day(5))]
    future_lines = [
        line(1, day(100), "I2", price=500),
        line(3, None, price=500),
        line(4, day(11)),
    ]
    transactions_df = transactions(spark, past_lines + future_lines)
    current_metrics_df = rfm.compute_customer_metrics(transactions_df)
    features_df = churn_model.train_forecast(
        transactions_df, current_metrics_df, Settings(trees=2)
    ).customers
    result_df = features_df.select(
        "customer_id", "r_score", "line_count", "avg_line_value", "churned"
    )
    assert_same_rows(
        result_df, [(1, 1, 1, 1.0, 0), (2, 5, 1, 1.0, 1), (3, 3, 1, 1.0, 1)]
    )
