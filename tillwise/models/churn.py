"""Two random forest churn models: one classifies current churn, the other forecasts it.

The label is a threshold on recency and the recency score is a feature, so the first model has
target leakage. It can rank customers, but its accuracy does not measure forecasting performance.
The second is trained on point-in-time features from before the inactivity window.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import days, timestamp_literal
from tillwise.functions.numbers import as_double
from tillwise.models.forest import Forest
from tillwise.operators import churn, evaluation, rfm
from tillwise.plans.materialize import checkpoint
from tillwise.schemas import METRICS
from tillwise.settings import DEFAULTS, Settings


class TrainingResult(NamedTuple):
    """A fitted forest and its materialized feature table, including the train/test `split`."""

    forest: Forest
    customers: DataFrame

    def predictions(self) -> DataFrame:
        """Score all customers, including the training set, and checkpoint the result."""
        return checkpoint(score(self.forest, self.customers))


def train(
    features: DataFrame,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] = churn.FEATURES,
) -> TrainingResult:
    """Split a materialized feature table and fit a forest on the training set's `columns`."""
    customers = churn.with_split(features, settings.test_share, settings.seed)
    train_df = customers.where(F.col("split") == churn.TRAIN)
    forest = Forest.fit(train_df, columns, "churned", "customer_id", settings)
    return TrainingResult(forest, customers)


def score(forest: Forest, features: DataFrame) -> DataFrame:
    """Add `churn_prediction` and `churn_probability` to a feature table."""
    probability = F.col("churn_probability")
    return forest.predict(features, "churn_probability").select(
        *features.columns,
        (probability > 0.5).cast("int").alias("churn_prediction"),
        probability
    )


def holdout_report(predictions: DataFrame) -> DataFrame:
    """Compute the classification report on the holdout set."""
    return evaluation.classification_report(
        _filter_holdout(predictions), "churned", "churn_prediction"
    )


def holdout_auc(predictions: DataFrame) -> DataFrame:
    """Compute holdout ROC-AUC for the model and for a baseline using only the recency score."""
    scores = {"roc_auc": F.col("churn_probability"), "baseline_auc": -F.col("r_score")}
    return evaluation.roc_auc(_filter_holdout(predictions), "churned", scores)


def holdout_gains(predictions: DataFrame) -> DataFrame:
    """Compute predicted and observed churn per decile of the holdout set, highest risk first."""
    test_df = _filter_holdout(predictions)
    return evaluation.gains_table(
        test_df, "churned", "churn_probability", "customer_id"
    )


def train_forecast(
    transactions: DataFrame, metrics: DataFrame, settings: Settings = DEFAULTS
) -> TrainingResult:
    """Train a model to predict current churn labels from features as of one churn period ago.

    `metrics` holds each customer's current `last_ts` and `recency`, used only for labelling.
    """
    cutoff = timestamp_literal(rfm.get_latest_purchase_ts(metrics)) - days(
        settings.churn_days
    )
    history = transactions.where(F.col("invoice_ts") <= cutoff)
    labels = churn.with_churn_label(metrics, settings.churn_days).select(
        "customer_id", "churned"
    )
    features_at_cutoff = churn.build_feature_table(history).drop("churned")
    return train(checkpoint(features_at_cutoff.join(labels, "customer_id")), settings)


def forecast_active(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast churn probability and spend at risk for customers who have not churned."""
    customers = churn.compute_rfm_with_behaviour(transactions)
    training = train_forecast(transactions, customers, settings)
    active = churn.with_features(customers, settings.churn_days).where(
        F.col("churned") == 0
    )
    spend_at_risk = as_double("monetary") * F.col("churn_probability")
    return score(training.forest, active).select(
        *METRICS.names, "churn_probability", spend_at_risk.alias("spend_at_risk")
    )


def _filter_holdout(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("split") == churn.TEST)
