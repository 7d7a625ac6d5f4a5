"""Stage 4: build churn predictions and feature importances from the transactions and RFM tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import OutdatedResultError
from tillwise.jobs.reports import Report, collect_as_dicts, collect_as_dict
from tillwise.models import churn as churn_model
from tillwise.models.forest import Forest
from tillwise.operators import churn
from tillwise.plans.concurrency import run_concurrently
from tillwise.plans.materialize import checkpoint
from tillwise.plans.sizing import small_tasks
from tillwise.settings import DEFAULTS, Settings
from tillwise.sources.results import (
    IMPORTANCE,
    PREDICTIONS,
    RFM,
    TRANSACTIONS,
    ResultStore,
)

MODEL_FOLDER = "models/churn"


def run(store: ResultStore, settings: Settings = DEFAULTS) -> Report:
    """Train, evaluate and save the churn model, and write a prediction for every customer."""
    transactions = store.read(TRANSACTIONS)
    rfm = store.read(RFM)
    if not store.is_current(RFM):
        raise OutdatedResultError(
            "The transactions have changed. Run the rfm stage first."
        )
    customers = rfm.join(
        churn.compute_behaviour_features(transactions), "customer_id", "left"
    )
    with small_tasks(transactions):
        features = checkpoint(
            churn.with_features(customers, settings.churn_days, ["last_ts"])
        )
    training = churn_model.train(features, settings)
    forest = training.forest
    predictions = training.predictions()
    last_date = features.agg(F.to_date(F.max("last_ts")).alias("last_date"))
    report, metrics, *_ = run_concurrently(
        store.spark,
        lambda: collect_as_dict(last_date)
        | collect_as_dict(churn.summarise(rfm, settings.churn_days)),
        lambda: evaluate(predictions),
        lambda: forest.save(store.path(MODEL_FOLDER)),
        lambda: store.write(
            IMPORTANCE, forest.importances().coalesce(1), settings=settings
        ),
    )
    # Write the predictions last so the stage is never considered complete without a saved model.
    store.write(
        PREDICTIONS, predictions.select(PREDICTIONS.schema.names), settings=settings
    )
    return store.write_report("churn", report | metrics)


def evaluate(predictions: DataFrame) -> Report:
    """Compute the holdout ROC-AUC and classification report from materialized predictions."""
    auc_metrics, class_metrics = run_concurrently(
        predictions.sparkSession,
        lambda: collect_as_dict(churn_model.holdout_auc(predictions)),
        lambda: collect_as_dicts(churn_model.holdout_report(predictions)),
    )
    return {**auc_metrics, "classification_report": class_metrics}


def rescore(
    store: ResultStore, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the customers in newer `transactions` with the saved model and publish the result."""
    forest = Forest.load(store.spark, store.path(MODEL_FOLDER))
    features = churn.build_feature_table(transactions, settings.churn_days)
    scored = churn_model.score(
        forest, features.select("customer_id", *churn.FEATURES, "churned")
    )
    return store.publish("rescored_predictions", scored)
