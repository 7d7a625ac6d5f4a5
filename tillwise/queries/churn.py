"""Queries for churn rates, cutoff validation and churn prediction models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import timestamp_literal
from tillwise.jobs import churn as churn_stage
from tillwise.models import churn as churn_model
from tillwise.models.drift import feature_drift
from tillwise.operators import campaigns, churn, churn_rule, evaluation, history, rfm
from tillwise.plans.concurrency import run_concurrently
from tillwise.queries import common
from tillwise.queries.common import query
from tillwise.schemas import DIMENSIONS

BREAKDOWNS = ("country", "cohort_month", "segment", "f_score", "m_score")


@query
def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's RFM scores, behavioural features and 90-day churn label."""
    return churn.build_feature_table(common.transactions(spark, data_dir))


@query
def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall churn rate, customer count, cutoff and latest purchase date."""
    recency_df = _load_recency(spark, data_dir)
    last_date = F.to_date(timestamp_literal(rfm.get_latest_purchase_ts(recency_df)))
    return churn.summarise(recency_df).withColumn("last_date", last_date)


@query
def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 80/20 train/test split of labelled customers, stratified by label."""
    split_df = churn.with_split(churn.with_churn_label(_load_recency(spark, data_dir)))
    return split_df.select("customer_id", "churned", "split").dropna(subset="churned")


@query
def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six churn features by random forest feature importance."""
    return _train_churn_model(spark, data_dir).forest.importances()


@query
def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the churn model's precision, recall and F1 on the holdout set."""
    return churn_model.holdout_report(_train_churn_model(spark, data_dir).predictions())


@query
def churn_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn model's holdout ROC-AUC with a recency-score baseline."""
    return churn_model.holdout_auc(_train_churn_model(spark, data_dir).predictions())


@query
def top_churn_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 customers with the highest predicted churn probability."""
    return campaigns.top_churn_risks(_train_churn_model(spark, data_dir).predictions())


@query
def churn_rescore_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore customers after applying the feed, using a model trained and saved before it."""
    store = common.create_result_store(spark)
    _train_churn_model(spark, data_dir).forest.save(
        store.path(churn_stage.MODEL_FOLDER)
    )
    return churn_stage.rescore(store, common.transactions_with_feed(spark, data_dir))


@query
def churn_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn feature drift after applying the feed, to indicate when to retrain.

    The rank-based RFM scores stay uniformly distributed, so their raw metrics are also reported.
    """
    baseline_df, current_df = run_concurrently(
        spark,
        lambda: churn.build_feature_table(common.transactions(spark, data_dir)),
        lambda: churn.build_feature_table(
            common.transactions_with_feed(spark, data_dir)
        ),
    )
    return feature_drift(baseline_df, current_df, [*churn.FEATURES, *DIMENSIONS])


@query
def churn_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast model on features from before the label window to avoid leakage."""
    predictions = _train_forecast_model(spark, data_dir).predictions()
    common.create_result_store(spark).write_report(
        "forecast", churn_stage.evaluate(predictions)
    )
    return predictions.select(
        "customer_id", "r_score", "churned", "split", "churn_probability"
    )


@query
def churn_forecast_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn by risk decile, with gains for campaign targeting."""
    return churn_model.holdout_gains(
        _train_forecast_model(spark, data_dir).predictions()
    )


@query
def churn_forecast_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 90-day churn probability and spend at risk for each active customer."""
    return churn_model.forecast_active(common.transactions(spark, data_dir))


@query
def churn_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn feature's univariate ROC-AUC to detect target leakage."""
    return churn.compute_feature_auc(common.transactions(spark, data_dir))


@query
def churn_label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 90-day churn label against customer activity in the next 90 days."""
    outcomes = churn.with_churn_label(_load_outcomes(spark, data_dir))
    return evaluation.classification_report(outcomes, "stayed_away", "churned")


@query
def churn_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and true and false positive rates for every candidate cutoff."""
    return churn_rule.sweep_cutoffs(_load_outcomes(spark, data_dir))


@query
def reorder_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days between a customer's consecutive purchase dates."""
    return churn_rule.count_reorder_gaps(common.transactions(spark, data_dir))


@query
def churn_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and churned spend by country, cohort, segment and score."""
    return churn.summarise_by_dimension(
        common.customer_profiles(spark, data_dir, top_product=False), BREAKDOWNS
    )


@query
def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly churn rate, with counts of newly churned and reactivated customers."""
    monthly_metrics = history.compute_monthly_metrics(
        common.transactions(spark, data_dir)
    )
    return history.churn_trend(churn.with_churn_label(monthly_metrics))


def _load_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.compute_recency(common.transactions(spark, data_dir))


def _train_churn_model(
    spark: SparkSession, data_dir: str
) -> churn_model.TrainingResult:
    return churn_model.train(
        churn.build_feature_table(common.transactions(spark, data_dir))
    )


def _train_forecast_model(
    spark: SparkSession, data_dir: str
) -> churn_model.TrainingResult:
    transactions = common.transactions(spark, data_dir)
    return churn_model.train_forecast(transactions, rfm.compute_recency(transactions))


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_df = common.invoice_feed(spark, data_dir)
    return churn_rule.with_outcome(_load_recency(spark, data_dir), feed_df)
