"""Queries for recency, frequency and monetary (RFM) scores, their history and customer lists."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import campaigns, churn, history, quintiles, rfm
from tillwise.operators.order_store import OrderStore, compute_order_store_metrics
from tillwise.plans.materialize import checkpoint
from tillwise.queries import common
from tillwise.queries.common import query
from tillwise.schemas import EVENTS, METRICS, RFM
from tillwise.sources.tables import select_purchase_events, read_table


@query
def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM metrics and quintile scores from the raw extract."""
    return rfm.build_rfm_table(common.transactions(spark, data_dir))


@query
def rfm_scores_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from normalised order, line item, part and customer tables."""
    tables = [
        spark.read.parquet(common.table_path(data_dir, name))
        for name in OrderStore._fields
    ]
    return quintiles.score_customers(
        compute_order_store_metrics(OrderStore(*tables))
    ).select(RFM.names)


@query
def rfm_scores_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from purchase events, treating event values as monetary amounts."""
    purchases = select_purchase_events(
        read_table(spark, common.table_path(data_dir, "events"), EVENTS)
    )
    return quintiles.score_customers(rfm.compute_event_metrics(purchases)).select(
        RFM.names
    )


@query
def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores using approximate quintile boundaries, which require fewer passes."""
    metrics = common.measures(spark, data_dir)
    return quintiles.score_customers_approximately(metrics).select(RFM.names)


@query
def rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quintile boundaries that define the score ranges for each RFM metric."""
    return quintiles.compute_quintile_edges(common.measures(spark, data_dir))


@query
def rfm_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer count and revenue by three-digit RFM code for campaign targeting."""
    return rfm.summarise_by_code(
        rfm.build_rfm_table(common.transactions(spark, data_dir))
    )


@query
def rfm_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return month-end snapshots of each customer's metrics, scores and churn label."""
    metrics = checkpoint(
        history.compute_monthly_metrics(common.transactions(spark, data_dir))
    )
    scored = quintiles.score_customers(metrics, ["as_of_month"]).select(
        "as_of_month", *RFM.names
    )
    return common.create_result_store(spark).publish(
        "rfm_history", churn.with_churn_label(scored)
    )


@query
def high_value_going_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top spenders who have missed the usual monthly reorder but have not yet churned."""
    return campaigns.find_lapsing_high_spenders(
        rfm.build_rfm_table(common.transactions(spark, data_dir))
    )


@query
def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return customer RFM, segment, churn label, cohort, country and top product."""
    profile = common.customer_profiles(spark, data_dir).select(
        *METRICS.names,
        "rfm_code",
        "segment",
        "churned",
        "first_ts",
        "last_ts",
        "cohort_month",
        "country",
        "top_product",
    )
    return common.create_result_store(spark).publish("customer_profile", profile)
