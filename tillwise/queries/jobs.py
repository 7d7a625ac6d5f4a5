"""Queries that run each batch job end to end, from raw input to saved tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.incremental.cohorts import IncrementalCohorts
from tillwise.jobs import (
    churn,
    cohort,
    dashboard,
    preprocess,
    refresh,
    returns,
    rfm,
    segmentation,
    update,
)
from tillwise.operators.rfm import build_rfm_table
from tillwise.plans.concurrency import run_concurrently
from tillwise.queries import common
from tillwise.queries.common import query
from tillwise.schemas import METRICS
from tillwise.sources.results import (
    PREDICTIONS,
    RFM,
    SEGMENTS,
    TRANSACTIONS,
    ResultStore,
)


@query
def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocess job on the export files and return the transactions table."""
    store = common.create_result_store(spark)
    preprocess.run(store, common.export_source(spark, data_dir))
    return store.read(TRANSACTIONS)


@query
def rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the RFM job on saved transactions and return the RFM table."""
    store = _create_store_with_transactions(spark, data_dir)
    rfm.run(store)
    return store.read(RFM)


@query
def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job on a saved RFM table and return the segments table."""
    store = common.create_result_store(spark)
    store.write(RFM, build_rfm_table(common.transactions(spark, data_dir)))
    segmentation.run(store)
    return store.read(SEGMENTS)


@query
def churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn job on the saved transactions and RFM tables and return its predictions."""
    store = _create_store_with_transactions(spark, data_dir)
    store.write(RFM, build_rfm_table(store.read(TRANSACTIONS)))
    churn.run(store)
    return store.read(PREDICTIONS)


@query
def cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cohort retention matrix and return every cell with its customer counts."""
    return cohort.save_matrix(_create_store_with_transactions(spark, data_dir))


@query
def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on the extract and return the metrics for all dashboard views."""
    store = common.create_result_store(spark)
    refresh.run(store, common.extract_source(data_dir), overlap=True)
    dashboard.run(store)
    return store.read(dashboard.FIGURES)


@query
def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on the exports and return customer metrics, segments and churn risk."""
    store = common.create_result_store(spark)
    refresh.run(store, common.export_source(spark, data_dir), overlap=True)
    predictions = store.read(PREDICTIONS).select(
        "customer_id", "churned", "churn_probability"
    )
    customers = store.read(SEGMENTS).join(predictions, "customer_id")
    return customers.select(
        *METRICS.names, "rfm_code", "churned", "segment", "churn_probability"
    )


@query
def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed in two batches without refitting models and return per-customer results."""
    store = common.create_result_store(spark)
    source = common.extract_source(data_dir)
    ledger = update.ledger_of(store)
    feed = common.invoice_feed(spark, data_dir)
    run_concurrently(
        spark,
        lambda: refresh.run(store, source, overlap=True),
        lambda: update.start(store, source.read(spark)),
    )
    median_line_id = feed.agg(F.percentile_approx("line_id", 0.5)).first()[0] or 0
    for batch_filter in (
        F.col("line_id") <= median_line_id,
        F.col("line_id") > median_line_id,
    ):
        update.run(store, feed.where(batch_filter))
    predictions = store.read(PREDICTIONS).select(
        "customer_id", "churned", "churn_probability"
    )
    return (
        store.read(SEGMENTS)
        .join(predictions, "customer_id")
        .join(IncrementalCohorts(ledger).members(), "customer_id", "left")
        .select(
            *METRICS.names,
            "rfm_code",
            "cohort_month",
            "churned",
            "segment",
            "churn_probability"
        )
    )


@query
def returns_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to earlier sales in LIFO order and return the saved net sales table."""
    store = common.create_result_store(spark)
    returns.run(store, common.extract_source(data_dir))
    return store.read(returns.NET_SALES)


def _create_store_with_transactions(spark: SparkSession, data_dir: str) -> ResultStore:
    store = common.create_result_store(spark)
    store.write(TRANSACTIONS, common.transactions(spark, data_dir))
    return store
