"""Queries that replay each streaming job over its full archived input."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.materialize import new_work_dir
from tillwise.queries import common
from tillwise.queries.common import query
from tillwise.schemas import EVENTS, INVOICE_FEED
from tillwise.sources.export_files import stream_export_lines
from tillwise.streaming.alerts import ChurnAlerts
from tillwise.streaming.customers import CustomerSegments, EventMetrics
from tillwise.streaming.job import StreamJob
from tillwise.streaming.lines import ExportIngest, FeedCleaner
from tillwise.streaming.replay import REPLAY_BATCHES, replay
from tillwise.streaming.totals import FeedQuality, MonthlyRevenue, OrderValues


@query
def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive, appending their valid lines exactly once."""
    landing_dir = common.export_source(spark, data_dir).path
    file_count = len(
        spark.read.text(landing_dir, recursiveFileLookup=True).inputFiles()
    )
    stream_df = stream_export_lines(
        spark, landing_dir, math.ceil(file_count / REPLAY_BATCHES)
    )
    return ExportIngest(spark, _new_stream_dir(spark)).catch_up(stream_df)


@query
def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, buffering a new country's lines until it has at least ten."""
    return _replay_feed(FeedCleaner(spark, _new_stream_dir(spark)), data_dir)


@query
def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's duplicate deliveries, rejected lines and late lines per posting day."""
    return _replay_feed(FeedQuality(spark, _new_stream_dir(spark)), data_dir)


@query
def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed revenue by month and country, updating past months as late data arrives."""
    return _replay_feed(MonthlyRevenue(spark, _new_stream_dir(spark)), data_dir)


@query
def stream_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's invoice lines into order totals."""
    return _replay_feed(OrderValues(spark, _new_stream_dir(spark)), data_dir)


@query
def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer metrics and frozen-model segments from the feed, seeded with the extract."""
    job = CustomerSegments(spark, _new_stream_dir(spark), common.FROZEN_SEGMENTS)
    return _replay_feed(job.seed(common.transactions(spark, data_dir)), data_dir)


@query
def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a customer is inactive for 90 days and close it on their next purchase."""
    job = ChurnAlerts(spark, _new_stream_dir(spark))
    return _replay_feed(job.seed(common.transactions(spark, data_dir)), data_dir)


@query
def stream_event_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics from the purchases in a generic event stream."""
    job = EventMetrics(spark, _new_stream_dir(spark))
    return replay(job, common.table_path(data_dir, "events"), EVENTS)


def _new_stream_dir(spark: SparkSession) -> str:
    return new_work_dir(spark, "stream")


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, common.table_path(data_dir, "invoice_feed"), INVOICE_FEED)
