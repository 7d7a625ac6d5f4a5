"""Queries for incremental tables initialised from the extract and updated in monthly batches."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.incremental.cohorts import IncrementalCohorts
from tillwise.incremental.feed import merge_feed
from tillwise.incremental.ledger import Ledger
from tillwise.incremental.rfm import IncrementalRfm
from tillwise.plans.materialize import new_work_dir
from tillwise.queries.common import invoice_feed, invoice_lines, query


@query
def transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the transactions table. The result matches a full recompute."""
    ledger = _init_ledger(spark, data_dir)
    merge_feed(invoice_feed(spark, data_dir), ledger)
    return ledger.transactions()


@query
def rfm_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes from the feed into the RFM table without rereading the extract."""
    ledger = _init_ledger(spark, data_dir)
    table = IncrementalRfm(ledger)
    table.catch_up()
    merge_feed(invoice_feed(spark, data_dir), ledger, [table])
    return table.read()


@query
def cohort_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort counts before and after the feed, restated for late-arriving lines."""
    ledger = _init_ledger(spark, data_dir)
    table = IncrementalCohorts(ledger)
    table.catch_up()
    merge_feed(invoice_feed(spark, data_dir), ledger, [table])
    return table.restatement()


def _init_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    ledger = Ledger(spark, new_work_dir(spark, "ledger"))
    ledger.start(invoice_lines(spark, data_dir))
    return ledger
