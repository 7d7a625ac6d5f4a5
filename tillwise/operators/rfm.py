"""Recency, frequency and monetary value (RFM) metrics for measuring customer value."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import timestamp_literal, whole_days_between
from tillwise.functions.numbers import mean_money, ratio, sum_or_zero
from tillwise.operators.quintiles import score_customers
from tillwise.plans.materialize import checkpoint
from tillwise.schemas import PRICE, RFM


def customer_totals(
    transactions: DataFrame, spend_agg: Column | None = None
) -> DataFrame:
    """Aggregate `first_ts`, `last_ts`, `frequency` and `monetary` per customer.

    `frequency` counts distinct invoices. `monetary` is the sum of `line_total`, unless overridden
    by `spend_agg`. Spark partially aggregates by customer and invoice first, which spreads a
    skewed customer key across many tasks.
    """
    return transactions.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice_id").alias("frequency"),
        (F.sum("line_total") if spend_agg is None else spend_agg).alias("monetary"),
    )


def get_latest_purchase_ts(totals: DataFrame) -> datetime | None:
    """Return the latest `last_ts` across all customers."""
    return totals.agg(F.max("last_ts")).first()[0]


def recency(latest_ts: Column) -> Column:
    """Return the whole days from `last_ts` to the snapshot time, one day after `latest_ts`."""
    return whole_days_between(F.col("last_ts"), latest_ts) + 1


def with_recency(totals: DataFrame) -> DataFrame:
    """Add `recency` to materialized totals. It is null for customers with no purchase timestamp."""
    return totals.withColumn(
        "recency", recency(timestamp_literal(get_latest_purchase_ts(totals)))
    )


def compute_customer_metrics(transactions: DataFrame) -> DataFrame:
    """Compute and checkpoint `customer_totals`, then add `recency`."""
    return with_recency(checkpoint(customer_totals(transactions)))


def compute_event_metrics(purchases: DataFrame) -> DataFrame:
    """Compute the metrics of `compute_customer_metrics` when `line_total` is an arbitrary double.

    Values that cast losslessly to `PRICE` are summed as decimals, so mathematically equal totals
    tie regardless of summation order. All other values are summed as doubles.
    """
    amount = F.col("line_total")
    price = F.when(
        amount.try_cast(PRICE).cast("double") == amount, amount.try_cast(PRICE)
    )
    subtotals = [
        sum_or_zero(price).cast("double"),
        sum_or_zero(F.when(price.isNull(), amount)),
    ]
    return with_recency(
        checkpoint(customer_totals(purchases, subtotals[0] + subtotals[1]))
    )


def compute_recency(transactions: DataFrame) -> DataFrame:
    """Checkpoint only `last_ts` and add `recency`, shuffling far less than the full metrics do."""
    return with_recency(
        checkpoint(customer_totals(transactions).select("customer_id", "last_ts"))
    )


def build_rfm_table(transactions: DataFrame) -> DataFrame:
    """Return the RFM metrics, scores and `rfm_code` for each customer."""
    return score_customers(compute_customer_metrics(transactions)).select(RFM.names)


def summarise_by_code(rfm: DataFrame) -> DataFrame:
    """Compute the customer count, mean metrics and revenue share for each observed RFM code."""
    summary_df = (
        rfm.where(F.col("recency").isNotNull())
        .groupBy("rfm_code")
        .agg(
            F.count("*").alias("customers"),
            F.sum("monetary").alias("revenue"),
            *mean_metric_aggregates()
        )
    )
    # An unpartitioned window is safe here: there are at most 125 codes.
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return summary_df.withColumn("revenue_share", ratio("revenue", total_revenue))


def mean_metric_aggregates() -> list[Column]:
    """Build the `avg_recency`, `avg_frequency` and `avg_monetary` aggregate expressions."""
    return [
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        mean_money("monetary").alias("avg_monetary"),
    ]
