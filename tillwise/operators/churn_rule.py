"""Churn cutoff validation: measure how well inactivity works as a proxy for churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import days, timestamp_literal
from tillwise.functions.numbers import ratio
from tillwise.operators.cleaning import valid_lines
from tillwise.operators.rfm import get_latest_purchase_ts
from tillwise.settings import DEFAULTS


def with_outcome(
    metrics: DataFrame, future_lines: DataFrame, horizon_days: int = DEFAULTS.churn_days
) -> DataFrame:
    """Add outcomes for the `horizon_days` after the latest purchase in `metrics`.

    Adds `later_spend` within the horizon, and `stayed_away`: 1 if the customer made no purchase,
    else 0. Customers with a null recency are dropped.
    """
    start_ts = timestamp_literal(get_latest_purchase_ts(metrics))
    invoice_ts = F.col("invoice_ts")
    in_horizon = (invoice_ts > start_ts) & (invoice_ts <= start_ts + days(horizon_days))
    by_customer = valid_lines(future_lines).where(in_horizon).groupBy("customer_id")
    spend = by_customer.agg(
        F.sum("line_total").alias("later_spend"), F.lit(0).alias("stayed_away")
    )
    return (
        metrics.where(F.col("recency").isNotNull())
        .join(spend, "customer_id", "left")
        .fillna({"later_spend": 0, "stayed_away": 1})
    )


def sweep_cutoffs(outcomes: DataFrame) -> DataFrame:
    """Compute the churn rate, TPR and FPR using each recency from `with_outcome` as the cutoff."""
    # Aggregating to one row per recency bounds the unpartitioned windows by the date range.
    recency_counts = outcomes.groupBy(F.col("recency").alias("cutoff_days")).agg(
        F.count_if(F.col("stayed_away") == 1).alias("away"),
        F.count_if(F.col("stayed_away") == 0).alias("back"),
    )
    above_cutoff = Window.orderBy(F.desc("cutoff_days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tp, fp = [F.zeroifnull(F.sum(name).over(above_cutoff)) for name in ("away", "back")]
    positives, negatives = [
        F.sum(name).over(Window.partitionBy()) for name in ("away", "back")
    ]
    return recency_counts.select(
        "cutoff_days",
        (tp + fp).alias("churned_customers"),
        ratio(tp + fp, positives + negatives).alias("churn_rate"),
        fp.alias("came_back"),
        ratio(tp, positives).alias("true_positive_rate"),
        ratio(fp, negatives).alias("false_positive_rate"),
    )


def count_reorder_gaps(transactions: DataFrame) -> DataFrame:
    """Compute the distribution of days between a customer's consecutive purchase dates."""
    # Both windows run over distinct days, so their size is bounded by the date range.
    purchase_days = (
        transactions.where(F.col("invoice_ts").isNotNull())
        .select("customer_id", F.to_date("invoice_ts").alias("day"))
        .distinct()
    )
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gap_counts = (
        purchase_days.withColumn("gap_days", F.datediff("day", previous_day))
        .dropna(subset="gap_days")
        .groupBy("gap_days")
        .agg(
            F.count("*").alias("gaps"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    running_total = F.sum("gaps").over(Window.orderBy("gap_days"))
    total = F.sum("gaps").over(Window.partitionBy())
    return gap_counts.withColumn("cumulative_share", ratio(running_total, total))
