"""Customer target lists and profiles for marketing campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, interval_since_epoch
from tillwise.functions.numbers import ratio, round_half_even
from tillwise.operators.quintiles import QUINTILES
from tillwise.operators.rfm import with_recency
from tillwise.operators.segments import AT_RISK
from tillwise.plans.materialize import checkpoint
from tillwise.plans.ranking import rank_rows, top_rows
from tillwise.plans.sizing import small_tasks
from tillwise.schemas import METRICS
from tillwise.settings import DEFAULTS


def find_lapsing_high_spenders(
    rfm: DataFrame, reorder_days: int = 30, churn_days: int = DEFAULTS.churn_days
) -> DataFrame:
    """Return top-quintile spenders who are overdue to reorder but not churned, ranked by spend."""
    recency = F.col("recency")
    is_overdue = (recency > reorder_days) & (recency <= churn_days)
    lapsing = rfm.where(is_overdue & (F.col("m_score") == QUINTILES))
    return rank_rows(lapsing.select(METRICS.names), _spend_sort_order()).select(
        *METRICS.names,
        (churn_days + 1 - recency).alias("days_to_churn"),
        F.col("position").alias("priority"),
    )


def win_back_list(segments: DataFrame) -> DataFrame:
    """Rank At Risk customers by past spend, with the cumulative share of the segment's spend."""
    at_risk = segments.where(F.col("segment") == AT_RISK).select(METRICS.names)
    return rank_rows(at_risk, _spend_sort_order(), accumulate=["monetary"]).select(
        *METRICS.names,
        F.col("position").alias("priority"),
        ratio("running_monetary", "total_monetary").alias("cumulative_share"),
    )


def top_churn_risks(predictions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` customers by churn probability, reported to three decimal places."""
    probability = F.col("churn_probability")
    scored = predictions.where(probability.isNotNull()).select(
        *METRICS.names, probability
    )
    highest_risk = top_rows(
        scored, limit, [probability.desc(), "customer_id"], "risk_rank"
    )
    return highest_risk.withColumn("churn_probability", round_half_even(probability, 3))


def compute_metrics_with_attributes(
    transactions: DataFrame, include_top_product: bool = True
) -> DataFrame:
    """Like `compute_customer_metrics`, plus `cohort_month`, latest `country` and `top_product`.

    A single scan pre-aggregates each customer's lines by invoice, country and product, which
    spreads skewed customers across tasks and avoids joins. The optional `top_product` (by spend)
    accounts for most of the shuffle.
    """
    group_cols = ["invoice_id", "country"]
    attribute_aggs = [
        _max_by_non_null("country", interval_since_epoch(F.col("last_ts"))).alias(
            "country"
        )
    ]
    if include_top_product:
        group_cols.append("product_id")
        attribute_aggs.append(
            _max_by_non_null("product_id", F.col("spend")).alias("top_product")
        )
    grouping_sets = [["customer_id", name] for name in group_cols]
    subtotals = transactions.groupingSets(
        grouping_sets, "customer_id", *group_cols
    ).agg(
        (F.grouping("invoice_id") == 0).alias("by_invoice"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("line_total").alias("spend"),
    )
    totals = subtotals.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("invoice_id").alias("frequency"),
        F.sum(F.when(F.col("by_invoice"), F.col("spend"))).alias("monetary"),
        *attribute_aggs,
    )
    with small_tasks(transactions):
        totals = checkpoint(totals)
    return with_recency(totals).withColumn("cohort_month", month_label("first_ts"))


def _spend_sort_order() -> list[Column]:
    return [F.desc("monetary"), F.asc("customer_id")]


def _max_by_non_null(name: str, order_by: Column) -> Column:
    """Build an aggregate that returns the column's non-null value with the highest `order_by`.

    Nulls in `order_by` sort last, and ties are broken by the lowest value.
    """
    return F.min(
        F.when(F.col(name).isNotNull(), F.struct(order_by.isNull(), -order_by, name))
    )[name]
