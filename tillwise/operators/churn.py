"""Churn labelling, feature engineering, train/test splitting and reporting."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import (
    divide_money,
    allocate_proportionally,
    sum_or_zero,
    deterministic_uniform,
)
from tillwise.operators.evaluation import roc_auc
from tillwise.operators.quintiles import score_customers
from tillwise.operators.rfm import with_recency
from tillwise.plans.materialize import checkpoint
from tillwise.plans.ranking import GroupKey, collect_rows_at_positions
from tillwise.schemas import RFM
from tillwise.settings import DEFAULTS

FEATURES = (
    "r_score",
    "f_score",
    "m_score",
    "line_count",
    "avg_line_value",
    "unique_products",
)
TRAIN, TEST = "train", "test"


def with_churn_label(
    customers: DataFrame, churn_days: int = DEFAULTS.churn_days
) -> DataFrame:
    """Add `churned`: 1 if recency exceeds `churn_days`, 0 if not, and null if recency is null."""
    return customers.withColumn("churned", (F.col("recency") > churn_days).cast("int"))


def compute_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Compute total and invoiced line counts, `unique_products` and `last_ts` per customer."""
    return transactions.groupBy("customer_id").agg(
        F.count("*").alias("all_lines"),
        F.count("invoice_id").alias("line_count"),
        F.count_distinct("product_id").alias("unique_products"),
        F.max("invoice_ts").alias("last_ts"),
    )


def compute_rfm_with_behaviour(transactions: DataFrame) -> DataFrame:
    """Materialize each customer's RFM metrics, scores and behaviour features from a single scan.

    Lines are pre-aggregated both by invoice and by product, which spreads skewed customers across
    tasks.
    """
    by_invoice = F.col("by_invoice")
    by_product = ~F.col("by_invoice")
    group_key = (
        F.when(by_invoice, F.col("invoice_id"))
        .otherwise(F.col("product_id"))
        .alias("part")
    )
    subtotals = (
        transactions.withColumn("by_invoice", F.explode(F.lit([True, False])))
        .groupBy("customer_id", "by_invoice", group_key)
        .agg(
            F.count_if(by_invoice).alias("lines"),
            F.max(F.when(by_invoice, F.col("invoice_ts"))).alias("last_ts"),
            F.sum(F.when(by_invoice, F.col("line_total"))).alias("monetary"),
        )
    )
    has_key = F.col("part").isNotNull()
    totals = subtotals.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.count_if(by_invoice & has_key).alias("frequency"),
        F.sum("monetary").alias("monetary"),
        F.sum("lines").alias("all_lines"),
        sum_or_zero(F.when(has_key, F.col("lines"))).alias("line_count"),
        F.count_if(by_product & has_key).alias("unique_products"),
    )
    return score_customers(with_recency(checkpoint(totals)))


def with_features(
    customers: DataFrame,
    churn_days: int = DEFAULTS.churn_days,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the RFM columns, `FEATURES` and churn label from customer RFM and behaviour data."""
    avg_line_value = divide_money(F.col("monetary"), F.col("all_lines")).alias(
        "avg_line_value"
    )
    features_df = customers.select(
        *RFM.names, *extra_cols, "line_count", avg_line_value, "unique_products"
    )
    return with_churn_label(features_df, churn_days)


def build_feature_table(
    transactions: DataFrame, churn_days: int = DEFAULTS.churn_days
) -> DataFrame:
    """Build the materialized RFM table with each customer's behaviour features and churn label."""
    return with_features(compute_rfm_with_behaviour(transactions), churn_days)


def compute_feature_auc(
    transactions: DataFrame, churn_days: int = DEFAULTS.churn_days
) -> DataFrame:
    """Compute each negated feature's univariate ROC-AUC. An AUC near 1 indicates target leakage."""
    # Round to the six places of a decimal mean, so means that differ only by noise count as tied.
    features_df = compute_rfm_with_behaviour(transactions).withColumn(
        "avg_line_value", F.round(F.col("monetary") / F.col("all_lines"), 6)
    )
    auc_df = roc_auc(
        with_churn_label(features_df, churn_days),
        "churned",
        {n: -F.col(n) for n in FEATURES},
    )
    return auc_df.unpivot(
        ["positives", "negatives"], list(FEATURES), "feature", "roc_auc"
    ).select("feature", "positives", "negatives", "roc_auc")


def with_split(
    customers: DataFrame,
    test_share: float = DEFAULTS.test_share,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Add a stratified train/test `split` to materialized `customers`; null for unlabelled rows.

    The test set has an exact size and preserves the overall churn rate, neither of which
    `sampleBy` guarantees. It takes the customers with the lowest seeded random values per class.
    """
    label = F.col("churned")
    rand = deterministic_uniform("customer_id", seed)
    sample_keys = customers.where(label.isNotNull()).select(
        label, rand.alias("draw"), "customer_id"
    )

    def get_cutoff_positions(
        class_sizes: Mapping[GroupKey, int],
    ) -> dict[GroupKey, list[int]]:
        test_counts = allocate_test_counts(class_sizes, test_share)
        return {
            group: [count - 1] if count else [] for group, count in test_counts.items()
        }

    cutoff_rows = collect_rows_at_positions(
        sample_keys, ["draw", "customer_id"], ["churned"], get_cutoff_positions
    )
    is_test = F.lit(False)
    for cutoff in chain.from_iterable(cutoff_rows.values()):
        passes_tiebreak = (rand == cutoff.draw) & (
            F.col("customer_id") <= cutoff.customer_id
        )
        is_test |= (label == cutoff.churned) & ((rand < cutoff.draw) | passes_tiebreak)
    return customers.withColumn(
        "split", F.when(is_test, TEST).when(label.isNotNull(), TRAIN)
    )


def allocate_test_counts(
    class_sizes: Mapping[GroupKey, int], test_share: float
) -> dict[GroupKey, int]:
    """Round the test set size up and allocate it across classes by largest remainder."""
    return allocate_proportionally(
        class_sizes, math.ceil(Fraction(str(test_share)) * sum(class_sizes.values()))
    )


def summarise(metrics: DataFrame, churn_days: int = DEFAULTS.churn_days) -> DataFrame:
    """Return one row with the total, labelled and churned customer counts and the churn rate."""
    return with_churn_label(metrics, churn_days).agg(
        F.count("*").alias("customers"),
        F.count("churned").alias("labelled"),
        sum_or_zero("churned").alias("churned_customers"),
        F.avg("churned").alias("churn_rate"),
        F.lit(churn_days).alias("cutoff_days"),
    )


def summarise_by_dimension(
    customers: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the churn rate and churned customers' spend for each value of each dimension."""
    unpivoted = customers.where(F.col("churned").isNotNull()).unpivot(
        ["churned", "monetary"],
        [F.col(name).cast("string").alias(name) for name in dimensions],
        "dimension",
        "member",
    )
    return (
        unpivoted.dropna(subset="member")
        .groupBy("dimension", "member")
        .agg(
            F.count("*").alias("customers"),
            F.sum("churned").alias("churned_customers"),
            F.avg("churned").alias("churn_rate"),
            sum_or_zero(F.when(F.col("churned") == 1, F.col("monetary"))).alias(
                "churned_spend"
            ),
        )
    )
