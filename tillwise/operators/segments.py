"""Segment labels, summaries, samples and drift for customer clusters.

Unpartitioned windows in this module only process one row per cluster.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import ratio, round_half_even, deterministic_uniform
from tillwise.operators.history import NEW_CUSTOMER
from tillwise.operators.rfm import mean_metric_aggregates
from tillwise.schemas import DIMENSIONS, METRICS
from tillwise.settings import DEFAULTS

CHAMPIONS = "Champions"
AT_RISK = "At Risk"
LOST = "Lost"
PROMISING = "Promising"


def profile_clusters(customers: DataFrame) -> DataFrame:
    """Compute the mean recency, frequency and spend for each `cluster`."""
    return (
        customers.groupBy("cluster")
        .agg(*mean_metric_aggregates())
        .dropna(subset="cluster")
    )


def name_clusters(profile: DataFrame, lost_rule: str = DEFAULTS.lost_rule) -> DataFrame:
    """Rank the profiled clusters on each metric (1 is best) and assign a `segment` label.

    Labels are assigned in order. Champions has the best combined rank. At Risk ranks best on
    spend relative to recency, and Lost ranks worst on frequency and spend relative to recency.
    All other clusters are Promising. Ties are broken by the lowest cluster ID.

    This rule can label a recently active cluster as Lost. With `lost_rule="stale"`, Lost is
    instead assigned to the remaining cluster that has been inactive the longest.
    """
    ranks = {
        "r_rank": _average_rank(F.col("avg_recency")),
        "f_rank": _average_rank(-F.col("avg_frequency")),
        "m_rank": _average_rank(-F.col("avg_monetary")),
    }
    r, f, m = map(F.col, ranks)
    lost_scores = {"ranks": r - f - m, "stale": -r}
    segment_scores = {
        CHAMPIONS: r + f + m,
        AT_RISK: m - r,
        LOST: lost_scores[lost_rule],
    }

    cluster = F.col("cluster")
    segment = F.col("segment")
    labelled_df = profile.withColumns({**ranks, "segment": F.lit(PROMISING)})
    for label, score in segment_scores.items():
        sort_key = F.when(segment == PROMISING, F.struct(score, cluster))
        best_match = F.min_by(cluster, sort_key).over(Window.partitionBy())
        labelled_df = labelled_df.withColumn(
            "segment", F.when(cluster == best_match, label).otherwise(segment)
        )
    return labelled_df


def summarise(segments: DataFrame) -> DataFrame:
    """Compute each segment's size, size rank, revenue and mean metrics (to two decimal places)."""
    customer_count = F.count("*")
    mean_cols = [
        round_half_even(ratio(F.sum(name), customer_count), 2).alias(f"avg_{name}")
        for name in DIMENSIONS
    ]
    summary_df = segments.groupBy("segment").agg(
        customer_count.alias("customers"),
        F.sum("monetary").alias("revenue"),
        ratio(F.sum("monetary"), customer_count).alias("revenue_per_customer"),
        *mean_cols,
    )
    size_rank = F.row_number().over(Window.orderBy(F.desc("customers"), "segment"))
    return summary_df.dropna(subset="segment").withColumn("size_rank", size_rank)


def summarise_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate `with_outcome` results into repurchase rate and subsequent spend per `segment`."""
    customer_count = F.count("*")
    retained_count = F.count_if(F.col("stayed_away") == 0)
    return outcomes.groupBy("segment").agg(
        customer_count.alias("customers"),
        retained_count.alias("came_back"),
        ratio(retained_count, customer_count).alias("comeback_rate"),
        F.sum("later_spend").alias("later_spend"),
        ratio(F.sum("later_spend"), customer_count).alias("spend_per_customer"),
    )


def sample_by_segment(
    segments: DataFrame, sample_size: int = 500, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Draw a reproducible stratified sample of up to `sample_size` customers per segment.

    Intended for plotting. `weight` is the number of customers each sampled row represents.
    """
    counts = [
        row for row in segments.groupBy("segment").count().collect() if row.segment
    ]
    size_map = F.create_map(*[F.lit(value) for row in counts for value in row])
    segment_size = F.try_element_at(size_map.cast("map<string, long>"), "segment")
    # Sample the rows with the lowest random keys, pre-filtering so that only slightly more than
    # `sample_size` need sorting. This margin keeps the probability of undersampling below 1e-20.
    random_key = deterministic_uniform("customer_id", seed)
    margin = 10 * math.sqrt(sample_size) + 50
    candidates_df = segments.where(random_key * segment_size <= sample_size + margin)
    row_num = F.row_number().over(
        Window.partitionBy("segment").orderBy(random_key, "customer_id")
    )
    weight = ratio(segment_size, F.least(segment_size, F.lit(sample_size)))
    return candidates_df.select(
        "segment", row_num.alias("point"), *METRICS.names, weight.alias("weight")
    ).where(F.col("point") <= sample_size)


def compute_segment_drift(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Count customers by previous segment and by current segment under both models.

    `current_df` holds `segment_frozen`, from the previous model, and `segment_refit`. A change from
    `segment_before` to `segment_frozen` reflects customer behaviour; any further change to
    `segment_refit` is due only to refitting.
    """
    baseline_df = previous_df.select(
        "customer_id", F.col("segment").alias("segment_before")
    )
    return (
        current_df.join(baseline_df, "customer_id", "left")
        .fillna({"segment_before": NEW_CUSTOMER})
        .groupBy("segment_before", "segment_frozen", "segment_refit")
        .agg(F.count("*").alias("customers"))
    )


def _average_rank(value: Column) -> Column:
    """Return the 1-based ascending rank, assigning tied values their average rank."""
    window = Window.orderBy(value)
    return (F.rank().over(window) + F.count("*").over(window)) / 2
