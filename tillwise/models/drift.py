"""Feature drift detection using the population stability index (PSI)."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double, log_bucket, ratio

NUM_BINS = 10


def feature_drift(
    before: DataFrame, after: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's means and PSI (`stability_index`) across two materialized tables.

    PSI compares the two distributions over the deciles of `before`. By convention, below 0.1 means
    no drift and above 0.25 calls for retraining. Rows with any null feature are excluded.

    Scores re-ranked within each table cannot drift, so include their underlying metrics too.
    """
    edges = compute_bin_edges(before.dropna(subset=features), features)
    baseline = _build_histograms(before, edges, "before")
    current = _build_histograms(after, edges, "after")
    bins = baseline.join(current, ["feature", "bin"], "full").fillna(0)
    expected = _smoothed_proportion("rows_before")
    actual = _smoothed_proportion("rows_after")
    return (
        bins.withColumn("term", (actual - expected) * F.log(actual / expected))
        .groupBy("feature")
        .agg(
            ratio(F.sum("sum_before"), F.sum("rows_before")).alias("mean_before"),
            ratio(F.sum("sum_after"), F.sum("rows_after")).alias("mean_after"),
            F.sum("term").alias("stability_index"),
        )
    )


def compute_bin_edges(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Compute the interior edges of up to `NUM_BINS` equal-frequency bins for each feature.

    Edges are inclusive lower bounds taken from a fine-grained log-scale histogram which, unlike a
    quantile sketch, does not depend on row order.
    """
    values = df.unpivot(
        [], [as_double(name).alias(name) for name in features], "name", "x"
    )
    buckets = values.groupBy("name", log_bucket("x")).agg(F.min("x"), F.count("*"))
    histograms = defaultdict(list)
    for name, _, lower_bound, count in sorted(buckets.collect()):
        histograms[name].append((lower_bound, count))
    return {name: _quantile_edges(histograms[name]) for name in features}


def _quantile_edges(histogram: Sequence[tuple[float, int]]) -> list[float]:
    """Merge (lower bound, count) buckets into at most `NUM_BINS` bins and return interior edges."""
    lower_bounds = [lower_bound for lower_bound, _ in histogram]
    if len(lower_bounds) <= NUM_BINS:
        return lower_bounds[1:]
    cum_counts = np.cumsum([count for _, count in histogram])
    starts = 1 + np.unique(
        np.searchsorted(cum_counts * NUM_BINS, cum_counts[-1] * np.arange(1, NUM_BINS))
    )
    return [lower_bounds[start] for start in starts if start < len(lower_bounds)]


def _build_histograms(
    df: DataFrame, edges: Mapping[str, Sequence[float]], suffix: str
) -> DataFrame:
    """Count rows and sum values per feature and bin, skipping rows with any null feature."""
    entries = [
        F.struct(
            F.lit(name).alias("feature"),
            sum(
                ((as_double(name) >= bound).cast("int") for bound in bounds), F.lit(0)
            ).alias("bin"),
            as_double(name).alias("value"),
        )
        for name, bounds in edges.items()
    ]
    values = df.dropna(subset=list(edges)).select(F.inline(F.array(*entries)))
    return values.groupBy("feature", "bin").agg(
        F.count("*").alias(f"rows_{suffix}"), F.sum("value").alias(f"sum_{suffix}")
    )


def _smoothed_proportion(count_col: str) -> Column:
    """Return each bin's proportion within its feature, adding 0.5 to counts to avoid log(0)."""
    smoothed_count = F.col(count_col) + 0.5
    return smoothed_count / F.sum(smoothed_count).over(Window.partitionBy("feature"))
