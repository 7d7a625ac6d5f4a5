"""Find order statistics of recency, frequency and spend without a global sort.

An initial histogram counts customers by recency, by frequency and by log-scale spend bucket. That
resolves recency at every rank, and narrows the other metrics to a range of spend or, for tied
frequencies, of customer ids. Each further pass splits every unresolved bucket into about a
thousand sub-buckets. Only counts are shuffled and collected. The initial histogram's size is
bounded by the date range and the square root of the invoice count; later histograms are bounded
by the number of requested ranks.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import log_bucket, ratio
from tillwise.plans.materialize import create_small_df
from tillwise.plans.ranking import GroupKey
from tillwise.schemas import DIMENSIONS, INT, schema

_NUM_BUCKETS = 1024


class HistogramBucket(NamedTuple):
    """A contiguous range of customers in the sort order of one metric.

    `step` is their recency, their frequency, or their log-scale spend bucket. The spend bounds are
    set only for spend buckets, and the id bounds only for frequency buckets.
    """

    step: int
    least_spend: Any
    most_spend: Any
    least_id: int | None
    most_id: int | None
    customers: int


def find_buckets_at_positions(
    measures: DataFrame,
    group_by: Sequence[str],
    get_positions: Callable[[int], Iterable[int]],
    tolerance: float = 0,
) -> dict[GroupKey, list[HistogramBucket]]:
    """Return the buckets containing the requested positions, for each group and metric.

    `get_positions` maps a group's size to zero-based positions. Each returned bucket holds either
    a single value or at most the fraction `tolerance` of the group's customers.
    """
    unpivoted = _unpivot_metrics(measures, group_by)
    keys = [*group_by, "measure"]
    locations_by_key, max_bucket_sizes = {}, {}
    for key, buckets in _build_histograms(unpivoted, keys, F.col("step")).items():
        group_size = sum(bucket.customers for bucket in buckets)
        locations_by_key[key] = [
            _locate_bucket(buckets, position) for position in get_positions(group_size)
        ]
        max_bucket_sizes[key] = tolerance * group_size

    while unresolved := list(
        {
            (key, bucket): None
            for key, locations in locations_by_key.items()
            for bucket, _ in locations
            if bucket.customers > max_bucket_sizes[key]
            and (bucket.least_spend, bucket.least_id)
            != (bucket.most_spend, bucket.most_id)
        }
    ):
        sub_buckets = dict(zip(unresolved, _split(unpivoted, keys, unresolved)))
        for key, locations in locations_by_key.items():
            for index, (bucket, offset) in enumerate(locations):
                if (key, bucket) in sub_buckets:
                    locations[index] = _locate_bucket(sub_buckets[key, bucket], offset)
    return {
        key: [bucket for bucket, _ in locations]
        for key, locations in locations_by_key.items()
    }


def _unpivot_metrics(measures: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Unpivot to one row per customer and non-null `measure`, with `step` and its tiebreaker."""
    is_frequency = F.col("measure") == "frequency"
    is_spend = F.col("measure") == "monetary"
    step = F.when(is_frequency, F.col("frequency")).when(
        is_spend, log_bucket("monetary")
    )
    unpivoted = measures.withColumn(
        "measure", F.explode(F.lit(list(DIMENSIONS)))
    ).select(
        *group_by,
        "measure",
        step.otherwise(F.col("recency")).alias("step"),
        F.when(is_spend, F.col("monetary")).alias("spend"),
        F.when(is_frequency, F.col("customer_id")).alias("id"),
    )
    return unpivoted.where(F.col("step").isNotNull())


def _build_histograms(
    df: DataFrame, keys: Sequence[str], bucket_expr: Column
) -> dict[GroupKey, list[HistogramBucket]]:
    """Collect a sorted histogram for each key, bucketing rows by `bucket_expr`."""
    bounds = [
        F.expr(f"{agg_func}({name})")
        for name in ("spend", "id")
        for agg_func in ("min", "max")
    ]
    bucket_stats = df.groupBy(*keys, bucket_expr.alias("part")).agg(
        F.min("step"), *bounds, F.count("*")
    )
    histograms = defaultdict(list)
    for row in zip(
        *[column.to_pylist() for column in bucket_stats.drop("part").toArrow().columns]
    ):
        histograms[row[: len(keys)]].append(HistogramBucket(*row[len(keys) :]))
    return {key: sorted(buckets) for key, buckets in histograms.items()}


def _split(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[tuple[GroupKey, HistogramBucket]],
) -> list[list[HistogramBucket]]:
    """Split each bucket into equal-width sub-buckets, always separating its min and max."""
    types = {name: df.schema[name].dataType for name in ("spend", "id")}
    bound_types = {
        f"{prefix}_{name}": data_type
        for name, data_type in types.items()
        for prefix in ("least", "most")
    }
    bucket_schema = schema(df.select(*keys, "step").schema, **bound_types, number=INT)
    bucket_rows = [
        (*key, *bucket[:-1], index) for index, (key, bucket) in enumerate(buckets)
    ]
    matched = df.join(
        F.broadcast(create_small_df(df.sparkSession, bucket_rows, bucket_schema)),
        [*keys, "step"],
    )
    matched = matched.where(
        "spend BETWEEN least_spend AND most_spend OR id BETWEEN least_id AND most_id"
    )
    # Subtract ids as decimals to avoid overflow and precision loss.
    min_id = F.col("least_id").cast("decimal(20)")
    min_spend = F.col("least_spend")
    relative_position = F.coalesce(
        ratio(F.col("id") - min_id, F.col("most_id") - min_id),
        ratio(F.col("spend") - min_spend, F.col("most_spend") - min_spend),
    )
    sub_buckets = _build_histograms(
        matched, ["number"], F.floor(relative_position * _NUM_BUCKETS)
    )
    return [sub_buckets[(index,)] for index in range(len(buckets))]


def _locate_bucket(
    buckets: Sequence[HistogramBucket], position: int
) -> tuple[HistogramBucket, int]:
    """Return the bucket containing `position` and the offset within that bucket."""
    start_positions = list(
        accumulate((bucket.customers for bucket in buckets), initial=0)
    )
    index = bisect_right(start_positions, position) - 1
    return buckets[index], position - start_positions[index]
